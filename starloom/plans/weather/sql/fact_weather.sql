-- Without sk_observation, whose order is open.
-- uses: placed_days, wmo_codes
SELECT
    date AS full_date, city_name, country_code, wmo_code, temp_max, temp_min, temp_mean, temp_range,
    precipitation, windspeed_max, season, precip_category, is_rainy, is_hot_day, is_freezing_day
FROM placed_days LEFT JOIN wmo_codes ON wmo_code = weathercode
