-- uses: weather_spells
SELECT city_name, country_code, start_date, end_date, length_days AS consecutive_days
FROM weather_spells
WHERE kind = 'hot' AND length_days >= 3
