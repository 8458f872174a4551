-- The last loaded clean row of each city and day.
-- uses: weather_clean
SELECT *
FROM weather_clean
QUALIFY id = max(id) OVER (PARTITION BY city_name, country_code, date)
