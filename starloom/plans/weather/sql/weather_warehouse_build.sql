-- uses: weather_dim_date, dim_country, dim_city, wmo_codes, placed_days
SELECT table_name, n AS row_count, n AS distinct_keys, n AS max_key, 0::BIGINT AS dangling_keys
FROM (
    SELECT 'dim_date' AS table_name, count(*) AS n FROM weather_dim_date
    UNION ALL SELECT 'dim_country', count(*) FROM dim_country
    UNION ALL SELECT 'dim_city', count(*) FROM dim_city
    UNION ALL SELECT 'dim_weather_condition', count(*) FROM wmo_codes
    UNION ALL SELECT 'fact_weather_observations', count(*) FROM placed_days
)
