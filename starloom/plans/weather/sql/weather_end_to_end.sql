-- uses: stream_weather_ingest, country_ingest
WITH days AS (
    SELECT DISTINCT ON (city_name, country_code, date) *
    FROM stream_weather_ingest
    ORDER BY payload_id DESC, day_index DESC
), countries AS (
    SELECT DISTINCT ON (cca2) cca2, region
    FROM country_ingest
    WHERE common_name IS NOT NULL
    ORDER BY payload_id DESC, element_index DESC
)
SELECT
    region,
    avg(temp_mean)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_temp_c,
    sum(precipitation)::DECIMAL(18, 0) AS total_precip_mm,
    avg(windspeed_max)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_wind_kmh,
    count(*) AS observation_days
FROM days JOIN countries ON cca2 = country_code
GROUP BY ALL
ORDER BY avg_temp_c DESC NULLS FIRST, region
