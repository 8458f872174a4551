-- uses: weather_ingest
SELECT
    * EXCLUDE (latitude, longitude) REPLACE (
        coalesce(temp_mean, round((temp_max + temp_min) * 0.5, 2))::DECIMAL(6, 2) AS temp_mean,
        coalesce(precipitation, 0)::DECIMAL(8, 2) AS precipitation
    ),
    coalesce(precipitation > 0, false) AS is_rainy,
    coalesce(temp_max > 35, false) AS is_hot_day,
    coalesce(temp_min < 0, false) AS is_freezing_day
FROM weather_ingest
WHERE coalesce(temp_max, 0) BETWEEN -80 AND 60 AND coalesce(temp_min, 0) BETWEEN -80 AND 60
