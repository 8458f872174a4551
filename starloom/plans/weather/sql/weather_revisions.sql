WITH days AS (
    SELECT
        country_code,
        date,
        count(*) AS loads,
        count(DISTINCT (temp_max, temp_min, temp_mean, precipitation, windspeed_max, weathercode))
            AS variants,
        max(temp_max) - min(temp_max) AS temp_change
    FROM weather_raw
    GROUP BY city_name, country_code, date
)
SELECT
    country_code,
    date_trunc('month', date)::DATE AS month_start,
    count(*) AS city_days,
    count(*) FILTER (loads > 1) AS repeated_days,
    count(*) FILTER (variants > 1) AS revised_days,
    max(temp_change)::DECIMAL(18, 2) AS largest_temp_change
FROM days
GROUP BY ALL
