-- Every run of days of one kind. A run starts where the day before is not of that kind.
-- uses: observed_days
WITH kinds AS (
    SELECT city_name, country_code, date, 'hot' AS kind FROM observed_days WHERE is_hot_day
    UNION ALL
    SELECT city_name, country_code, date, 'freezing' FROM observed_days WHERE is_freezing_day
    UNION ALL
    SELECT city_name, country_code, date, if(is_rainy, 'rainy', 'dry') FROM observed_days
), starts AS (
    SELECT *
    FROM kinds
    QUALIFY lag(date) OVER (PARTITION BY city_name, country_code, kind ORDER BY date)
        IS DISTINCT FROM date - 1
)
SELECT
    city_name,
    country_code,
    kind,
    starts.date AS start_date,
    max(kinds.date) AS end_date,
    count(*) AS length_days
FROM kinds ASOF JOIN starts USING (city_name, country_code, kind, date)
GROUP BY ALL
