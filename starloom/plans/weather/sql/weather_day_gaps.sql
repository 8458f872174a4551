WITH missing AS (
    SELECT city_name, country_code, DATE '2023-01-01' + unnest(range(365))::INTEGER AS date
    FROM city_list
    EXCEPT
    SELECT city_name, country_code, date FROM weather_raw
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city_name, country_code ORDER BY date)::INTEGER AS n
    FROM missing
)
SELECT
    city_name, country_code, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM numbered
GROUP BY city_name, country_code, date - n
