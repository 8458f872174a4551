-- uses: weather_ingest
SELECT
    country_code,
    date_trunc('month', date)::DATE AS month_start,
    count(*) AS stored_rows,
    count(payload_id) AS appended_rows,
    count(DISTINCT (city_name, date)) AS city_days
FROM (FROM weather_raw UNION ALL BY NAME FROM weather_ingest)
GROUP BY ALL
