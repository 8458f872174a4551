SELECT
    row_number() OVER (ORDER BY country_code) AS location_key,
    * EXCLUDE (row_id) REPLACE (
        coalesce(country_name, 'Unknown') AS country_name, coalesce(region, 'Unknown') AS region
    )
FROM shop_countries
WHERE country_code IS NOT NULL
    AND row_id IN (SELECT min(row_id) FROM shop_countries GROUP BY country_code)
