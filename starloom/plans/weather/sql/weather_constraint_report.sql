-- uses: wmo_codes
WITH countries AS (
    SELECT
        count(*) AS rows_checked,
        count(*) - count(DISTINCT cca2) AS country_code_unique,
        count(*) - count(common_name) AS country_name_filled,
        count(*) FILTER (length(cca2) > 2 OR length(cca3) > 3) AS country_code_length
    FROM countries_raw
), days AS (
    SELECT
        count(*) AS rows_checked,
        count(*) - count(DISTINCT id) AS observation_id_unique,
        count(*) - count(DISTINCT (city_name, country_code, date)) AS city_day_unique,
        count(*) FILTER (country_code NOT IN (SELECT cca2 FROM countries_raw)) AS country_known,
        count(*) FILTER (abs(temp_max - temp_min) >= 10000) AS temp_range_fits,
        count(*) FILTER (weathercode NOT IN (SELECT wmo_code FROM wmo_codes)) AS condition_known
    FROM weather_raw
)
SELECT rule, rows_checked, violations, violations = 0 AS passed
FROM (
    UNPIVOT (FROM countries UNION ALL BY NAME FROM days)
    ON COLUMNS(* EXCLUDE rows_checked) INTO NAME rule VALUE violations
)
