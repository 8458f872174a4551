WITH trimmed AS (
    SELECT row_id, population, nullif(trim(COLUMNS(* EXCLUDE (row_id, population)), ' '), '')
    FROM shop_countries
)
SELECT
    upper(country_code) AS country_code,
    row_id,
    coalesce(array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN string_split(country_name, ' ')], ' '
    ), 'Unknown') AS country_name,
    coalesce(region, 'Unknown') AS region,
    coalesce(subregion, 'Unknown') AS subregion,
    population,
    upper(currency_code) AS currency_code,
    coalesce(currency_name, 'Unknown') AS currency_name
FROM trimmed
WHERE length(country_code) IN (2, 3)
QUALIFY row_id = min(row_id) OVER (PARTITION BY upper(country_code))
