-- uses: weather_spells
SELECT *, count(*) OVER same_kind AS spells
FROM weather_spells
WINDOW same_kind AS (PARTITION BY city_name, country_code, kind)
QUALIFY row_number() OVER (same_kind ORDER BY length_days DESC, start_date) = 1
