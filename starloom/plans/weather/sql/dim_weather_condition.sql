-- uses: wmo_codes
SELECT
    row_number() OVER (ORDER BY wmo_code) AS sk_condition,
    *,
    (SELECT count(*) FROM weather_raw WHERE weathercode = wmo_code) AS staged_rows
FROM wmo_codes
