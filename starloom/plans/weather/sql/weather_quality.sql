-- uses: plausible_rows, wmo_codes
WITH counts AS (
    SELECT
        count(*) AS rows_kept,
        count(temp_max + temp_min) FILTER (temp_mean IS NULL) AS means_imputed,
        count(*) - count(precipitation) AS rain_filled,
        count(DISTINCT weathercode) AS codes_seen,
        count(DISTINCT wmo_code) AS codes_matched
    FROM plausible_rows LEFT JOIN wmo_codes ON wmo_code = weathercode
)
SELECT
    rows_read,
    rows_read - rows_kept AS rows_removed,
    rows_kept,
    means_imputed,
    (100 * means_imputed / nullif(rows_kept, 0))::DECIMAL(28, 9)::DECIMAL(18, 2) AS pct_imputed,
    rain_filled,
    (100 * rain_filled / nullif(rows_kept, 0))::DECIMAL(28, 9)::DECIMAL(18, 2) AS pct_rain_filled,
    codes_seen,
    codes_matched
FROM counts POSITIONAL JOIN (SELECT count(*) AS rows_read FROM weather_raw)
