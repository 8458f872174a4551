-- The latest exported rate of each three-letter currency.
-- uses: dated_rates
SELECT *
FROM dated_rates
WHERE length(currency_code) = 3
QUALIFY row_number() OVER (PARTITION BY currency_code ORDER BY rate_date DESC, row_id) = 1
