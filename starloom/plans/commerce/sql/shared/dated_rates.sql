-- The positive exported rates that have a real date, with normalised codes.
SELECT
    row_id,
    upper(trim(currency_code, ' ')) AS currency_code,
    rate_per_usd,
    try_cast(rate_date AS DATE) AS rate_date
FROM shop_currencies r
WHERE rate_per_usd > 0 AND try_cast(r.rate_date AS DATE)::VARCHAR = r.rate_date
