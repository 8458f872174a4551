-- uses: latest_rates
WITH fenced AS (
    SELECT
        *,
        quantile_cont(rate_per_usd::DECIMAL(24, 8), [0.25, 0.75]) OVER () AS q,
        q[1] - 1.5 * (q[2] - q[1]) AS low,
        q[2] + 1.5 * (q[2] - q[1]) AS high
    FROM latest_rates
)
SELECT
    currency_code,
    rate_date,
    rate_per_usd AS raw_rate,
    least(greatest(raw_rate, low), high)::DECIMAL(18, 6) AS rate_per_usd,
    raw_rate NOT BETWEEN low AND high AS was_capped
FROM fenced
