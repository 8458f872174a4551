-- uses: distinct_headers
WITH bands(shipping_band, from_day) AS (
    VALUES
        ('1-2 days (Express)', -32768),
        ('3-5 days (Standard)', 3),
        ('6-10 days (Slow)', 6),
        ('11+ days (Very Slow)', 11)
), shipped AS (
    FROM distinct_headers ASOF JOIN bands ON days_to_ship >= from_day WHERE status <> 'Processing'
)
SELECT
    shipping_band,
    count(*) AS orders,
    (100 * orders / (SELECT count(*) FROM shipped))::DECIMAL(28, 9)::DECIMAL(18, 1) AS pct,
    avg(shipping_cost)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_shipping_cost
FROM shipped
GROUP BY shipping_band
ORDER BY orders DESC, shipping_band
