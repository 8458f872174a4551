WITH firsts AS (
    SELECT *
    FROM shop_products
    QUALIFY sku IS NULL OR product_id = min(product_id) OVER (PARTITION BY sku)
), fenced AS (
    SELECT
        *,
        quantile_cont(unit_price::DECIMAL(18, 4), [0.25, 0.75]) OVER () AS q,
        least(greatest(unit_price, q[1] - 1.5 * (q[2] - q[1])), q[2] + 1.5 * (q[2] - q[1])) AS held,
        held::DECIMAL(10, 2) AS price
    FROM firsts
    WHERE unit_price > 0 AND cost_price <= unit_price
)
SELECT
    * EXCLUDE (q, held, price) REPLACE (price AS unit_price),
    held <> unit_price AS was_capped,
    (100 * (price - cost_price) / price)::DECIMAL(28, 9)::DECIMAL(18, 2) AS gross_margin_pct
FROM fenced
