-- uses: totalled_orders
WITH years AS (
    SELECT
        year(order_date)::SMALLINT AS year,
        count(*) AS orders,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        sum(gross_margin)::DECIMAL(18, 2) AS gross_profit
    FROM totalled_orders
    WHERE is_active AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (net_revenue / nullif(lag(net_revenue) OVER (ORDER BY year), 0) * 100 - 100)
        ::DECIMAL(28, 9)::DECIMAL(18, 1) AS yoy_growth_pct
FROM years
ORDER BY year
