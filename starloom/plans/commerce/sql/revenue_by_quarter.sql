-- uses: totalled_orders
SELECT
    format('{} Q{}', year(order_date), quarter(order_date)) AS period,
    count(*) AS orders,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
    sum(gross_margin)::DECIMAL(18, 2) AS gross_profit,
    avg(net_revenue)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_order_value
FROM totalled_orders
WHERE is_active AND order_date IS NOT NULL
GROUP BY ALL
ORDER BY period
