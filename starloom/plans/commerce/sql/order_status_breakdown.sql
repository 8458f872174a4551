-- uses: totalled_orders
SELECT
    status AS order_status,
    count(*) AS orders,
    (100 * orders / (SELECT count(*) FROM totalled_orders))::DECIMAL(28, 9)::DECIMAL(18, 1) AS pct,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
    sum(gross_margin)::DECIMAL(18, 2) AS gross_margin
FROM totalled_orders
GROUP BY status
ORDER BY orders DESC, order_status
