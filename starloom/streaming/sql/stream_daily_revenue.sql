-- uses: totalled_orders
SELECT
    order_date,
    count(*) AS orders,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
    sum(shipping_cost)::DECIMAL(18, 2) AS total_shipping
FROM totalled_orders
WHERE is_active AND order_date IS NOT NULL
GROUP BY ALL
