-- uses: customer_orders
SELECT
    age_group,
    count(DISTINCT customer_id) AS customers,
    count(order_id) AS orders,
    sum(order_value)::DECIMAL(18, 2) AS net_revenue,
    avg(order_value)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_order_value
FROM customer_orders
GROUP BY ALL
ORDER BY net_revenue DESC, age_group
