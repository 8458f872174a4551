-- uses: customer_orders
SELECT
    loyalty_tier,
    count(DISTINCT customer_id) AS customers,
    count(order_id) AS orders,
    sum(order_value)::DECIMAL(18, 2) AS net_revenue,
    avg(order_value)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_order_value,
    (net_revenue / customers)::DECIMAL(28, 9)::DECIMAL(18, 2) AS revenue_per_customer
FROM customer_orders
GROUP BY loyalty_tier
ORDER BY net_revenue DESC, loyalty_tier
