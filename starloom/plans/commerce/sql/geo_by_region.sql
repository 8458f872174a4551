-- uses: customer_orders, dim_location
SELECT
    region,
    count(*) AS orders,
    sum(order_value)::DECIMAL(18, 2) AS net_revenue,
    avg(order_value)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_order_value
FROM customer_orders JOIN dim_location USING (country_code)
WHERE order_id IS NOT NULL
GROUP BY ALL
ORDER BY net_revenue DESC NULLS FIRST, region
