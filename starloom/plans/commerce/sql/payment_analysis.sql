-- uses: totalled_orders, dim_payment
WITH paid AS (FROM totalled_orders JOIN dim_payment USING (payment_method))
SELECT
    payment_method,
    payment_type,
    is_digital,
    count(*) AS orders,
    (100 * count(*) / (SELECT count(*) FROM paid))::DECIMAL(28, 9)::DECIMAL(18, 1) AS pct_of_orders,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue
FROM paid
GROUP BY ALL
ORDER BY orders DESC, payment_method
