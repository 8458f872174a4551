-- uses: totalled_orders
WITH purchases AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM totalled_orders SEMI JOIN shop_customers USING (customer_id)
    WHERE is_active AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS members FROM purchases GROUP BY ALL
)
SELECT
    cohort AS cohort_month,
    date_diff('month', cohort, order_date)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS buyers,
    count(*) AS orders,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
    (100 * buyers / members)::DECIMAL(28, 9)::DECIMAL(18, 1) AS retention_pct
FROM purchases JOIN sizes USING (cohort)
GROUP BY cohort, months_since, members
