-- uses: totalled_orders, current_customers
WITH purchases AS (
    SELECT
        *,
        year(order_date) * 12 + month(order_date)
            - dense_rank() OVER (PARTITION BY customer_id ORDER BY last_day(order_date)) AS run
    FROM totalled_orders
    WHERE is_active AND order_date IS NOT NULL
), streaks AS (
    SELECT *, count(DISTINCT last_day(order_date)) OVER (PARTITION BY customer_id, run) AS months
    FROM purchases
), summaries AS (
    SELECT
        customer_id,
        count(order_id) AS orders,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        coalesce(max(months), 0) AS longest_month_streak
    FROM current_customers LEFT JOIN streaks USING (customer_id)
    GROUP BY customer_id
)
SELECT *, if(net_revenue IS NULL, NULL, rank() OVER (ORDER BY net_revenue DESC)) AS revenue_rank
FROM summaries
