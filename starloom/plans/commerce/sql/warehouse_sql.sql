-- uses: active_lines
SELECT
    year(order_date)::SMALLINT AS year,
    category,
    payment_method,
    count(DISTINCT order_id) AS orders,
    sum(line_net)::DECIMAL(18, 2) AS net_revenue
FROM active_lines
WHERE order_date IS NOT NULL
GROUP BY ALL
