-- uses: measured_lines, distinct_headers
SELECT
    year(order_date)::SMALLINT AS order_year,
    month(order_date)::SMALLINT AS order_month,
    count(*) AS line_count,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT product_id) AS products,
    sum(line_net)::DECIMAL(18, 2) AS net_revenue
FROM measured_lines LEFT JOIN distinct_headers USING (order_id)
GROUP BY ALL
