-- uses: totalled_orders
SELECT
    year(order_date)::SMALLINT AS year,
    month(order_date)::SMALLINT AS month_number,
    strftime(order_date, '%b %Y') AS period,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue
FROM totalled_orders
WHERE is_active AND order_date IS NOT NULL
GROUP BY ALL
ORDER BY year, month_number
