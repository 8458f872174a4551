-- uses: fact_sales, fact_orders
SELECT
    table_name, order_date_key, order_status,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT country_code) AS countries,
    sum(units)::BIGINT AS units_sold,
    sum(revenue)::DECIMAL(18, 2) AS net_revenue,
    sum(profit)::DECIMAL(18, 2) AS gross_profit
FROM (
    SELECT
        'fact_sales' AS table_name, order_date_key, order_status, customer_id, country_code,
        quantity AS units, line_net AS revenue, line_margin AS profit
    FROM fact_sales
    UNION ALL
    SELECT
        'fact_orders', order_date_key, order_status, customer_id, country_code,
        total_quantity, net_revenue, gross_margin
    FROM fact_orders
)
GROUP BY ALL
