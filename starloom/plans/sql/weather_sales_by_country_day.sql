-- uses: observed_days, current_customers
WITH weather AS (
    SELECT
        country_code,
        date,
        count(*) AS cities,
        count_if(is_rainy)::BIGINT AS rainy_cities,
        avg(temp_max)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_max_temp_c
    FROM observed_days
    GROUP BY ALL
), sales AS (
    SELECT order_id, customer_id, country_code, order_date
    FROM shop_orders JOIN current_customers USING (customer_id)
    WHERE status NOT IN ('Cancelled', 'Returned')
)
SELECT w.*, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers
FROM weather w
LEFT JOIN sales s ON s.country_code = w.country_code AND s.order_date = w.date::VARCHAR
GROUP BY ALL
