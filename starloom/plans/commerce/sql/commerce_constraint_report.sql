-- uses: distinct_headers
WITH counts AS (
    SELECT
        count(*) AS rows_checked,
        count(country_code) - count(DISTINCT country_code) AS location_code_unique,
        count(*) - count(country_code || country_name || region) AS location_filled
    FROM shop_countries
    UNION ALL BY NAME
    SELECT
        count(*) AS rows_checked,
        count(*) - count(DISTINCT customer_id) AS customer_id_unique,
        count(country_code) - count(*) FILTER (
            country_code IN (SELECT country_code FROM shop_countries)
        ) AS customer_country_known,
        count(*) FILTER (length(first_name) > 60 OR length(last_name) > 60) AS customer_name_length
    FROM shop_customers
    UNION ALL BY NAME
    SELECT
        count(*) AS rows_checked,
        count(*) - count(DISTINCT product_id) AS product_id_unique,
        count(*) FILTER (length(product_name) > 200) AS product_name_length,
        count(*) FILTER (cost_price > unit_price) AS cost_within_price
    FROM shop_products
    UNION ALL BY NAME
    SELECT
        count(*) AS rows_checked,
        count(*) - count(DISTINCT order_id) AS order_id_unique,
        count(o.customer_id) FILTER (
            o.customer_id NOT IN (SELECT customer_id FROM shop_customers)
        ) AS order_customer_known,
        count(*) FILTER (
            o.order_date IS DISTINCT FROM h.order_date::VARCHAR
            OR o.ship_date IS DISTINCT FROM h.ship_date::VARCHAR
        ) AS order_dates_in_calendar
    FROM shop_orders o JOIN distinct_headers h USING (order_id)
    UNION ALL BY NAME
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) AS line_order_known,
        count(product_id) FILTER (
            product_id NOT IN (SELECT product_id FROM shop_products)
        ) AS line_product_known,
        count(*) FILTER (abs(quantity::DECIMAL(20, 0) * unit_price) >= 1e10) AS line_gross_fits
    FROM shop_order_items
)
SELECT rule, rows_checked, violations, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE rows_checked) INTO NAME rule VALUE violations)
