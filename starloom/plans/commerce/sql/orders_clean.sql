-- uses: distinct_headers
SELECT
    * EXCLUDE (days_to_ship, is_active),
    year(order_date)::SMALLINT AS order_year,
    quarter(order_date)::SMALLINT AS order_quarter,
    month(order_date)::SMALLINT AS order_month,
    week(order_date)::SMALLINT AS order_week,
    isodow(order_date)::SMALLINT AS order_dow,
    days_to_ship
FROM distinct_headers SEMI JOIN shop_customers USING (customer_id)
WHERE order_date IS NOT NULL
