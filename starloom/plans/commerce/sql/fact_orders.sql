-- Without order_fact_key, whose order is open.
-- uses: totalled_orders, dim_customer
SELECT
    order_id,
    strftime(order_date, '%Y%m%d')::INTEGER AS order_date_key,
    strftime(ship_date, '%Y%m%d')::INTEGER AS ship_date_key,
    c.customer_id, country_code, payment_method, status AS order_status, currency_code,
    num_line_items, total_quantity, gross_revenue, total_discount, net_revenue, total_cost,
    gross_margin, shipping_cost, days_to_ship
FROM totalled_orders o LEFT JOIN dim_customer c ON c.customer_id = o.customer_id
