-- Without sales_key, whose order is open.
-- uses: measured_lines, fact_orders
SELECT
    order_id, order_date_key, ship_date_key, customer_id, p.product_id, country_code,
    payment_method, order_status, currency_code, quantity, l.unit_price, discount_pct, discount_amt,
    line_gross, line_net, line_cost, line_margin, margin_pct, shipping_cost, days_to_ship
FROM measured_lines l
LEFT JOIN fact_orders USING (order_id)
LEFT JOIN shop_products p ON p.product_id = l.product_id
