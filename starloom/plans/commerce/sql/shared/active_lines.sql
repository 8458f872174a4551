-- The lines of active orders and known products.
-- uses: measured_lines, distinct_headers
SELECT l.*, product_name, category, subcategory, brand, order_date, payment_method
FROM measured_lines l
JOIN distinct_headers h USING (order_id)
JOIN shop_products USING (product_id)
WHERE h.is_active
