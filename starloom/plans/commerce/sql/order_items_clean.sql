-- uses: measured_lines
SELECT *
FROM measured_lines
SEMI JOIN shop_orders USING (order_id)
SEMI JOIN shop_products USING (product_id)
WHERE unit_price > 0
