-- The clean lines whose order and product are clean too.
-- uses: order_items_clean, surviving_orders, products_clean
SELECT l.*, status, category
FROM order_items_clean l
JOIN surviving_orders USING (order_id)
JOIN products_clean USING (product_id)
