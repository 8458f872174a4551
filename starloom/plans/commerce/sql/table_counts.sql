-- uses: commerce_warehouse_build
SELECT 'commerce_dw.' || table_name AS table_name, row_count FROM commerce_warehouse_build
UNION ALL SELECT 'commerce_staging.shop_countries', count(*) FROM shop_countries
UNION ALL SELECT 'commerce_staging.shop_currencies', count(*) FROM shop_currencies
UNION ALL SELECT 'commerce_staging.shop_customers', count(*) FROM shop_customers
UNION ALL SELECT 'commerce_staging.shop_products', count(*) FROM shop_products
UNION ALL SELECT 'commerce_staging.shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'commerce_staging.shop_order_items', count(*) FROM shop_order_items
