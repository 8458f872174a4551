-- uses: shop_countries_clean, currencies_clean, products_clean, customers_clean
-- uses: surviving_orders, surviving_lines
SELECT *, rows_read - rows_kept AS rows_removed
FROM (
    SELECT 'countries', (SELECT count(*) FROM shop_countries), count(*) FROM shop_countries_clean
    UNION ALL
    SELECT 'currencies', (SELECT count(*) FROM shop_currencies), count(*) FROM currencies_clean
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM shop_products), count(*) FROM products_clean
    UNION ALL
    SELECT 'customers', (SELECT count(*) FROM shop_customers), count(*) FROM customers_clean
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM shop_orders), count(*) FROM surviving_orders
    UNION ALL
    SELECT 'order_items', (SELECT count(*) FROM shop_order_items), count(*) FROM surviving_lines
) AS counts(entity, rows_read, rows_kept)
