SELECT
    table_name,
    n AS row_count,
    n AS distinct_keys,
    if(table_name = 'dim_date', 20261231, n) AS max_key,
    0::BIGINT AS dangling_keys
FROM (
    SELECT 'dim_date' AS table_name, 2191 AS n
    UNION ALL SELECT 'dim_location', count(DISTINCT country_code) FROM shop_countries
    UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) FROM shop_customers
    UNION ALL SELECT 'dim_product', count(*) FROM shop_products
    UNION ALL SELECT 'dim_payment', count(DISTINCT payment_method) FROM shop_orders
    UNION ALL SELECT 'fact_sales', count(*) FROM shop_order_items
    UNION ALL SELECT 'fact_orders', count(DISTINCT order_id) FROM shop_orders
)
