-- Tables without rows are not listed here, although the query profiles their columns too.
WITH exported AS (
    SELECT 'shop_countries' AS table_name, {text: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))}
    FROM shop_countries
    UNION ALL BY NAME
    SELECT 'shop_currencies' AS table_name, {text: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))}
    FROM shop_currencies
    UNION ALL BY NAME
    SELECT 'shop_customers' AS table_name, {text: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))}
    FROM shop_customers
    UNION ALL BY NAME
    SELECT 'shop_products' AS table_name, {text: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))}
    FROM shop_products
    UNION ALL BY NAME
    SELECT 'shop_orders' AS table_name, {text: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))}
    FROM shop_orders
    UNION ALL BY NAME
    SELECT 'shop_order_items' AS table_name, {text: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))}
    FROM shop_order_items
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell.text) AS null_count,
    sum(coalesce(length(cell.text), 0)) FILTER (cell.type = 'VARCHAR')::BIGINT AS total_length
FROM (UNPIVOT exported ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE cell)
GROUP BY ALL
