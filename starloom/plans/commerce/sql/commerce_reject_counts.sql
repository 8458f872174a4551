-- uses: shop_countries_clean, dated_rates, products_clean, customers_clean, surviving_orders
WITH rejects(entity, reason) AS (
    SELECT 'countries', if(length(trim(country_code, ' ')) IN (2, 3), 'duplicate_code', 'bad_code')
    FROM shop_countries ANTI JOIN shop_countries_clean USING (row_id)
    UNION ALL
    SELECT 'currencies', CASE
        WHEN length(trim(currency_code, ' ')) IS DISTINCT FROM 3 THEN 'bad_code'
        WHEN coalesce(rate_per_usd, 0) <= 0 THEN 'bad_rate'
        WHEN row_id NOT IN (SELECT row_id FROM dated_rates) THEN 'bad_date'
    END
    FROM shop_currencies
    UNION ALL
    SELECT 'products', CASE
        WHEN sku NOT NULL AND product_id > min(product_id) OVER (PARTITION BY sku)
            THEN 'duplicate_sku'
        WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price'
        WHEN cost_price IS NULL OR cost_price > unit_price THEN 'bad_cost'
    END
    FROM shop_products
    UNION ALL
    SELECT 'customers', CASE
        WHEN NOT regexp_full_match(address, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
            THEN 'bad_email'
        WHEN customer_id > min(customer_id) OVER (PARTITION BY address) THEN 'duplicate_email'
        WHEN customer_id NOT IN (SELECT customer_id FROM customers_clean) THEN 'impossible_age'
    END
    FROM (SELECT *, coalesce(lower(trim(email, ' ')), '') AS address FROM current_customers)
    UNION ALL
    SELECT 'orders', if(order_date IS NULL, 'bad_order_date', 'unknown_customer')
    FROM distinct_headers ANTI JOIN surviving_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', CASE
        WHEN o.order_id IS NULL THEN 'unknown_order'
        WHEN p.product_id IS NULL THEN 'unknown_product'
        WHEN coalesce(i.unit_price, 0) <= 0 THEN 'bad_price'
    END
    FROM shop_order_items i
    LEFT JOIN surviving_orders o ON o.order_id = i.order_id
    LEFT JOIN products_clean p ON p.product_id = i.product_id
)
SELECT entity, reason, count(*) AS rejected_rows FROM rejects WHERE reason NOT NULL GROUP BY ALL
