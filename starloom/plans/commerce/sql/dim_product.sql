SELECT
    row_number() OVER (ORDER BY product_id) AS product_key,
    * EXCLUDE (weight_kg, is_active),
    (100 * (unit_price - cost_price) / nullif(unit_price, 0))::DECIMAL(28, 9)::DECIMAL(18, 2)
        AS gross_margin_pct,
    weight_kg,
    is_active
FROM shop_products
