-- Every order line with its revenue, cost and margin.
SELECT
    i.*,
    (quantity::DECIMAL(20, 0) * i.unit_price)::DECIMAL(18, 2) AS line_gross,
    (line_gross::DECIMAL(28, 2) * coalesce(discount_pct, 0) * 0.01)::DECIMAL(18, 2) AS discount_amt,
    (line_gross - discount_amt)::DECIMAL(18, 2) AS line_net,
    (quantity::DECIMAL(20, 0) * cost_price)::DECIMAL(18, 2) AS line_cost,
    (line_net - line_cost)::DECIMAL(18, 2) AS line_margin,
    (line_margin / nullif(line_net, 0) * 100)::DECIMAL(28, 9)::DECIMAL(18, 2) AS margin_pct
FROM shop_order_items i LEFT JOIN shop_products USING (product_id)
