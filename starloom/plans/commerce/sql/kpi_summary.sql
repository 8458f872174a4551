-- uses: totalled_orders, current_customers
SELECT
    count(*) AS total_orders,
    sum(total_quantity)::BIGINT AS units_sold,
    sum(gross_revenue)::DECIMAL(18, 2) AS gross_revenue,
    sum(total_discount)::DECIMAL(18, 2) AS total_discounts,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
    sum(total_cost)::DECIMAL(18, 2) AS total_cogs,
    sum(gross_margin)::DECIMAL(18, 2) AS gross_profit,
    sum(shipping_cost)::DECIMAL(18, 2) AS total_shipping,
    avg(net_revenue) AS avg_order_value,
    count(DISTINCT c.customer_id) AS active_customers
FROM totalled_orders o LEFT JOIN current_customers c ON c.customer_id = o.customer_id
WHERE is_active
