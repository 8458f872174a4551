-- uses: order_totals, totalled_orders
SELECT
    CASE
        WHEN o.order_id IS NULL THEN 'lines_only'
        WHEN l.order_id IS NULL THEN 'header_only'
        ELSE 'both'
    END AS presence,
    count(*) AS orders,
    coalesce(sum(l.num_line_items), 0)::BIGINT AS line_rows,
    coalesce(sum(l.net_revenue), 0)::DECIMAL(18, 2) AS line_net,
    coalesce(sum(o.num_line_items), 0)::BIGINT AS order_line_rows,
    coalesce(sum(o.net_revenue), 0)::DECIMAL(18, 2) AS order_net,
    0::BIGINT AS mismatches
FROM order_totals l FULL JOIN totalled_orders o ON o.order_id = l.order_id
GROUP BY ALL
