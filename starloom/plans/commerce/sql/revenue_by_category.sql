-- uses: active_lines
SELECT
    category,
    count(DISTINCT order_id) AS orders,
    sum(quantity)::BIGINT AS units_sold,
    sum(line_net)::DECIMAL(18, 2) AS net_revenue,
    sum(line_margin)::DECIMAL(18, 2) AS gross_profit,
    avg(margin_pct)::DECIMAL(28, 9)::DECIMAL(18, 1) AS avg_margin_pct
FROM active_lines
GROUP BY ALL
ORDER BY net_revenue DESC NULLS FIRST, category
