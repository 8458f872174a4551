-- uses: revenue_by_category
SELECT category, net_revenue, avg_margin_pct AS avg_margin
FROM revenue_by_category
ORDER BY net_revenue DESC NULLS FIRST, category
