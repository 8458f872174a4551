-- Without message, whose wording is open.
-- uses: revenue_by_category, geo_by_region, customer_segments, margin_by_category
-- uses: payment_analysis, order_status_breakdown, shipping_performance, revenue_by_year
WITH amounts(insight, subject, value) AS (
    SELECT 'top_category', category, net_revenue FROM revenue_by_category
    UNION ALL
    SELECT 'top_region', region, net_revenue FROM geo_by_region
    UNION ALL
    SELECT 'top_tier', loyalty_tier, net_revenue FROM customer_segments WHERE net_revenue NOT NULL
), shares(insight, subject, value, standing) AS (
    SELECT 'best_margin', category, avg_margin_pct, avg_margin_pct FROM margin_by_category
    UNION ALL
    SELECT 'top_payment', payment_method, pct_of_orders, orders FROM payment_analysis
    UNION ALL
    SELECT 'cancel_return_rate', NULL, sum(if(order_status IN ('Cancelled', 'Returned'), pct, 0)), 0
    FROM order_status_breakdown HAVING count(*) > 0
    UNION ALL
    SELECT 'shipped_within_5_days', NULL, sum(if(shipping_band LIKE '%Slow)', 0, pct)), 0
    FROM shipping_performance HAVING count(*) > 0
    UNION ALL
    SELECT 'latest_growth', year::VARCHAR, yoy_growth_pct, year FROM revenue_by_year
    WHERE yoy_growth_pct IS NOT NULL
)
SELECT insight, subject, value
FROM (
    SELECT *, value AS standing FROM amounts
    UNION ALL
    SELECT insight, subject, value::DECIMAL(18, 2), standing::DECIMAL(18, 2) FROM shares
)
QUALIFY row_number() OVER (PARTITION BY insight ORDER BY standing DESC NULLS FIRST, subject) = 1
