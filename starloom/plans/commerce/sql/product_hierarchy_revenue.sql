-- uses: active_lines
WITH nodes AS (
    SELECT
        (3 - bit_count(grouping(category, subcategory, product_id)))::INTEGER AS depth,
        category,
        subcategory,
        product_id,
        count(DISTINCT order_id) AS orders,
        sum(quantity)::BIGINT AS units_sold,
        sum(line_net)::DECIMAL(18, 2) AS net_revenue
    FROM active_lines
    GROUP BY ROLLUP (category, subcategory, product_id)
    HAVING count(*) > 0
)
SELECT
    *,
    CASE WHEN depth > 0 THEN net_revenue / nullif(sum(net_revenue) OVER siblings, 0) * 100 END
        ::DECIMAL(28, 9)::DECIMAL(18, 1) AS pct_of_parent
FROM nodes
WINDOW siblings AS (PARTITION BY depth, [category, subcategory][:depth - 1])
