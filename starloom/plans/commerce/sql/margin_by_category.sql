-- uses: active_lines
SELECT
    category,
    avg(margin_pct)::DECIMAL(28, 9)::DECIMAL(18, 1) AS avg_margin_pct,
    min(margin_pct)::DECIMAL(18, 1) AS min_margin_pct,
    max(margin_pct)::DECIMAL(18, 1) AS max_margin_pct,
    sum(line_margin)::DECIMAL(18, 2) AS total_margin
FROM active_lines
GROUP BY ALL
ORDER BY avg_margin_pct DESC NULLS FIRST, category
