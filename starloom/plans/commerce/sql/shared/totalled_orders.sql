-- Each order with the totals of its lines.
-- uses: distinct_headers, order_totals
SELECT * FROM distinct_headers LEFT JOIN order_totals USING (order_id)
