-- uses: customer_segments
SELECT loyalty_tier, customers, net_revenue AS total_revenue
FROM customer_segments
ORDER BY total_revenue DESC, loyalty_tier
