-- Every customer with each of their active orders, or once with nulls if there is none.
-- uses: current_customers, totalled_orders
SELECT customer_id, loyalty_tier, age_group, country_code, order_id, net_revenue AS order_value
FROM current_customers LEFT JOIN (FROM totalled_orders WHERE is_active) USING (customer_id)
