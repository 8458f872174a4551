-- Without customer_key, which depends on the order of the batches.
SELECT *, min(exported_at) OVER (PARTITION BY customer_id) AS first_exported_at
FROM shop_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC) = 1
