SELECT
    row_number() OVER (ORDER BY customer_id, exported_at) AS version_key,
    *,
    lead(exported_at) OVER (PARTITION BY customer_id ORDER BY exported_at) AS superseded_at
FROM (SELECT DISTINCT * FROM shop_customers)
