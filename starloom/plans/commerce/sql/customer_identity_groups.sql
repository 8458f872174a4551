WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
    FROM shop_customers
    WHERE regexp_full_match(address, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
), links AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY address) AS b FROM addresses
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION
    SELECT b, origin
    FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = customer_id
    WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
