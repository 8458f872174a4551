SELECT
    row_number() OVER (ORDER BY payment_method) AS payment_key,
    payment_method,
    CASE
        WHEN regexp_matches(lower(payment_method), 'credit|debit') THEN 'Card'
        WHEN regexp_matches(lower(payment_method), 'paypal|wallet') THEN 'Digital Wallet'
        WHEN regexp_matches(lower(payment_method), 'bank|transfer') THEN 'Bank Transfer'
        WHEN regexp_matches(lower(payment_method), 'crypto') THEN 'Crypto'
        WHEN regexp_matches(lower(payment_method), 'later|bnpl') THEN 'BNPL'
        ELSE 'Other'
    END AS payment_type,
    payment_type NOT IN ('Bank Transfer', 'Other') AS is_digital
FROM (SELECT DISTINCT payment_method FROM shop_orders WHERE payment_method IS NOT NULL)
