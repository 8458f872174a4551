-- The latest export of each customer, with full name, age and age group.
SELECT
    *,
    regexp_replace(concat(first_name, ' ', last_name), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS full_name,
    CASE WHEN birth_date > DATE '1904-01-01' AND birth_date <= DATE '2025-01-01'
        THEN date_sub('year', birth_date, DATE '2025-01-01')::SMALLINT
    END AS age,
    CASE
        WHEN age < 18 THEN '<18'
        WHEN age <= 24 THEN '18-24'
        WHEN age <= 34 THEN '25-34'
        WHEN age <= 44 THEN '35-44'
        WHEN age <= 54 THEN '45-54'
        WHEN age <= 64 THEN '55-64'
        WHEN age >= 65 THEN '65+'
    END AS age_group
FROM shop_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC) = 1
