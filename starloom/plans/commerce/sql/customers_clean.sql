-- uses: current_customers
SELECT
    customer_id, full_name, first_name, last_name, address AS email, gender, birth_date, age,
    age_group, signup_date, loyalty_tier, country_code, city
FROM (
    SELECT *, lower(trim(email, ' ')) AS address
    FROM current_customers
    QUALIFY customer_id = min(customer_id) OVER (PARTITION BY address)
)
WHERE regexp_full_match(address, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
    AND (birth_date IS NULL OR age IS NOT NULL)
