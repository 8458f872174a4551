-- uses: current_customers, dim_location
SELECT
    row_number() OVER (ORDER BY customer_id) AS customer_key,
    customer_id, full_name, first_name, last_name, email, gender, birth_date, age, age_group,
    signup_date, loyalty_tier, location_key, l.country_code, city
FROM current_customers c LEFT JOIN dim_location l ON l.country_code = c.country_code
