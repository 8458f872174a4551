-- Observed days in a country that has a name.
-- uses: observed_days
SELECT d.*, c.common_name AS country, c.region
FROM observed_days d
JOIN (
    SELECT DISTINCT ON (cca2) * FROM countries_raw WHERE common_name IS NOT NULL ORDER BY id DESC
) c ON c.cca2 = d.country_code
