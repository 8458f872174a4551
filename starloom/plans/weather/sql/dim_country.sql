-- uses: countries_clean
SELECT
    row_number() OVER (ORDER BY cca2) AS sk_country,
    cca2, cca3, common_name, official_name, region, subregion, capital, population, area_km2,
    pop_density, population_tier, area_tier, languages_str AS languages, language_count,
    currency_codes, currency_names, timezone_count
FROM countries_clean
WHERE id IN (SELECT max(id) FROM countries_raw WHERE common_name IS NOT NULL GROUP BY cca2)
