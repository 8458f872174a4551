-- uses: placed_days, dim_country
WITH cities AS (
    SELECT
        city_name,
        country_code,
        country,
        last(latitude ORDER BY id) FILTER (latitude + longitude IS NOT NULL) AS latitude,
        last(longitude ORDER BY id) FILTER (latitude + longitude IS NOT NULL) AS longitude
    FROM placed_days
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY city_name, country_code) AS sk_city,
    city_name, country_code, sk_country, country, latitude, longitude,
    if(latitude < 0, 'S', 'N') AS hemisphere
FROM cities JOIN dim_country ON cca2 = country_code
