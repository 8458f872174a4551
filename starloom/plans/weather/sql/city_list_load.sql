SELECT
    city_name,
    country_code,
    try_cast(latitude::VARCHAR AS DECIMAL(9, 4)) AS latitude,
    try_cast(longitude::VARCHAR AS DECIMAL(9, 4)) AS longitude
FROM city_list
