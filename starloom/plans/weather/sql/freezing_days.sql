-- uses: placed_days
SELECT
    city_name,
    country,
    count_if(is_freezing_day)::BIGINT AS freezing_days,
    min(temp_min)::DECIMAL(18, 1) AS coldest_temp_c
FROM placed_days
GROUP BY ALL
ORDER BY freezing_days DESC, city_name, country
