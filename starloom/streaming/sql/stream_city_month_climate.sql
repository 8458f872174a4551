-- uses: observed_days
SELECT
    city_name,
    country_code,
    date_trunc('month', date)::DATE AS month_start,
    count(*) AS observation_days,
    avg(temp_mean)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_temp_c,
    sum(precipitation)::DECIMAL(18, 2) AS total_precip_mm,
    count_if(is_hot_day)::BIGINT AS hot_days,
    count_if(is_freezing_day)::BIGINT AS freezing_days
FROM observed_days
GROUP BY ALL
