-- uses: placed_days
SELECT city_name, min(date) AS start_date, max(date) AS end_date, count(*) AS consecutive_days
FROM placed_days
WHERE is_hot_day
GROUP BY ALL
HAVING consecutive_days >= 3
ORDER BY consecutive_days DESC, start_date, city_name
