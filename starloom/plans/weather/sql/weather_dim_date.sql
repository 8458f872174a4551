WITH days AS (
    SELECT unnest(generate_series(
        make_date(min(year(date)), 1, 1), make_date(max(year(date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS d
    FROM weather_raw
)
SELECT
    row_number() OVER (ORDER BY d) AS sk_date,
    d AS full_date,
    year(d)::SMALLINT AS year,
    quarter(d)::SMALLINT AS quarter,
    year(d) || 'Q' || quarter(d) AS quarter_label,
    month(d)::SMALLINT AS month,
    monthname(d) AS month_name,
    strftime(d, '%b') AS month_abbr,
    week(d)::SMALLINT AS week_of_year,
    day(d)::SMALLINT AS day_of_month,
    (isodow(d) - 1)::SMALLINT AS day_of_week,
    dayname(d) AS day_name,
    strftime(d, '%a') AS day_abbr,
    isodow(d) >= 6 AS is_weekend,
    count(*) OVER (PARTITION BY year(d)) = 366 AS is_leap_year,
    dayofyear(d)::SMALLINT AS day_of_year
FROM days
