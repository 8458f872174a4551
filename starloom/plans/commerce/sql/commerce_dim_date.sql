SELECT
    strftime(d, '%Y%m%d')::INTEGER AS date_key,
    d AS full_date,
    isodow(d)::SMALLINT AS day_of_week,
    dayname(d) AS day_name,
    day(d)::SMALLINT AS day_of_month,
    dayofyear(d)::SMALLINT AS day_of_year,
    week(d)::SMALLINT AS week_of_year,
    month(d)::SMALLINT AS month_number,
    monthname(d) AS month_name,
    strftime(d, '%b') AS month_short,
    quarter(d)::SMALLINT AS quarter,
    'Q' || quarter(d) AS quarter_name,
    year(d)::SMALLINT AS year,
    year(d)::SMALLINT AS fiscal_year,
    isodow(d) >= 6 AS is_weekend,
    false AS is_holiday,
    ['Winter', 'Spring', 'Summer', 'Autumn'][quarter(d + INTERVAL 1 MONTH)] AS season,
    (SELECT count(DISTINCT order_id) FROM shop_orders WHERE order_date = d::TEXT) AS staged_orders
FROM (SELECT DATE '2021-01-01' + range::INTEGER AS d FROM range(2191))
