-- uses: plausible_rows, wmo_codes
WITH filled AS (
    SELECT
        id, city_name, country_code, latitude, longitude, date, temp_max, temp_min,
        coalesce(temp_mean, round((temp_max + temp_min) * 0.5, 2))::DECIMAL(6, 2) AS temp_mean,
        coalesce(precipitation, 0)::DECIMAL(8, 2) AS precipitation,
        windspeed_max, weathercode
    FROM plausible_rows
)
SELECT
    filled.*,
    (temp_max - temp_min)::DECIMAL(6, 2) AS temp_range,
    month(date)::SMALLINT AS month,
    monthname(date) AS month_name,
    quarter(date)::SMALLINT AS quarter,
    year(date)::SMALLINT AS year,
    dayname(date) AS day_of_week,
    isodow(date) >= 6 AS is_weekend,
    coalesce(description, 'Code ' || weathercode, 'Unknown') AS weather_desc,
    if(
        country_code IN ('AU', 'BR', 'ZA', 'AR', 'NZ'),
        ['Summer', 'Autumn', 'Winter', 'Spring'],
        ['Winter', 'Spring', 'Summer', 'Autumn']
    )[quarter(date + INTERVAL 1 MONTH)] AS season,
    CASE
        WHEN precipitation >= 20 THEN 'Heavy'
        WHEN precipitation >= 5 THEN 'Moderate'
        WHEN precipitation <> 0 THEN 'Light'
        ELSE 'None'
    END AS precip_category,
    precipitation > 0 AS is_rainy,
    coalesce(temp_max > 35, false) AS is_hot_day,
    coalesce(temp_min < 0, false) AS is_freezing_day
FROM filled LEFT JOIN wmo_codes ON wmo_code = weathercode
