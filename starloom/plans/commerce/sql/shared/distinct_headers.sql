-- Each order once. A date is null unless it is written yyyy-MM-dd and lies in the calendar.
WITH calendar AS (SELECT DATE '2021-01-01' + range::INTEGER AS day FROM range(2191))
SELECT DISTINCT
    o.* REPLACE (ordered.day AS order_date, shipped.day AS ship_date),
    (shipped.day - ordered.day)::SMALLINT AS days_to_ship,
    status NOT IN ('Cancelled', 'Returned') AS is_active
FROM shop_orders o
LEFT JOIN calendar ordered ON ordered.day::VARCHAR = o.order_date
LEFT JOIN calendar shipped ON shipped.day::VARCHAR = o.ship_date
