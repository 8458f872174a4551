-- Staged rows whose temperatures are missing or possible.
SELECT *
FROM weather_raw
WHERE coalesce(temp_max, 0) BETWEEN -80 AND 60 AND coalesce(temp_min, 0) BETWEEN -80 AND 60
