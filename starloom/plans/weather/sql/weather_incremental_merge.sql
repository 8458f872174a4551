-- uses: weather_ingest
SELECT DISTINCT ON (city_name, country_code, date)
    city_name, country_code, date, temp_max, temp_min, temp_mean, precipitation, windspeed_max,
    weathercode, payload_id
FROM (FROM weather_raw UNION ALL BY NAME FROM weather_ingest)
WHERE coalesce(temp_max, 0) BETWEEN -80 AND 60 AND coalesce(temp_min, 0) BETWEEN -80 AND 60
ORDER BY payload_id DESC NULLS LAST, day_index DESC, id DESC
