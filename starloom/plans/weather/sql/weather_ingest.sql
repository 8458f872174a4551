-- uses: weather_documents, payload_quarantine
WITH series AS (
    SELECT
        payload_id,
        doc ->> 'city_name' AS city_name,
        doc ->> 'country_code' AS country_code,
        doc ->> 'latitude' AS latitude,
        doc ->> 'longitude' AS longitude,
        list_zip(
            range(len(dates)),
            dates,
            doc ->> '$.daily.temperature_2m_max[*]',
            doc ->> '$.daily.temperature_2m_min[*]',
            doc ->> '$.daily.temperature_2m_mean[*]',
            doc ->> '$.daily.precipitation_sum[*]',
            doc ->> '$.daily.windspeed_10m_max[*]',
            doc ->> '$.daily.weathercode[*]'
        )[:len(dates)] AS days
    FROM weather_documents ANTI JOIN payload_quarantine USING (payload_id)
)
SELECT
    payload_id,
    day[1]::INTEGER AS day_index,
    city_name,
    country_code,
    latitude::DECIMAL(9, 4) AS latitude,
    longitude::DECIMAL(9, 4) AS longitude,
    day[2]::DATE AS date,
    day[3]::DECIMAL(6, 2) AS temp_max,
    day[4]::DECIMAL(6, 2) AS temp_min,
    day[5]::DECIMAL(6, 2) AS temp_mean,
    day[6]::DECIMAL(8, 2) AS precipitation,
    day[7]::DECIMAL(6, 2) AS windspeed_max,
    day[8]::SMALLINT AS weathercode
FROM (SELECT * EXCLUDE (days), unnest(days) AS day FROM series)
