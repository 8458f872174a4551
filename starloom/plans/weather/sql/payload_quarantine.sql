-- uses: weather_documents
WITH fields(path, is_series, size_limit) AS (
    VALUES
        ('$.latitude', false, 99999.99995),
        ('$.longitude', false, 99999.99995),
        ('$.daily.temperature_2m_max', true, 9999.995),
        ('$.daily.temperature_2m_min', true, 9999.995),
        ('$.daily.temperature_2m_mean', true, 9999.995),
        ('$.daily.precipitation_sum', true, 999999.995),
        ('$.daily.windspeed_10m_max', true, 9999.995),
        ('$.daily.weathercode', true, 32768)
), contents AS (
    SELECT
        *,
        coalesce(json_type(doc, path), 'NULL') AS kind,
        if(is_series, json_extract(doc -> path, '$[*]'), [doc -> path]) AS entries
    FROM weather_documents, fields
), faults AS (
    SELECT
        payload_id,
        bool_or(is_series AND kind NOT IN ('NULL', 'ARRAY')) AS is_misshapen,
        bool_or(is_series AND kind = 'ARRAY' AND len(entries) < len(dates)) AS is_short,
        bool_or(len([
            entry FOR entry IN entries[:if(is_series, len(dates), 1)]::VARCHAR[]
            IF entry <> 'null' AND NOT coalesce(
                abs(try_cast(entry AS DOUBLE)) < size_limit
                AND (path <> '$.daily.weathercode' OR try_cast(entry AS DOUBLE) % 1 = 0),
                false
            )
        ]) > 0) AS has_bad_value
    FROM contents
    GROUP BY payload_id
)
SELECT
    payload_id,
    fetched_at,
    CASE
        WHEN body IS NULL THEN 'no_body'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT'
            OR json_type(doc, '$.daily') NOT IN ('NULL', 'OBJECT')
            OR json_type(doc, '$.daily.time') NOT IN ('NULL', 'ARRAY')
            OR is_misshapen THEN 'malformed'
        WHEN json_type(doc, '$.city_name') IS DISTINCT FROM 'VARCHAR'
            OR json_type(doc, '$.country_code') IS DISTINCT FROM 'VARCHAR'
            OR length(doc ->> 'country_code') <> 2 THEN 'untagged'
        WHEN len([
            d FOR d IN dates IF d IS NULL OR try_cast(d AS DATE)::VARCHAR IS DISTINCT FROM d
        ]) > 0 THEN 'bad_date'
        WHEN is_short THEN 'short_series'
        WHEN has_bad_value THEN 'bad_value'
    END AS reason
FROM weather_documents JOIN faults USING (payload_id)
WHERE reason IS NOT NULL
