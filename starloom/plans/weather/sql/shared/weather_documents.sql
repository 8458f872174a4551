-- Each weather response with its document and its list of dates, where these can be read.
SELECT
    *,
    CASE WHEN json_valid(body) THEN body::JSON END AS doc,
    coalesce(json_extract_string(doc, '$.daily.time[*]'), []) AS dates
FROM weather_payloads
