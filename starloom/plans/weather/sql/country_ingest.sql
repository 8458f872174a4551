WITH listed AS (
    SELECT payload_id, json_extract(if(json_valid(body), body, '[]'), '$[*]') AS countries
    FROM country_payloads
), elements AS (
    SELECT payload_id, unnest(range(len(countries))) AS element_index, unnest(countries) AS doc
    FROM listed
)
SELECT
    payload_id,
    element_index::INTEGER AS element_index,
    doc ->> 'cca2' AS cca2,
    doc ->> 'cca3' AS cca3,
    doc ->> '$.name.common' AS common_name,
    doc ->> '$.name.official' AS official_name,
    doc ->> 'region' AS region,
    doc ->> 'subregion' AS subregion,
    try_cast(doc ->> 'population' AS BIGINT) AS population,
    try_cast(doc ->> 'area' AS DECIMAL(15, 2)) AS area_km2,
    doc ->> '$.capital[0]' AS capital,
    coalesce(doc ->> 'languages', '{}') AS languages,
    coalesce(doc ->> 'currencies', '{}') AS currencies,
    coalesce(doc ->> 'timezones', '[]') AS timezones,
    coalesce(doc ->> 'latlng', '[]') AS latlng,
    doc::VARCHAR AS raw_json
FROM elements
WHERE json_type(doc, 'cca2') = 'VARCHAR' AND length(cca2) = 2
    AND list_has_all(
        ['NULL', 'VARCHAR'],
        json_type(doc, ['cca3', 'region', 'subregion', '$.name.common', '$.name.official'])
        || json_type(doc, '$.capital[*]') || json_type(doc, '$.timezones[*]')
        || json_type(doc, '$.languages.*') || json_type(doc, '$.currencies.*.name')
    )
    AND list_has_all(
        ['NULL', 'OBJECT'],
        json_type(doc, ['name', 'languages', 'currencies']) || json_type(doc, '$.currencies.*')
    )
    AND list_has_all(['NULL', 'ARRAY'], json_type(doc, ['capital', 'timezones', 'latlng']))
    AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(doc, ['population']))
    AND list_has_all(
        ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
        json_type(doc, ['area']) || json_type(doc, '$.latlng[*]')
    )
    AND (population IS NULL) = ((doc ->> 'population') IS NULL)
    AND (area_km2 IS NULL) = ((doc ->> 'area') IS NULL)
