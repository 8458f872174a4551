-- uses: country_ingest
WITH responses AS (
    SELECT *, if(json_valid(body), body, 'null')::JSON AS doc FROM country_payloads
), elements AS (
    SELECT
        *,
        unnest(range(json_array_length(doc)::BIGINT))::INTEGER AS element_index,
        unnest(doc -> '$[*]') AS country
    FROM responses
)
SELECT
    payload_id,
    element_index,
    requested_code,
    fetched_at,
    CASE
        WHEN json_type(country) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
        WHEN json_type(country, 'cca2') = 'VARCHAR' AND len(country ->> 'cca2') = 2 THEN 'bad_field'
        ELSE 'bad_code'
    END AS reason
FROM elements ANTI JOIN country_ingest USING (payload_id, element_index)
UNION ALL
SELECT payload_id, NULL, requested_code, fetched_at, if(body IS NULL, 'no_body', 'malformed')
FROM responses
WHERE json_type(doc) <> 'ARRAY'
