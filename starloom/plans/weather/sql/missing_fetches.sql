-- uses: weather_documents
(
    SELECT 'weather' AS kind, country_code, city_name FROM city_list
    EXCEPT
    SELECT 'weather', doc ->> 'country_code', doc ->> 'city_name'
    FROM weather_documents
    WHERE json_type(doc, ['country_code', 'city_name']) = ['VARCHAR', 'VARCHAR']
) UNION ALL (
    SELECT 'country', country_code, NULL FROM city_list
    EXCEPT
    SELECT 'country', unnest(if(json_valid(body), body, '[]') ->> '$[*].cca2'), NULL
    FROM country_payloads
)
