-- uses: placed_days
WITH cities AS (
    SELECT
        city_name,
        country_code,
        country,
        avg(temp_max) AS hottest,
        avg(temp_min) AS coldest,
        sum(precipitation)::DOUBLE AS wettest,
        count_if(is_rainy)::DOUBLE AS most_rainy_days,
        avg(windspeed_max) AS windiest,
        count_if(is_freezing_day)::DOUBLE AS most_freezing_days,
        max(temp_max)::DOUBLE AS hottest_day,
        avg(temp_range) AS most_varied
    FROM placed_days
    GROUP BY ALL
), figures AS (
    UNPIVOT cities ON COLUMNS(* EXCLUDE (city_name, country_code, country))
    INTO NAME insight VALUE figure
)
SELECT DISTINCT ON (insight)
    insight, city_name, country_code, country, figure::DECIMAL(28, 9)::DECIMAL(18, 2) AS value
FROM figures
ORDER BY if(insight = 'coldest', value, -value), city_name, country_code
