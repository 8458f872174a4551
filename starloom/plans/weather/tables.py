"""Weather warehouse table definitions. Temperatures are in °C, rain in mm and wind in km/h."""

from starloom.sources.tables import Table

LANDING = "weather_landing"
STAGING = "weather_staging"
CLEAN = "weather_clean"
STAR = "weather_dw"
REPORTS = "weather_reports"
REJECTS = "weather_rejects"

CITY_KEY = ["city_name", "country_code"]
CITY_DAY_KEY = [*CITY_KEY, "date"]

CITY_COLUMNS = "city_name STRING NOT NULL, country_code STRING NOT NULL"
READING_COLUMNS = """
    temp_max DECIMAL(6,2) COMMENT 'Highest temperature, °C',
    temp_min DECIMAL(6,2) COMMENT 'Lowest temperature, °C',
    temp_mean DECIMAL(6,2) COMMENT 'Mean temperature, °C',
    precipitation DECIMAL(8,2) COMMENT 'Rain and snow, mm',
    windspeed_max DECIMAL(6,2) COMMENT 'Highest wind speed, km/h',
    weathercode SMALLINT COMMENT 'WMO weather code'"""
FLAG_COLUMNS = "is_rainy BOOLEAN, is_hot_day BOOLEAN, is_freezing_day BOOLEAN"

_COORDINATE_COLUMNS = "latitude DECIMAL(9,4), longitude DECIMAL(9,4)"
_STAGED_DAY_COLUMNS = f"""
    id BIGINT NOT NULL COMMENT 'Unique; higher was loaded later',
    {CITY_COLUMNS}, {_COORDINATE_COLUMNS}, date DATE NOT NULL, {READING_COLUMNS}"""
_STAGED_COUNTRY_COLUMNS = """
    id BIGINT NOT NULL COMMENT 'Unique; higher was loaded later',
    cca2 STRING NOT NULL COMMENT 'Two-letter code', cca3 STRING COMMENT 'Three-letter code',
    common_name STRING, official_name STRING, region STRING, subregion STRING,
    population BIGINT, area_km2 DECIMAL(15,2), capital STRING"""

CITY_LIST = Table(
    LANDING,
    "city_list",
    "The cities whose weather is requested.",
    f"{CITY_COLUMNS}, latitude DOUBLE, longitude DOUBLE",
)
WEATHER_PAYLOADS = Table(
    LANDING,
    "weather_payloads",
    "Weather responses as fetched: one JSON document per city and period.",
    "payload_id BIGINT NOT NULL, fetched_at TIMESTAMP NOT NULL, body STRING",
)
COUNTRY_PAYLOADS = Table(
    LANDING,
    "country_payloads",
    "Country responses as fetched: one JSON array per requested code.",
    """payload_id BIGINT NOT NULL, requested_code STRING NOT NULL,
    fetched_at TIMESTAMP NOT NULL, body STRING""",
)

CITIES = Table(
    STAGING,
    "cities",
    "The requested cities, with coordinates in the warehouse's types.",
    f"{CITY_COLUMNS}, {_COORDINATE_COLUMNS}",
)
WEATHER_RAW = Table(
    STAGING,
    "weather_raw",
    "Daily weather as loaded: one row per city, day and load.",
    f"""{_STAGED_DAY_COLUMNS}, ingested_at TIMESTAMP,
    payload_id BIGINT COMMENT 'The response that the row came from, if known',
    day_index INT COMMENT 'Position of the day in that response'""",
)
COUNTRIES_RAW = Table(
    STAGING,
    "countries_raw",
    "Countries as loaded: one row per country and load, nested fields as JSON text.",
    f"""{_STAGED_COUNTRY_COLUMNS}, languages STRING, currencies STRING, timezones STRING, latlng STRING,
    raw_json STRING COMMENT 'The whole document', ingested_at TIMESTAMP,
    payload_id BIGINT COMMENT 'The response that the row came from, if known',
    element_index INT COMMENT 'Position of the country in that response'""",
)

WEATHER_CLEAN = Table(
    CLEAN,
    "weather_clean",
    "Plausible staged days with gaps filled, calendar fields, labels and flags.",
    f"""{_STAGED_DAY_COLUMNS}, temp_range DECIMAL(6,2), month SMALLINT, month_name STRING,
    quarter SMALLINT, year SMALLINT, day_of_week STRING, is_weekend BOOLEAN, weather_desc STRING,
    season STRING, precip_category STRING, {FLAG_COLUMNS}, ingested_at TIMESTAMP""",
    csv_copy=True,
)
COUNTRIES_CLEAN = Table(
    CLEAN,
    "countries_clean",
    "Staged countries with their JSON fields flattened, population density and size tiers.",
    f"""{_STAGED_COUNTRY_COLUMNS}, languages_str STRING, language_count SMALLINT, currency_codes STRING,
    currency_names STRING, timezone_count SMALLINT, pop_density DECIMAL(12,2),
    population_tier STRING, area_tier STRING, ingested_at TIMESTAMP""",
    csv_copy=True,
)
WEATHER_DAILY = Table(
    CLEAN,
    "weather_daily",
    "The newest plausible reading of each city and day, kept current by merges.",
    f"""{CITY_COLUMNS}, date DATE NOT NULL, {READING_COLUMNS},
    payload_id BIGINT, day_index INT""",
    lookup_keys=("date",),
    merge_key=tuple(CITY_DAY_KEY),
)

DIM_DATE = Table(
    STAR,
    "dim_date",
    "One row per day of the years observed.",
    """sk_date BIGINT NOT NULL, full_date DATE NOT NULL, year SMALLINT NOT NULL,
    quarter SMALLINT NOT NULL, quarter_label STRING NOT NULL, month SMALLINT NOT NULL,
    month_name STRING NOT NULL, month_abbr STRING NOT NULL,
    week_of_year SMALLINT NOT NULL COMMENT 'ISO week', day_of_month SMALLINT NOT NULL,
    day_of_week SMALLINT NOT NULL COMMENT 'Monday is 0', day_name STRING NOT NULL,
    day_abbr STRING NOT NULL, is_weekend BOOLEAN NOT NULL, is_leap_year BOOLEAN NOT NULL,
    day_of_year SMALLINT NOT NULL,
    month_key INT NOT NULL COMMENT 'YYYYMM; join the fact on it too, to skip other months'""",
    key="sk_date",
    unique=("full_date",),
    checks={
        "quarter in range": "quarter BETWEEN 1 AND 4",
        "month in range": "month BETWEEN 1 AND 12",
        "weekday in range": "day_of_week BETWEEN 0 AND 6",
    },
)
DIM_COUNTRY = Table(
    STAR,
    "dim_country",
    "One row per country code, from its newest named row.",
    """sk_country BIGINT NOT NULL, cca2 STRING NOT NULL, cca3 STRING, common_name STRING NOT NULL,
    official_name STRING, region STRING, subregion STRING, capital STRING, population BIGINT,
    area_km2 DECIMAL(15,2), pop_density DECIMAL(12,2) COMMENT 'People per km²',
    population_tier STRING, area_tier STRING, languages STRING, language_count SMALLINT,
    currency_codes STRING, currency_names STRING, timezone_count SMALLINT""",
    key="sk_country",
    unique=("cca2",),
)
DIM_CITY = Table(
    STAR,
    "dim_city",
    "One row per observed city, linked to its country.",
    f"""sk_city BIGINT NOT NULL, {CITY_COLUMNS}, sk_country BIGINT NOT NULL, {_COORDINATE_COLUMNS},
    hemisphere STRING NOT NULL""",
    key="sk_city",
    unique=tuple(CITY_KEY),
    references={"sk_country": DIM_COUNTRY},
    checks={"hemisphere valid": "hemisphere IN ('N', 'S')"},
)
DIM_WEATHER_CONDITION = Table(
    STAR,
    "dim_weather_condition",
    "The WMO weather codes with their description and category.",
    """sk_condition BIGINT NOT NULL, wmo_code SMALLINT NOT NULL, description STRING NOT NULL,
    category STRING NOT NULL""",
    key="sk_condition",
    unique=("wmo_code",),
)
FACT_WEATHER = Table(
    STAR,
    "fact_weather_observations",
    "The weather of one city on one day.",
    f"""sk_observation BIGINT NOT NULL, sk_date BIGINT NOT NULL, sk_city BIGINT NOT NULL,
    sk_country BIGINT NOT NULL, sk_condition BIGINT, temp_max DECIMAL(6,2), temp_min DECIMAL(6,2),
    temp_mean DECIMAL(6,2), temp_range DECIMAL(6,2), precipitation DECIMAL(8,2),
    windspeed_max DECIMAL(6,2), season STRING, precip_category STRING, {FLAG_COLUMNS},
    loaded_at TIMESTAMP, month_key INT COMMENT 'YYYYMM'""",
    key="sk_observation",
    unique=("sk_city", "sk_date"),
    references={
        "sk_date": DIM_DATE,
        "sk_city": DIM_CITY,
        "sk_country": DIM_COUNTRY,
        "sk_condition": DIM_WEATHER_CONDITION,
    },
    partition_by="month_key",
    lookup_keys=("sk_city", "sk_date"),
)
STAR_TABLES = (DIM_DATE, DIM_COUNTRY, DIM_CITY, DIM_WEATHER_CONDITION, FACT_WEATHER)

REJECTED_WEATHER_PAYLOADS = Table(
    REJECTS,
    "weather_payloads",
    "Weather responses that could not be loaded, unchanged, with the reason.",
    f"{WEATHER_PAYLOADS.columns}, reason STRING NOT NULL",
)
REJECTED_COUNTRY_PAYLOADS = Table(
    REJECTS,
    "country_payloads",
    "Country responses, or single countries in them, that could not be loaded.",
    f"""{COUNTRY_PAYLOADS.columns}, element_index INT COMMENT 'Null for a whole response',
    reason STRING NOT NULL""",
)
REJECTED_OBSERVATIONS = Table(
    REJECTS,
    "observations",
    "Observations left out of the star because their country is unknown.",
    f"{_STAGED_DAY_COLUMNS}, reason STRING NOT NULL",
)
