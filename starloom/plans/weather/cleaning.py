"""Clean, enrich and deduplicate staged daily weather and country records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    month,
    quarter,
    size,
    to_json,
    transform,
    try_divide,
    when,
    year,
    zeroifnull,
)

from starloom.functions import dates
from starloom.functions.bands import Bands
from starloom.functions.decimals import midpoint
from starloom.functions.documents import (
    allow_duplicate_json_keys,
    as_array,
    as_text,
    member,
    parse_json_document,
    sorted_entries,
)
from starloom.functions.text import UNKNOWN
from starloom.operators.conform import conform_to_schema
from starloom.operators.dedup import last_per_key
from starloom.plans.weather import conditions
from starloom.plans.weather.tables import CITY_DAY_KEY, COUNTRIES_CLEAN, WEATHER_CLEAN

# Temperature thresholds in degrees Celsius.
VALID_TEMPERATURE_RANGE = (-80, 60)
HOT_THRESHOLD_C = 35
FREEZING_THRESHOLD_C = 0

# Countries that use southern hemisphere seasons.
SOUTHERN_COUNTRIES = ("AU", "BR", "ZA", "AR", "NZ")

# Buckets for precipitation on rainy days (mm), population and area (square km).
RAIN_BANDS = Bands({"Light": 5, "Moderate": 20}, top="Heavy", missing=UNKNOWN)
POPULATION_TIERS = Bands(
    {"Small (<1M)": 10**6, "Medium (1-10M)": 10**7, "Large (10-100M)": 10**8},
    top="Very Large (>100M)",
    missing=UNKNOWN,
)
AREA_TIERS = Bands(
    {
        "Tiny (<10k km2)": 10**4,
        "Small (10-100k km2)": 10**5,
        "Medium (100k-1M km2)": 10**6,
    },
    top="Large (>1M km2)",
    missing=UNKNOWN,
)

# Falsy JSON values as serialised by Spark, excluding the empty array.
_EMPTY_JSON_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "{}")


def has_valid_temperatures() -> Column:
    """Check that ``temp_max`` and ``temp_min`` are each null or within the valid range."""
    max_is_valid, min_is_valid = (
        col(column).isNull() | col(column).between(*VALID_TEMPERATURE_RANGE)
        for column in ("temp_max", "temp_min")
    )
    return max_is_valid & min_is_valid


def filter_valid_days(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null date and valid temperatures."""
    return df.filter(col("date").isNotNull() & has_valid_temperatures())


def impute_missing_readings(df: DataFrame) -> DataFrame:
    """Fill a null mean temperature with the min/max midpoint, and null precipitation with zero."""
    imputed = {
        "temp_mean": coalesce("temp_mean", midpoint("temp_min", "temp_max")),
        "precipitation": zeroifnull("precipitation"),
    }
    return df.withColumns(
        {
            column: value.cast(WEATHER_CLEAN.type_of(column))
            for column, value in imputed.items()
        }
    )


def precip_category(precipitation: str) -> Column:
    """Return the rain intensity label, or the string ``"None"`` for zero precipitation."""
    return when(col(precipitation) == 0, "None").otherwise(
        RAIN_BANDS.label(precipitation)
    )


def enrich_days(df: DataFrame) -> DataFrame:
    """Add temperature range, local season, precipitation category and rainy/hot/freezing flags."""
    flags = {
        "is_rainy": col("precipitation") > 0,
        "is_hot_day": col("temp_max") > HOT_THRESHOLD_C,
        "is_freezing_day": col("temp_min") < FREEZING_THRESHOLD_C,
    }
    return df.withColumns(
        {
            "temp_range": col("temp_max") - col("temp_min"),
            "season": dates.season(
                "date", col("country_code").isin(*SOUTHERN_COUNTRIES)
            ),
            "precip_category": precip_category("precipitation"),
        }
        | {flag: coalesce(condition, lit(False)) for flag, condition in flags.items()}
    )


def clean_days(staged: DataFrame) -> DataFrame:
    """Filter, impute and enrich staged weather rows, without removing duplicates."""
    enriched = enrich_days(
        impute_missing_readings(filter_valid_days(staged))
    ).withColumns(
        {
            "month": month("date"),
            "month_name": dates.month_name(month("date")),
            "quarter": quarter("date"),
            "year": year("date"),
            "day_of_week": dates.day_name("date"),
            "is_weekend": dates.is_weekend("date"),
            "weather_desc": conditions.describe("weathercode"),
        }
    )
    return conform_to_schema(enriched, WEATHER_CLEAN.schema)


def get_latest_days(df: DataFrame) -> DataFrame:
    """Return the most recently loaded valid row per city and day, with its readings unchanged."""
    return last_per_key(filter_valid_days(df), CITY_DAY_KEY, "id")


def build_observations(df: DataFrame) -> DataFrame:
    """Build one imputed, enriched row per city and day from raw or clean staging data.

    Labels are derived after deduplication to keep them out of its shuffle.
    """
    return enrich_days(impute_missing_readings(get_latest_days(df)))


def _join_with_commas(strings: Column) -> Column:
    return array_join(strings, ", ", null_replacement="")


def _count_json_entries(value: Column) -> Column:
    """Return the length of a JSON array. Any other value counts as 1, or as 0 if it is falsy."""
    non_array_count = when(~to_json(value).isin(*_EMPTY_JSON_VALUES), 1)
    return coalesce(array_size(as_array(value)), non_array_count, lit(0))


def clean_countries(staged: DataFrame) -> DataFrame:
    """Parse and summarise the JSON fields of staged countries. Malformed JSON counts as empty."""
    allow_duplicate_json_keys(staged.sparkSession)
    parsed = staged.withColumns(
        {
            "languages": sorted_entries(parse_json_document("languages")),
            "currencies": sorted_entries(parse_json_document("currencies")),
            "timezones": parse_json_document("timezones"),
        }
    )
    currency_names = transform(
        "currencies.value", lambda entry: as_text(member(entry, "name"))
    )
    density = try_divide("population", "area_km2")
    summarized = parsed.withColumns(
        {
            "languages_str": _join_with_commas(transform("languages.value", as_text)),
            "language_count": size("languages"),
            "currency_codes": _join_with_commas(col("currencies.key")),
            "currency_names": _join_with_commas(currency_names),
            "timezone_count": _count_json_entries(col("timezones")),
            "pop_density": density.try_cast(COUNTRIES_CLEAN.type_of("pop_density")),
            "population_tier": POPULATION_TIERS.label("population"),
            "area_tier": AREA_TIERS.label("area_km2"),
        }
    )
    return conform_to_schema(summarized, COUNTRIES_CLEAN.schema)


def get_latest_countries(countries: DataFrame) -> DataFrame:
    """Return the latest row with a non-null name per country code, from raw or clean staging."""
    return last_per_key(
        countries.filter(col("common_name").isNotNull()), ["cca2"], "id"
    )
