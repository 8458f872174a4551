"""Build the dimension and fact tables of the weather star schema, and their denormalized views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    datediff,
    dayname,
    dayofmonth,
    dayofyear,
    explode,
    expr,
    lit,
    max_by,
    month,
    monthname,
    quarter,
    sequence,
    weekday,
    weekofyear,
    when,
    year,
)

from starloom.functions import dates
from starloom.operators.conform import conform_to_schema, add_audit_timestamp
from starloom.operators.joins import lookup_join
from starloom.operators.keys import add_surrogate_key
from starloom.operators.screening import REASON_COLUMN, ValidationResult
from starloom.plans.publishing import Star
from starloom.plans.weather import cleaning
from starloom.plans.weather.payloads import COORDINATE_FIELDS, DAILY_SERIES_FIELDS
from starloom.plans.weather.tables import (
    CITY_KEY,
    CITY_DAY_KEY,
    DIM_CITY,
    DIM_COUNTRY,
    DIM_DATE,
    DIM_WEATHER_CONDITION,
    FACT_WEATHER,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

# Joining on the fact table's partition column lets date dimension filters prune its partitions.
_CALENDAR_KEY_COLUMNS = ["sk_date", "month_key"]


def dim_date(staged_days: DataFrame) -> DataFrame:
    """Build the date dimension for the full range of staged years, with keys in date order."""
    year_range = staged_days.agg(year(F.min("date")), year(F.max("date"))).toDF(
        "first", "last"
    )
    years = year_range.select("first", explode(sequence("first", "last")).alias("year"))
    dates_in_year = expr("sequence(make_date(year, 1, 1), make_date(year, 12, 31))")
    full_date = col("full_date")
    calendar = years.select(
        "first", explode(dates_in_year).alias("full_date")
    ).withColumns(
        {
            "sk_date": datediff(full_date, expr("make_date(first, 1, 1)")) + 1,
            "year": year(full_date),
            "quarter": quarter(full_date),
            "quarter_label": dates.quarter_label(full_date),
            "month": month(full_date),
            "month_name": dates.month_name(month(full_date)),
            "month_abbr": monthname(full_date),
            "week_of_year": weekofyear(full_date),
            "day_of_month": dayofmonth(full_date),
            "day_of_week": weekday(full_date),
            "day_name": dates.day_name(full_date),
            "day_abbr": dayname(full_date),
            "is_weekend": dates.is_weekend(full_date),
            "is_leap_year": dates.is_leap_year(full_date),
            "day_of_year": dayofyear(full_date),
            "month_key": dates.month_key(full_date),
        }
    )
    return materialize(conform_to_schema(calendar, DIM_DATE.schema))


def dim_country(clean_countries: DataFrame) -> DataFrame:
    """Build the country dimension: one row per code that has a name, with keys in code order."""
    countries = cleaning.get_latest_countries(clean_countries)
    renamed = countries.withColumnRenamed("languages_str", "languages")
    return add_surrogate_key(
        renamed.select(DIM_COUNTRY.attributes), DIM_COUNTRY.key, DIM_COUNTRY.unique
    )


def resolve_country_keys(
    daily_weather: DataFrame, countries: DataFrame
) -> ValidationResult:
    """Look up ``sk_country`` for the latest row per city and day, rejecting unmatched rows.

    Matched rows get their surrogate key here, so the city dimension and the fact table can share
    one materialized copy.
    """
    staged = daily_weather.select(
        "id", *CITY_DAY_KEY, *COORDINATE_FIELDS, *DAILY_SERIES_FIELDS
    )
    country_keys = countries.select(col("cca2").alias("country_code"), "sk_country")
    matched = lookup_join(
        cleaning.get_latest_days(staged),
        country_keys,
        "country_code",
        "inner",
        sample_from=daily_weather,
    )
    unmatched = cleaning.get_latest_days(
        lookup_join(staged, country_keys, "country_code", "left_anti")
    )
    rejects = unmatched.withColumn(REASON_COLUMN, lit("unknown_country"))
    return ValidationResult(add_surrogate_key(matched, FACT_WEATHER.key), rejects)


def build_dim_city(observations: DataFrame) -> DataFrame:
    """Build the city dimension: one row per observed city, with its latest complete coordinates.

    Surrogate keys are ordered by name and country code, so reports can break ties on the key alone.
    """
    has_coordinates = col("latitude").isNotNull() & col("longitude").isNotNull()
    recency = when(has_coordinates, col("id"))
    cities = (
        observations.groupBy(*CITY_KEY, "sk_country")
        .agg(
            *(
                max_by(coordinate, recency).alias(coordinate)
                for coordinate in COORDINATE_FIELDS
            )
        )
        .withColumn("hemisphere", when(col("latitude") < 0, "S").otherwise("N"))
    )
    return add_surrogate_key(cities, DIM_CITY.key, DIM_CITY.unique)


def build_fact_weather(
    observations: DataFrame,
    calendar: DataFrame,
    cities: DataFrame,
    conditions: DataFrame,
) -> DataFrame:
    """Build the fact table: one row per city and day, with surrogate keys replacing natural keys.

    Only the weather code lookup has a fixed size, so only it gets a broadcast hint. The other joins
    need no skew handling, since each city has at most one row per day at this point.
    """
    date_keys = calendar.select(col("full_date").alias("date"), "sk_date")
    condition_keys = conditions.select(
        col("wmo_code").alias("weathercode"), "sk_condition"
    )
    joined = (
        observations.join(cities.select(*CITY_KEY, "sk_city"), CITY_KEY, "left")
        .join(date_keys, "date", "left")
        .join(broadcast(condition_keys), "weathercode", "left")
        .withColumn("month_key", dates.month_key("date"))
    )
    facts = add_audit_timestamp(
        cleaning.enrich_days(cleaning.impute_missing_readings(joined)), "loaded_at"
    )
    return facts.select(FACT_WEATHER.schema.names)


def read_cities_with_country(warehouse: Warehouse) -> DataFrame:
    """Read the city dimension with each city's country name (``country``) and ``region``."""
    countries = warehouse.read(DIM_COUNTRY)
    country_lookup = countries.select(
        "sk_country", col("common_name").alias("country"), "region"
    )
    return lookup_join(warehouse.read(DIM_CITY), country_lookup, "sk_country", "inner")


def read_observations(warehouse: Warehouse) -> DataFrame:
    """Read the fact table with ``date`` and, for rows that have a condition, ``weathercode``."""
    calendar = warehouse.read(DIM_DATE).select(
        *_CALENDAR_KEY_COLUMNS, col("full_date").alias("date")
    )
    conditions = warehouse.read(DIM_WEATHER_CONDITION)
    weather_codes = conditions.select(
        "sk_condition", col("wmo_code").alias("weathercode")
    )
    return (
        warehouse.read(FACT_WEATHER)
        .join(calendar, _CALENDAR_KEY_COLUMNS)
        .join(broadcast(weather_codes), "sk_condition", "left")
    )


def dated_observations(star: Star) -> DataFrame:
    """Join the fact table to the date dimension so that date filters prune month partitions."""
    return star[FACT_WEATHER].join(star[DIM_DATE], _CALENDAR_KEY_COLUMNS)


VIEWS = (dated_observations,)
