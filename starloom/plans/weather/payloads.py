"""Validate landed JSON payloads and flatten them into rows.

Each payload is validated independently in the task that scans it, so an invalid payload does not
affect others and no shuffle is needed. The same functions work for batch and streaming.
"""

from collections.abc import Callable, Iterable
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    get,
    json_array_length,
    length,
    lit,
    map_values,
    posexplode,
    posexplode_outer,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DoubleType

from starloom.functions.dates import parse_iso_date
from starloom.functions.documents import (
    allow_duplicate_json_keys,
    as_array,
    as_json,
    as_map,
    as_number,
    as_text,
    is_null_or_missing,
    is_object,
    parse_leading_numbers,
    member,
    parse_json_document,
)
from starloom.operators.conform import with_pushdown_barrier
from starloom.operators.screening import REASON_COLUMN, first_failure_reason
from starloom.plans.weather.tables import CITY_KEY, COUNTRIES_RAW, WEATHER_RAW

# Maps each staging column to its daily series in the weather payload.
DAILY_SERIES_FIELDS = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "temp_mean": "temperature_2m_mean",
    "precipitation": "precipitation_sum",
    "windspeed_max": "windspeed_10m_max",
    "weathercode": "weathercode",
}
COORDINATE_FIELDS = ("latitude", "longitude")

# Maps each staging column to its field path in the country document.
COUNTRY_STRING_FIELDS = {
    "cca2": "cca2",
    "cca3": "cca3",
    "common_name": "name.common",
    "official_name": "name.official",
    "region": "region",
    "subregion": "subregion",
}
COUNTRY_NUMERIC_FIELDS = {"population": "population", "area_km2": "area"}
# Nested fields staged as JSON strings, with the default to use when a field is missing.
COUNTRY_NESTED_DEFAULTS = {
    "languages": "{}",
    "currencies": "{}",
    "timezones": "[]",
    "latlng": "[]",
}

SchemaCheck = Callable[[Column], Column]


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def _parses_as(parser: Callable[[Column], Column]) -> SchemaCheck:
    """Return a check that a value is null, missing or parseable by ``parser``."""
    return lambda value: is_null_or_missing(value) | parser(value).isNotNull()


def _array_of(element_check: SchemaCheck) -> SchemaCheck:
    return lambda value: is_null_or_missing(value) | forall(
        as_array(value), element_check
    )


def _map_of(value_check: SchemaCheck) -> SchemaCheck:
    return lambda value: is_null_or_missing(value) | forall(
        map_values(as_map(value)), value_check
    )


def _object_with(**field_checks: SchemaCheck) -> SchemaCheck:
    def matches_schema(value: Column) -> Column:
        fields_valid = _all_of(
            check(member(value, name)) for name, check in field_checks.items()
        )
        return is_null_or_missing(value) | (is_object(value) & fields_valid)

    return matches_schema


def validate_weather_payloads(payloads_df: DataFrame) -> DataFrame:
    """Return one row per weather payload with its typed fields or a rejection ``reason``.

    The reason is the first failed check among ``no_body``, ``malformed``, ``untagged``,
    ``bad_date``, ``short_series`` and ``bad_value``. Missing series or coordinates, extra values
    and unknown fields are allowed. ``body`` is retained only for rejected payloads.
    """
    allow_duplicate_json_keys(payloads_df.sparkSession)
    series_json = {name: col(f"{name}_json") for name in ["date", *DAILY_SERIES_FIELDS]}
    num_days = size("date")
    raw_dates = coalesce(as_array(member("doc", "daily.time")), array())
    parsed_df = (
        payloads_df.withColumn("doc", parse_json_document("body"))
        .withColumns(
            {
                f"{name}_json": as_json(member("doc", f"daily.{field}"))
                for name, field in {"date": "time", **DAILY_SERIES_FIELDS}.items()
            }
            | {key: as_text(member("doc", key)) for key in CITY_KEY}
            | {
                c: as_number(member("doc", c), WEATHER_RAW.type_of(c))
                for c in COORDINATE_FIELDS
            }
            | {
                "date": transform(
                    raw_dates, lambda raw_date: parse_iso_date(raw_date.cast("string"))
                )
            }
        )
        .withColumns(
            {
                s: parse_leading_numbers(
                    series_json[s], num_days, WEATHER_RAW.type_of(s)
                )
                for s in DAILY_SERIES_FIELDS
            }
        )
    )

    daily = member("doc", "daily")
    reason = first_failure_reason(
        {
            "no_body": col("body").isNotNull(),
            "malformed": is_object("doc")
            & (is_null_or_missing(daily) | is_object(daily))
            & _all_of(
                json_col.isNull() | json_col.startswith("[")
                for json_col in series_json.values()
            ),
            "untagged": col("city_name").isNotNull() & (length("country_code") == 2),
            "bad_date": forall("date", lambda day: day.isNotNull()),
            "short_series": _all_of(
                series_json[s].isNull()
                | (json_array_length(series_json[s]) >= num_days)
                for s in DAILY_SERIES_FIELDS
            ),
            "bad_value": _all_of(
                series_json[s].isNull() | col(s).isNotNull()
                for s in DAILY_SERIES_FIELDS
            )
            & _all_of(
                is_null_or_missing(member("doc", c)) | col(c).isNotNull()
                for c in COORDINATE_FIELDS
            ),
        }
    )
    validated_df = parsed_df.withColumn(REASON_COLUMN, reason).withColumn(
        "body", when(col(REASON_COLUMN).isNotNull(), col("body"))
    )
    return with_pushdown_barrier(
        validated_df.select(
            *payloads_df.columns,
            REASON_COLUMN,
            *CITY_KEY,
            *COORDINATE_FIELDS,
            "date",
            *DAILY_SERIES_FIELDS,
        )
    )


def explode_days(validated_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each payload accepted by `validate_weather_payloads` into one row per day."""
    lineage_cols = [*passthrough_cols, "payload_id"]
    exploded_df = validated_df.filter(col(REASON_COLUMN).isNull()).select(
        *lineage_cols,
        *CITY_KEY,
        *COORDINATE_FIELDS,
        *DAILY_SERIES_FIELDS,
        posexplode("date").alias("day_index", "day"),
    )
    measure_cols = [
        get(series, "day_index").alias(series) for series in DAILY_SERIES_FIELDS
    ]
    return exploded_df.select(
        *lineage_cols,
        "day_index",
        *CITY_KEY,
        *COORDINATE_FIELDS,
        col("day").alias("date"),
        *measure_cols,
    )


def _country_schema_check() -> SchemaCheck:
    string_check = _parses_as(as_text)
    numeric_checks = {
        field: _parses_as(partial(as_number, data_type=COUNTRIES_RAW.type_of(column)))
        for column, field in COUNTRY_NUMERIC_FIELDS.items()
    }
    return _object_with(
        cca3=string_check,
        name=_object_with(common=string_check, official=string_check),
        region=string_check,
        subregion=string_check,
        capital=_array_of(string_check),
        languages=_map_of(string_check),
        currencies=_map_of(_object_with(name=string_check)),
        timezones=_array_of(string_check),
        latlng=_array_of(_parses_as(partial(as_number, data_type=DoubleType()))),
        **numeric_checks,
    )


def validate_country_payloads(payloads_df: DataFrame) -> DataFrame:
    """Return one flattened row per country in each payload, and one row per non-array payload.

    ``reason`` is null or the first failed check among ``no_body``, ``malformed``,
    ``not_an_object``, ``bad_code`` and ``bad_field``. ``body`` holds the JSON of the row's country
    if there is one, and the full payload otherwise.
    """
    allow_duplicate_json_keys(payloads_df.sparkSession)
    parsed_df = with_pushdown_barrier(
        payloads_df.withColumn("countries", as_array(parse_json_document("body")))
    )
    exploded_df = parsed_df.filter(
        col("countries").isNull() | (size("countries") > 0)
    ).select(
        *payloads_df.columns,
        posexplode_outer("countries").alias("element_index", "country"),
    )
    get_field = partial(member, "country")
    flattened_df = exploded_df.withColumns(
        {
            column: as_text(get_field(path))
            for column, path in COUNTRY_STRING_FIELDS.items()
        }
        | {
            c: as_number(get_field(p), COUNTRIES_RAW.type_of(c))
            for c, p in COUNTRY_NUMERIC_FIELDS.items()
        }
        | {
            c: coalesce(as_json(get_field(c)), lit(default))
            for c, default in COUNTRY_NESTED_DEFAULTS.items()
        }
        | {"capital": as_text(get_field("capital[0]")), "raw_json": to_json("country")}
    )
    reason = first_failure_reason(
        {
            "no_body": col("body").isNotNull(),
            "malformed": col("element_index").isNotNull(),
            "not_an_object": is_object("country"),
            "bad_code": length("cca2") == 2,
            "bad_field": _country_schema_check()(col("country")),
        }
    )
    validated_df = flattened_df.withColumns(
        {REASON_COLUMN: reason, "body": coalesce("raw_json", "body")}
    )
    return with_pushdown_barrier(validated_df.drop("country"))
