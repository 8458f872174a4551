"""Weather warehouse pipeline stages. Each reads from a source and overwrites its output tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starloom.operators.conform import (
    conform_to_schema,
    nan_to_null,
    add_audit_timestamp,
)
from starloom.operators.keys import add_surrogate_key
from starloom.operators.screening import split_by_reason
from starloom.plans.publishing import write_constraint_report, publish
from starloom.plans.stages import Job, Stage
from starloom.plans.weather import (
    cleaning,
    incremental,
    payloads,
    quality,
    reports,
    star,
    tables,
)
from starloom.plans.weather.conditions import dim_weather_condition
from starloom.session import run_concurrently
from starloom.sources.batches import spread
from starloom.sources.scratch import ScratchScope, materialize
from starloom.sources.tables import Source, Table
from starloom.sources.text_files import JsonLinesFolder
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _report_table(name: str, comment: str) -> Table:
    return Table(tables.REPORTS, name, comment)


CLEANING_COUNTS = Table(
    tables.CLEAN, "cleaning_counts", "Staged days read, removed and kept"
)
CONSTRAINT_REPORT = _report_table(
    "constraint_report", "Staged rows that break a rule of the star"
)
QUALITY = _report_table("quality", "What cleaning removed and filled")
FINDINGS = _report_table("findings", "Leading cities")
REGIONAL_CLIMATE = _report_table("regional_climate", "Climate by world region")

REPORTS = {
    FINDINGS: reports.findings,
    _report_table("hottest_cities", "Hottest cities"): reports.hottest_cities,
    _report_table("coldest_cities", "Coldest cities"): reports.coldest_cities,
    _report_table(
        "precipitation_by_city", "Rain by city"
    ): reports.precipitation_by_city,
    _report_table("monthly_climate", "Climate by month"): reports.monthly_climate,
    _report_table(
        "seasonal_summary", "Climate by local season"
    ): reports.seasonal_summary,
    _report_table(
        "condition_distribution", "Kinds of weather"
    ): reports.condition_distribution,
    _report_table("hottest_days", "Hottest single days"): reports.hottest_days,
    _report_table("freezing_days", "Freezing days by city"): reports.freezing_days,
    REGIONAL_CLIMATE: reports.regional_climate,
    _report_table("windiest_cities", "Wind by city"): reports.windiest_cities,
    _report_table("heat_waves", "Heat waves"): reports.heat_waves,
    _report_table(
        "quarterly_climate", "Climate by city and quarter"
    ): reports.quarterly_climate,
}


def _land_payloads(source: Source, warehouse: Warehouse, table: Table) -> DataFrame:
    """Write payloads to the landing zone as JSON, overwriting the last run, and read them back."""
    landing_zone = JsonLinesFolder(
        warehouse.spark, f"{warehouse.root}/{tables.LANDING}"
    )
    landing_zone.write(table, source.read(table))
    return landing_zone.read(table)


def load_cities(source: Source, warehouse: Warehouse) -> DataFrame:
    """Stage the city list. Coordinates that cannot be cast to the column type become null."""
    cities_df = nan_to_null(source.read(tables.CITY_LIST))
    return warehouse.replace(
        tables.CITIES, conform_to_schema(cities_df, tables.CITIES.schema, lenient=True)
    )


def quarantine_payloads(source: Source, warehouse: Warehouse) -> DataFrame:
    """Write invalid weather payloads to the quarantine table without loading the valid ones."""
    validated_df = payloads.validate_weather_payloads(
        spread(source.read(tables.WEATHER_PAYLOADS))
    )
    return warehouse.replace(
        tables.REJECTED_WEATHER_PAYLOADS, split_by_reason(validated_df).rejects
    )


def ingest_weather(source: Source, warehouse: Warehouse) -> DataFrame:
    """Land the weather payloads, quarantine invalid ones and stage the rest as daily records."""
    landed_df = _land_payloads(source, warehouse, tables.WEATHER_PAYLOADS)
    with ScratchScope(warehouse.spark):
        validated_df = materialize(
            payloads.validate_weather_payloads(spread(landed_df))
        )
        warehouse.replace_all(
            {
                tables.WEATHER_RAW: incremental.as_staged(validated_df),
                tables.REJECTED_WEATHER_PAYLOADS: split_by_reason(validated_df).rejects,
            }
        )
    return warehouse.read(tables.WEATHER_RAW)


def ingest_countries(source: Source, warehouse: Warehouse) -> DataFrame:
    """Land the country payloads, quarantine invalid payloads and records, and stage the rest."""
    validated_df = payloads.validate_country_payloads(
        _land_payloads(source, warehouse, tables.COUNTRY_PAYLOADS)
    )
    with ScratchScope(warehouse.spark):
        valid_df, rejected_df = split_by_reason(materialize(validated_df))
        keyed_df = add_surrogate_key(valid_df, "id", ["payload_id", "element_index"])
        warehouse.replace_all(
            {
                tables.COUNTRIES_RAW: add_audit_timestamp(keyed_df, "ingested_at"),
                tables.REJECTED_COUNTRY_PAYLOADS: rejected_df,
            }
        )
    return warehouse.read(tables.COUNTRIES_RAW)


def clean_weather(source: Source, warehouse: Warehouse) -> DataFrame:
    """Write the cleaned weather table, a CSV copy, and counts of rows read, removed and kept."""
    staged_df = source.read(tables.WEATHER_RAW)
    input_metrics = Observation()
    output_metrics = Observation()
    cleaned_df = cleaning.clean_days(
        staged_df.observe(input_metrics, F.count("*").alias("rows"))
    )

    def build_row_counts() -> DataFrame:
        rows_read, rows_kept = (
            metrics.get.get("rows", 0) for metrics in (input_metrics, output_metrics)
        )
        row_counts = {
            "rows_read": rows_read,
            "rows_removed": rows_read - rows_kept,
            "rows_kept": rows_kept,
        }
        log.info("Days read: %d, removed: %d, kept: %d", *row_counts.values())
        columns = (
            lit(count).cast("long").alias(name) for name, count in row_counts.items()
        )
        return warehouse.spark.range(1, numPartitions=1).select(*columns)

    observed_df = cleaned_df.observe(output_metrics, F.count("*").alias("rows"))
    warehouse.replace_all(
        {tables.WEATHER_CLEAN: observed_df}, {CLEANING_COUNTS: build_row_counts}
    )
    return warehouse.read(tables.WEATHER_CLEAN)


def clean_countries(source: Source, warehouse: Warehouse) -> DataFrame:
    """Write the cleaned countries table and a CSV copy."""
    cleaned_df = cleaning.clean_countries(source.read(tables.COUNTRIES_RAW))
    return warehouse.replace(tables.COUNTRIES_CLEAN, cleaned_df)


def _write_star(
    warehouse: Warehouse,
    staged_df: DataFrame,
    weather_df: DataFrame,
    clean_countries_df: DataFrame,
) -> None:
    dim_date_df, dim_country_df = run_concurrently(
        warehouse.spark,
        [
            partial(star.dim_date, staged_df),
            partial(star.dim_country, clean_countries_df),
        ],
    )
    dim_condition_df = dim_weather_condition(warehouse.spark)
    matched_df, unmatched_df = star.resolve_country_keys(weather_df, dim_country_df)
    dim_city_df = star.build_dim_city(matched_df)
    star_dfs = {
        tables.DIM_DATE: dim_date_df,
        tables.DIM_COUNTRY: dim_country_df,
        tables.DIM_CITY: dim_city_df,
        tables.DIM_WEATHER_CONDITION: dim_condition_df,
        tables.FACT_WEATHER: star.build_fact_weather(
            matched_df, dim_date_df, dim_city_df, dim_condition_df
        ),
    }
    publish(warehouse, star_dfs, tables.STAR_TABLES)
    warehouse.replace(tables.REJECTED_OBSERVATIONS, unmatched_df)


def build_star(source: Source, warehouse: Warehouse) -> None:
    """Write the star schema from cleaned staging. The date dimension spans all of raw staging."""
    weather_df = source.read(tables.WEATHER_CLEAN)
    countries_df = source.read(tables.COUNTRIES_CLEAN)
    with ScratchScope(warehouse.spark):
        _write_star(
            warehouse, source.read(tables.WEATHER_RAW), weather_df, countries_df
        )


def build_star_from_raw(source: Source, warehouse: Warehouse) -> None:
    """Write the same star schema as `build_star` from raw staging, cleaning the data inline."""
    staged_df = source.read(tables.WEATHER_RAW)
    countries_df = cleaning.clean_countries(source.read(tables.COUNTRIES_RAW))
    with ScratchScope(warehouse.spark):
        _write_star(warehouse, staged_df, staged_df, countries_df)


def validate_staging(source: Source, warehouse: Warehouse) -> DataFrame:
    """Write the star schema constraint report for raw staging, and mark it as passed if valid."""
    weather_df = source.read(tables.WEATHER_RAW)
    countries_df = source.read(tables.COUNTRIES_RAW)
    return write_constraint_report(
        warehouse,
        CONSTRAINT_REPORT,
        quality.constraint_report(weather_df, countries_df),
    )


def store_reports(source: Source, warehouse: Warehouse) -> DataFrame:
    """Write all star schema reports and the staging data quality report; return the findings."""
    with ScratchScope(warehouse.spark):
        climate = reports.Climate.of_star(warehouse).for_many_reports()
        report_builders = {
            table: partial(report_fn, climate) for table, report_fn in REPORTS.items()
        }
        report_builders[QUALITY] = partial(
            quality.cleaning_effects, source.read(tables.WEATHER_RAW)
        )
        warehouse.replace_all(report_builders)
    return warehouse.read(FINDINGS)


JOB = Job(
    "weather",
    (
        Stage("ingest-weather", ingest_weather, reads_inputs=True),
        Stage("ingest-countries", ingest_countries, reads_inputs=True),
        Stage("clean-weather", clean_weather),
        Stage("clean-countries", clean_countries),
        Stage("model", build_star),
        Stage("report", store_reports),
    ),
)
