"""Entry points for the weather pipeline. Each takes a session and a directory of input tables.

Functions that persist tables write to ``warehouse``. If it is omitted, they use a temporary
warehouse in the cluster's checkpoint directory that lasts for the lifetime of the application.
Reports given a ``warehouse`` read its star schema instead of the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.operators.screening import split_by_reason
from starloom.plans.publishing import audit_tables, store
from starloom.plans.weather import (
    cleaning,
    jobs,
    models,
    payloads,
    reports,
    star,
    tables,
)
from starloom.plans.weather.tables import (
    CITY_KEY,
    COUNTRIES_RAW,
    STAR_TABLES,
    WEATHER_RAW,
)
from starloom.sources.merge_table import MergeTable
from starloom.sources.scratch import materialize
from starloom.sources.tables import InputFolder
from starloom.sources.warehouse import Warehouse, open_inputs_and_warehouse


def _read_staged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir).read(WEATHER_RAW)


def _load_climate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> reports.Climate:
    if warehouse:
        return reports.Climate.of_star(warehouse)
    return reports.Climate.of_staging(InputFolder(spark, data_dir))


# Loading and cleaning


def city_list_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the city list, cast to the warehouse schema. Invalid coordinates become null."""
    return jobs.load_cities(*open_inputs_and_warehouse(spark, data_dir, warehouse))


def weather_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the weather payloads and return one row per valid payload and day."""
    staged_df = jobs.ingest_weather(
        *open_inputs_and_warehouse(spark, data_dir, warehouse)
    )
    return staged_df.select(
        "payload_id",
        "day_index",
        *CITY_KEY,
        *payloads.COORDINATE_FIELDS,
        "date",
        *payloads.DAILY_SERIES_FIELDS,
    )


def country_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the country payloads and return one row per valid payload and country."""
    staged_df = jobs.ingest_countries(
        *open_inputs_and_warehouse(spark, data_dir, warehouse)
    )
    lineage_cols = ["payload_id", "element_index"]
    return staged_df.select(
        *lineage_cols, *staged_df.drop("id", "ingested_at", *lineage_cols).columns
    )


def payload_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid weather payloads and return them with their rejection reasons."""
    return jobs.quarantine_payloads(
        *open_inputs_and_warehouse(spark, data_dir, warehouse)
    ).drop("body")


def country_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country payloads and individual country records that fail validation."""
    validated_df = payloads.validate_country_payloads(
        InputFolder(spark, data_dir).read(tables.COUNTRY_PAYLOADS)
    )
    return split_by_reason(validated_df).rejects.select(
        "payload_id", "element_index", "requested_code", "fetched_at", "reason"
    )


def weather_clean(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the valid daily records with imputed values and derived columns."""
    return jobs.clean_weather(
        *open_inputs_and_warehouse(spark, data_dir, warehouse)
    ).drop("ingested_at")


def countries_clean(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the countries with size tiers and flattened languages and currencies."""
    return jobs.clean_countries(
        *open_inputs_and_warehouse(spark, data_dir, warehouse)
    ).drop("ingested_at")


# Star schema


def weather_dim_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the date dimension covering the years in staging."""
    source, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    store(
        warehouse,
        {tables.DIM_DATE: star.dim_date(source.read(WEATHER_RAW))},
        STAR_TABLES,
    )
    return warehouse.read(tables.DIM_DATE).drop("month_key")


def dim_country(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the country dimension."""
    source, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    dim_country_df = star.dim_country(
        cleaning.clean_countries(source.read(COUNTRIES_RAW))
    )
    store(warehouse, {tables.DIM_COUNTRY: dim_country_df}, STAR_TABLES)
    return warehouse.read(tables.DIM_COUNTRY)


def dim_city(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the city and country dimensions and return the cities with their country names."""
    source, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    dim_country_df = star.dim_country(
        cleaning.clean_countries(source.read(COUNTRIES_RAW))
    )
    dim_city_df = star.build_dim_city(
        star.resolve_country_keys(source.read(WEATHER_RAW), dim_country_df).kept
    )
    store(
        warehouse,
        {tables.DIM_COUNTRY: dim_country_df, tables.DIM_CITY: dim_city_df},
        STAR_TABLES,
    )
    return star.read_cities_with_country(warehouse).select(
        "sk_city",
        *CITY_KEY,
        "sk_country",
        "country",
        *payloads.COORDINATE_FIELDS,
        "hemisphere",
    )


def fact_weather(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the star schema and return the fact rows with foreign keys resolved to natural keys."""
    source, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    jobs.build_star_from_raw(source, warehouse)
    climate = reports.Climate.of_star(warehouse)
    excluded_cols = [*tables.FACT_WEATHER.references, "loaded_at", "month_key"]
    return climate.named(climate.days).select(
        "sk_observation",
        col("date").alias("full_date"),
        *CITY_KEY,
        col("weathercode").alias("wmo_code"),
        *(
            column
            for column in tables.FACT_WEATHER.attributes
            if column not in excluded_cols
        ),
    )


def weather_warehouse_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the star schema from raw staging and return an audit of the written tables."""
    source, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    jobs.build_star_from_raw(source, warehouse)
    return audit_tables(warehouse, STAR_TABLES)


def weather_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the star schema and all reports, and return the top city for each of eight metrics."""
    source, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    jobs.build_star_from_raw(source, warehouse)
    return jobs.store_reports(source, warehouse)


def weather_end_to_end(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start_at: str | None = None,
) -> DataFrame:
    """Run or resume the full pipeline from raw payloads and return the stored regional report."""
    source, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    jobs.JOB.run(source, warehouse, start_at)
    return warehouse.read_in_order(jobs.REGIONAL_CLIMATE)


# Reports, computed from the stored star schema or directly from raw staging


def hottest_cities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the five cities with the highest mean daily maximum temperature."""
    return reports.hottest_cities(_load_climate(spark, data_dir, warehouse))


def coldest_cities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the five cities with the lowest mean daily minimum temperature."""
    return reports.coldest_cities(_load_climate(spark, data_dir, warehouse))


def precipitation_by_city(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return total precipitation and the count and percentage of rainy days per city."""
    return reports.precipitation_by_city(_load_climate(spark, data_dir, warehouse))


def monthly_climate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return mean temperature and precipitation per calendar month."""
    return reports.monthly_climate(_load_climate(spark, data_dir, warehouse))


def seasonal_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return mean temperature, precipitation and wind speed per local season."""
    return reports.seasonal_summary(_load_climate(spark, data_dir, warehouse))


def condition_distribution(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the count and percentage of observations per weather category."""
    return reports.condition_distribution(_load_climate(spark, data_dir, warehouse))


def hottest_days(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the ten hottest daily observations across all cities."""
    return reports.hottest_days(_load_climate(spark, data_dir, warehouse))


def freezing_days(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the number of freezing days and the lowest temperature per city."""
    return reports.freezing_days(_load_climate(spark, data_dir, warehouse))


def regional_climate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return temperature, precipitation and wind speed aggregates per world region."""
    return reports.regional_climate(_load_climate(spark, data_dir, warehouse))


def windiest_cities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the mean and maximum wind speed per city."""
    return reports.windiest_cities(_load_climate(spark, data_dir, warehouse))


def heat_waves(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each city's streaks of three or more consecutive days above 35 degrees Celsius."""
    return reports.heat_waves(_load_climate(spark, data_dir, warehouse))


def hot_day_spans(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the legacy heat wave metrics: first, last and count of hot days per city name."""
    return reports.hot_day_spans(_load_climate(spark, data_dir, warehouse))


def quarterly_climate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return mean temperature and precipitation per city name and quarter."""
    return reports.quarterly_climate(_load_climate(spark, data_dir, warehouse))


def weather_findings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the top city for each of eight metrics without writing the star schema."""
    return reports.findings(_load_climate(spark, data_dir, warehouse))


def longest_weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's longest hot, freezing, rainy and dry spell."""
    return reports.longest_spells(
        cleaning.build_observations(_read_staged_days(spark, data_dir))
    )


# Data quality


def weather_constraint_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the star schema constraint violations found in raw staging."""
    return jobs.validate_staging(*open_inputs_and_warehouse(spark, data_dir, warehouse))


# Models


def city_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into four climate types."""
    return models.cluster_cities_by_climate(
        cleaning.build_observations(_read_staged_days(spark, data_dir))
    )


def temp_mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of mean temperature per country and compare to the midpoint baseline."""
    return models.fit_mean_temperature(_read_staged_days(spark, data_dir))
