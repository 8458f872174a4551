"""Streaming jobs for weather responses and staged daily records.

A daily record can be revised at any time, so there is no watermark. State is keyed by city and
month, with one slot per day of the month. State size per key is therefore fixed, and partial
aggregation reduces each task's rows to one per key before the shuffle, however many versions of a
record arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    col,
    date_add,
    dayofmonth,
    explode,
    lit,
    max_by,
    sequence,
    size,
    struct,
    transform,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.decimals import safe_divide, round_decimal
from starloom.operators.runs import daily_runs
from starloom.operators.screening import split_by_reason
from starloom.plans.weather import cleaning, payloads, tables
from starloom.plans.weather.reports import MIN_HEAT_WAVE_DAYS
from starloom.plans.weather.tables import CITY_KEY, CITY_COLUMNS
from starloom.sources.merge_table import MergeTable
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start

STREAMED_DAYS = Table(
    tables.CLEAN,
    "streamed_days",
    "The clean days of each response, appended as the responses land.",
    f"""payload_id BIGINT NOT NULL, day_index INT NOT NULL, {CITY_COLUMNS}, date DATE NOT NULL,
    {tables.READING_COLUMNS}, {tables.FLAG_COLUMNS}, batch_id BIGINT""",
    partition_by="batch_id",
)
STREAMED_REJECTS = Table(
    tables.REJECTS,
    "streamed_payloads",
    "Streamed responses that could not be loaded, unchanged, with the reason.",
    f"{tables.REJECTED_WEATHER_PAYLOADS.columns}, batch_id BIGINT",
    partition_by="batch_id",
)
CITY_MONTHS = Table(
    tables.REPORTS,
    "live_city_months",
    "Climate figures per city and month, kept current by a stream.",
    f"""{CITY_COLUMNS}, month_start DATE NOT NULL, observation_days BIGINT,
    avg_temp_c DECIMAL(18,2), total_precip_mm DECIMAL(18,2),
    hot_days BIGINT, freezing_days BIGINT""",
    lookup_keys=("month_start",),
    merge_key=(*CITY_KEY, "month_start"),
)
HOT_SPELLS = Table(
    tables.REPORTS,
    "live_hot_spells",
    "Every run of hot days, kept current by a stream. Those of three days or more are heat waves.",
    f"""{CITY_COLUMNS}, start_date DATE NOT NULL, end_date DATE NOT NULL,
    consecutive_days BIGINT NOT NULL""",
    lookup_keys=("city_name",),
    merge_key=tuple(CITY_KEY),
)

_DAYS_OF_MONTH = range(1, 32)


def ingest_responses(
    responses: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append cleaned daily records to `STREAMED_DAYS` and invalid responses to `STREAMED_REJECTS`.

    Each micro-batch overwrites its own partition in both tables, so replaying it is idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = cleaning.impute_missing_readings(
            cleaning.filter_valid_days(payloads.explode_days(batch_df))
        )
        warehouse.replace_partition(
            STREAMED_DAYS, batch_id, cleaning.enrich_days(daily_df)
        )
        warehouse.replace_partition(
            STREAMED_REJECTS, batch_id, split_by_reason(batch_df).rejects
        )

    return start(
        payloads.validate_weather_payloads(responses),
        warehouse,
        STREAMED_DAYS,
        write_batch,
        trigger,
    )


def _collect_latest_daily_values(staged_days: DataFrame, value: Column) -> DataFrame:
    """Collect ``value`` from each day's latest valid record into a ``days`` array per city and month.

    Index 0 is the first of the month, and days without a record are null.
    """
    clean_df = cleaning.enrich_days(
        cleaning.impute_missing_readings(cleaning.filter_valid_days(staged_days))
    )
    latest_by_day = [
        max_by("value", when(col("day") == day, col("id"))) for day in _DAYS_OF_MONTH
    ]
    return (
        clean_df.withColumns({"value": value, "day": dayofmonth("date")})
        .groupBy(*CITY_KEY, trunc("date", "month").alias("month_start"))
        .agg(array(*latest_by_day).alias("days"))
    )


def track_city_months(
    staged_days: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert monthly climate metrics per city. A revised record replaces that day's earlier values."""

    def sum_array(values: Column) -> Column:
        return aggregate(
            values, round_decimal(lit(0)), lambda acc, x: round_decimal(acc + x)
        )

    def count_true(flags_col: str) -> Column:
        return size(array_remove(flags_col, False))

    reading = struct("temp_mean", "precipitation", "is_hot_day", "is_freezing_day")
    mean_temps = array_compact("days.temp_mean")
    monthly_metrics = (
        _collect_latest_daily_values(staged_days, reading)
        .withColumn("days", array_compact("days"))
        .select(
            *CITY_KEY,
            "month_start",
            size("days").alias("observation_days"),
            safe_divide(sum_array(mean_temps), size(mean_temps)).alias("avg_temp_c"),
            sum_array(col("days.precipitation")).alias("total_precip_mm"),
            count_true("days.is_hot_day").alias("hot_days"),
            count_true("days.is_freezing_day").alias("freezing_days"),
        )
    )

    def write_batch(changed_months: DataFrame, _: int) -> None:
        MergeTable(warehouse, CITY_MONTHS).merge(changed_months)

    return start(monthly_metrics, warehouse, CITY_MONTHS, write_batch, trigger)


def _recompute_spells(stored: DataFrame, changed_months: DataFrame) -> DataFrame:
    """Recompute the affected cities' hot spells after replacing the hot days of changed months."""
    unchanged_days = (
        stored.select(
            *CITY_KEY, explode(sequence("start_date", "end_date")).alias("date")
        )
        .withColumn("month_start", trunc("date", "month"))
        .join(changed_months, [*CITY_KEY, "month_start"], "left_anti")
    )
    revised_days = changed_months.select(
        *CITY_KEY, "month_start", explode("hot_dates").alias("date")
    )
    return daily_runs(
        unchanged_days.unionByName(revised_days), CITY_KEY, "date", "consecutive_days"
    )


def track_heat_waves(
    staged_days: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the table of hot spells that `read_current_heat_waves` reads.

    A late or revised record can extend, merge, split or remove heat waves. Spells below the minimum
    length are therefore stored too, and all of a city's spells are replaced when any day changes.
    """
    hot_dates = transform(
        "days", lambda is_hot, offset: when(is_hot, date_add("month_start", offset))
    )
    monthly_hot_dates = _collect_latest_daily_values(
        staged_days, col("is_hot_day")
    ).select(*CITY_KEY, "month_start", array_compact(hot_dates).alias("hot_dates"))

    def write_batch(changed_months: DataFrame, _: int) -> None:
        MergeTable(warehouse, HOT_SPELLS).merge(changed_months, _recompute_spells)

    return start(monthly_hot_dates, warehouse, HOT_SPELLS, write_batch, trigger)


def read_current_heat_waves(
    warehouse: Warehouse, min_days: int = MIN_HEAT_WAVE_DAYS
) -> DataFrame:
    """Return the heat waves as of the last micro-batch written by `track_heat_waves`."""
    hot_spells = MergeTable(warehouse, HOT_SPELLS).read()
    return hot_spells.filter(col("consecutive_days") >= min_days)
