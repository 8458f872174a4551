"""Exact global ranks and quantiles without a single-partition sort of the table."""

from collections.abc import Sequence
from decimal import Decimal
from math import ceil, floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    exists,
    lit,
    log1p,
    when,
)

from starloom.operators.joins import lookup_join

QUARTILES = (Decimal("0.25"), Decimal("0.75"))
# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = Decimal("1.5")

# Values within about 0.1% of each other share a bucket. The natural log of a 38-digit decimal is
# below 88, so there are at most 176,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1_000


def compute_value_positions(df: DataFrame, column: str) -> DataFrame:
    """Return ``rows_below``, ``rows_equal`` and ``rows_above`` for each distinct non-null value.

    The cumulative count is computed in two stages: in parallel within log-scale buckets, and
    globally over the bucket totals, whose number is bounded.
    """
    log_bucket = F.floor(log1p(F.abs(column)) * _BUCKETS_PER_LOG_UNIT)
    value_counts_df = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("rows_equal"))
        .withColumn("_bucket", when(col(column) < 0, -log_bucket).otherwise(log_bucket))
    )
    bucket_offsets_df = (
        value_counts_df.groupBy("_bucket")
        .agg(F.sum("rows_equal").alias("_rows"))
        .select(
            "_bucket",
            (F.sum("_rows").over(Window.orderBy("_bucket")) - col("_rows")).alias(
                "_before"
            ),
            F.sum("_rows").over(Window.partitionBy()).alias("_all"),
        )
    )
    bucket_window = Window.partitionBy("_bucket").orderBy(column)
    cumulative_count = col("_before") + F.sum("rows_equal").over(bucket_window)
    return value_counts_df.join(broadcast(bucket_offsets_df), "_bucket").select(
        column,
        (cumulative_count - col("rows_equal")).alias("rows_below"),
        "rows_equal",
        (col("_all") - cumulative_count).alias("rows_above"),
    )


def rank_descending(df: DataFrame, column: str, rank_column: str) -> DataFrame:
    """Add a descending rank. Ties share a rank, as in SQL ``RANK``, and nulls get a null rank."""
    ranks_df = compute_value_positions(df, column).select(
        column, (col("rows_above") + 1).alias(rank_column)
    )
    return lookup_join(df, ranks_df, column).select(*df.columns, rank_column)


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[Decimal]
) -> list[Decimal]:
    """Return linearly interpolated quantiles of a decimal column, or ``[]`` if it has no values.

    Only the two values adjacent to each quantile are collected to the driver.
    """
    first_index = col("rows_below")
    last_index = first_index + col("rows_equal") - 1
    targets = array(*((last_index + col("rows_above")) * p for p in probabilities))
    is_neighbour = exists(
        targets, lambda target: (first_index < target + 1) & (last_index > target - 1)
    )
    neighbours = compute_value_positions(df, column).filter(is_neighbour).collect()
    if not neighbours:
        return []

    def get_value_at(position: int) -> Decimal:
        return next(
            row[column]
            for row in neighbours
            if 0 <= position - row.rows_below < row.rows_equal
        )

    def interpolate(position: Decimal) -> Decimal:
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        return low + (high - low) * (position - floor(position))

    count = (
        neighbours[0].rows_below + neighbours[0].rows_equal + neighbours[0].rows_above
    )
    return [interpolate((count - 1) * p) for p in probabilities]


def cap_outliers(
    df: DataFrame, column: str, flag: str, iqr_multiplier: Decimal = IQR_MULTIPLIER
) -> DataFrame:
    """Clamp a decimal column to its Tukey fences and flag the rows that were capped."""
    quartiles = exact_quantiles(df, column, QUARTILES)
    if not quartiles:
        return df.withColumn(flag, lit(False))
    q1, q3 = quartiles
    low = q1 - iqr_multiplier * (q3 - q1)
    high = q3 + iqr_multiplier * (q3 - q1)
    value = col(column)
    exceeded_bound = when(value < low, low).when(value > high, high)
    capped = coalesce(exceeded_bound.cast(df.schema[column].dataType), value)
    return df.withColumns({column: capped, flag: exceeded_bound.isNotNull()})
