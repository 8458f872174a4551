"""Approximate metrics computed from small, mergeable sketches to avoid shuffling raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
    trunc,
    zeroifnull,
)

from starloom.functions.decimals import round_decimal
from starloom.operators.joins import lookup_join
from starloom.operators.order_statistics import QUARTILES, IQR_MULTIPLIER
from starloom.sources.scratch import materialize

# A sketch of 2^15 registers takes at most 32 kB and has a standard error of 0.6%.
SKETCH_PRECISION = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of buyers for each month.

    ``orders`` must be deduplicated and have order dates.
    """
    return orders.groupBy(trunc("order_date", "month").alias("month_start")).agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyers"),
    )


def _sketch_aggregates() -> list[Column]:
    return [
        zeroifnull(F.sum("orders")).alias("orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("active_customers"),
    ]


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Return order counts and approximate distinct buyers by month, by year and overall (``all``)."""
    period_labels = [
        date_format("month_start", pattern) for pattern in ("yyyy-MM", "yyyy")
    ]
    periods_df = sketches.withColumn(
        "period", explode(array(*period_labels, lit("all")))
    )
    return periods_df.groupBy("period").agg(*_sketch_aggregates())


def estimate_buyers_between(
    sketches: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Return the order count and approximate distinct buyers for an inclusive ``yyyy-MM`` range."""
    month = date_format("month_start", "yyyy-MM")
    return sketches.filter(month.between(first_month, last_month)).agg(
        *_sketch_aggregates()
    )


def estimate_price_fences(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return approximate unit price quartiles, Tukey fences and outlier counts by category.

    The approximation depends on task completion order, so the fences are materialized first. This
    ensures that outliers are counted against the same fences that are returned.
    """
    # Wrap the category in a struct to make the join on it null-safe.
    categories_df = products.select("product_id", struct("category").alias("group"))
    lines_df = lookup_join(
        items.filter(col("unit_price") > 0), categories_df, "product_id", "inner"
    )
    quartiles = percentile_approx(
        "unit_price", list(map(float, QUARTILES)), QUANTILE_ACCURACY
    )
    q1, q3 = quartiles[0], quartiles[1]
    fences_df = materialize(
        lines_df.groupBy("group").agg(
            count("*").alias("line_count"),
            q1.alias("q1"),
            q3.alias("q3"),
            round_decimal(q1 - (q3 - q1) * IQR_MULTIPLIER, 3).alias("low_fence"),
            round_decimal(q3 + (q3 - q1) * IQR_MULTIPLIER, 3).alias("high_fence"),
        )
    )
    is_outlier = ~col("unit_price").between(col("low_fence"), col("high_fence"))
    return (
        lookup_join(lines_df, fences_df, "group", "inner")
        .groupBy(*fences_df.columns)
        .agg(count_if(is_outlier).alias("outliers"))
        .select("group.category", "*")
        .drop("group")
    )
