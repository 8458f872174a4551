"""Streaming jobs for order headers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.decimals import exact_sum
from starloom.plans.commerce import rules, tables
from starloom.plans.commerce.rules import DEFAULT_POLICY, Policy
from starloom.sources.layout import KeyRanges
from starloom.sources.merge_table import MergeTable
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start

DAILY_REVENUE = Table(
    tables.REPORTS,
    "live_daily_revenue",
    "Active orders, revenue and shipping per day, kept current by a stream.",
    """order_date DATE NOT NULL, orders BIGINT NOT NULL, net_revenue DECIMAL(18,2),
    total_shipping DECIMAL(18,2), batch_id BIGINT COMMENT 'The last batch added to the day'""",
    lookup_keys=("order_date",),
    merge_key=("order_date",),
)


def _deduplicate_order_stream(orders: DataFrame) -> DataFrame:
    """Deduplicate orders, emitting each one only in the micro-batch where it first appears.

    An order is new if all of its duplicates have the same batch timestamp. This uses an aggregation
    because a streaming ``dropDuplicates`` would shuffle all of an order's duplicates to one task.
    """
    agg_exprs = [
        any_value(name).alias(name) for name in orders.columns if name != "order_id"
    ]
    return (
        orders.withColumn("batch_time", current_timestamp())
        .groupBy("order_id")
        .agg(*agg_exprs, (F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _sum_by_day(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("order_date").agg(
        F.sum("orders").alias("orders"),
        exact_sum("net_revenue").alias("net_revenue"),
        exact_sum("total_shipping").alias("total_shipping"),
        F.max("batch_id").alias("batch_id"),
    )


def _merge_daily_revenue(
    stored: DataFrame, new_orders: DataFrame, revenue: KeyRanges
) -> DataFrame:
    """Add a micro-batch's orders to the stored daily totals, unless it was already applied.

    Revenue is looked up with an inner join, separately from the order counts. This lets a small
    batch be broadcast against the revenue rows in its key ranges, which an outer join would have
    to shuffle on every batch.
    """
    order_counts = new_orders.withColumns(
        {"orders": lit(1), "total_shipping": col("shipping_cost")}
    )
    order_revenue = new_orders.join(revenue.near(new_orders), "order_id")
    daily_deltas = _sum_by_day(
        order_counts.unionByName(order_revenue, allowMissingColumns=True)
    )
    unapplied_deltas = daily_deltas.join(
        stored, ["order_date", "batch_id"], "left_anti"
    )
    return _sum_by_day(stored.unionByName(unapplied_deltas))


def track_daily_revenue(
    order_headers: DataFrame,
    order_items: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain daily order counts and revenue from streaming order headers and static order items.

    Each order is counted exactly once, however late it or a duplicate arrives. Order items are
    aggregated once at query start, and each micro-batch reads only the totals in the key ranges
    that cover its order ids.
    """
    order_totals = rules.aggregate_order_totals(rules.with_revenue(order_items)).select(
        "order_id", "net_revenue"
    )
    revenue = KeyRanges.store(order_totals, "order_id")

    def write_batch(new_orders: DataFrame, batch_id: int) -> None:
        batch_df = new_orders.withColumn("batch_id", lit(batch_id))
        MergeTable(warehouse, DAILY_REVENUE).merge(
            batch_df, partial(_merge_daily_revenue, revenue=revenue)
        )

    active_orders = rules.filter_dated_active_orders(order_headers, policy)
    orders = _deduplicate_order_stream(
        active_orders.select("order_id", "order_date", "shipping_cost")
    )
    return start(orders, warehouse, DAILY_REVENUE, write_batch, trigger)
