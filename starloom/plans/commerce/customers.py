"""Customer-level models: purchase history, versioning, identity resolution and master data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    month,
    months_between,
    trunc,
    year,
)

from starloom.functions.decimals import percent, exact_sum
from starloom.functions.text import is_valid_email, normalize_email
from starloom.operators.components import connected_components
from starloom.operators.dedup import first_per_key
from starloom.operators.joins import lookup_join
from starloom.operators.keys import get_next_key, add_surrogate_key
from starloom.operators.order_statistics import rank_descending
from starloom.operators.runs import run_id
from starloom.plans.commerce.tables import CUSTOMER_MASTER, CUSTOMERS
from starloom.sources.merge_table import MergeTable
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse


def lifetime_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order count, revenue, revenue rank and longest monthly streak for each customer.

    Customers without orders are included. ``orders`` must be deduplicated and have order dates and
    totals. They are pre-aggregated by customer and month, so the streak window sees at most one
    row per month even for the most active customer.
    """

    def build_aggregates(
        order_count: Column, first_date_column: str, last_date_column: str
    ) -> list[Column]:
        return [
            order_count.alias("orders"),
            F.min(first_date_column).alias("first_order_date"),
            F.max(last_date_column).alias("last_order_date"),
            exact_sum("net_revenue").alias("net_revenue"),
        ]

    rollup_aggs = build_aggregates(
        F.sum("orders"), "first_order_date", "last_order_date"
    )
    month_index = (year("order_date") * 12 + month("order_date")).alias("month")
    buyer_stats_df = (
        orders.groupBy("customer_id", month_index)
        .agg(*build_aggregates(count("*"), "order_date", "order_date"))
        .withColumn("run", run_id(["customer_id"], col("month")))
        .groupBy("customer_id", "run")
        .agg(*rollup_aggs, count("*").alias("months"))
        .groupBy("customer_id")
        .agg(*rollup_aggs, F.max("months").alias("longest_month_streak"))
    )
    all_customers_df = (
        customers.select("customer_id")
        .distinct()
        .join(buyer_stats_df, "customer_id", "left")
    )
    summary_df = materialize(
        all_customers_df.fillna(0, ["orders", "longest_month_streak"])
    )
    return rank_descending(summary_df, "net_revenue", "revenue_rank")


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate buyers, orders and revenue by first-purchase month and months since that month.

    ``retention_pct`` is the percentage of the cohort that ordered in the month. Orders from unknown
    customers are excluded. Each window partition has at most one row per calendar month.
    """
    customer_months_df = (
        orders.groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(count("*").alias("orders"), exact_sum("net_revenue").alias("net_revenue"))
        .join(customers.select("customer_id").distinct(), "customer_id")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("months_since", months_between("month", "cohort_month").cast("int"))
    )
    # Every member orders in the cohort's first month, so the maximum buyer count is the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return (
        customer_months_df.groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("buyers"),
            F.sum("orders").alias("orders"),
            exact_sum("net_revenue").alias("net_revenue"),
        )
        .withColumn("retention_pct", percent("buyers", cohort_size))
    )


def build_version_history(exports: DataFrame) -> DataFrame:
    """Deduplicate customer exports and add ``version_key`` and ``superseded_at`` (SCD Type 2).

    ``superseded_at`` is the time of the customer's next export, or null for the latest version.
    It comes from a self-join on consecutive keys, because a window partitioned by customer would
    sort all versions of a frequently exported customer in one task.
    """
    natural_key = ["customer_id", "exported_at"]
    versions_df = add_surrogate_key(
        first_per_key(exports, natural_key), "version_key", natural_key
    )
    next_versions_df = versions_df.select(col("version_key") - 1, *natural_key)
    next_versions_df = next_versions_df.toDF(
        "version_key", "customer_id", "superseded_at"
    )
    return versions_df.join(next_versions_df, ["version_key", "customer_id"], "left")


def resolve_identities(exports: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected by shared current or past email addresses.

    Each account is linked only to the lowest customer ID for each of its addresses. This gives the
    same connected components as linking every pair, with one edge per row no matter how many
    accounts share an address.
    """
    emails_df = exports.select("customer_id", normalize_email("email").alias("email"))
    emails_df = emails_df.filter(is_valid_email("email"))
    shared_emails_df = (
        emails_df.groupBy("email")
        .agg(F.min("customer_id").alias("owner"), F.max("customer_id").alias("newest"))
        .filter(col("owner") < col("newest"))
    )
    edges_df = lookup_join(emails_df, shared_emails_df, "email", "inner").select(
        "customer_id", "owner"
    )
    components_df = connected_components(edges_df).toDF("customer_id", "group_id")

    group_sizes_df = components_df.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    roots_df = group_sizes_df.withColumn("customer_id", col("group_id"))
    members_df = lookup_join(components_df, group_sizes_df, "group_id").unionByName(
        roots_df
    )
    return (
        exports.select("customer_id")
        .distinct()
        .join(members_df, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def upsert_customer_exports(warehouse: Warehouse, exports: DataFrame) -> None:
    """Upsert a batch of exports into the customer master. Batches may be replayed or out of order.

    The latest export overwrites all attributes (SCD Type 1). New customers get the next available
    surrogate keys, and existing keys never change.
    """
    master_table = MergeTable(warehouse, CUSTOMER_MASTER)
    attributes = [name for name in CUSTOMERS.schema.names if name != "customer_id"]

    def merge_customers(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        new_ids_df = (
            batch_df.select("customer_id")
            .distinct()
            .join(existing_df, "customer_id", "left_anti")
        )
        next_key = get_next_key(master_table.read_all_versions(), "customer_key")
        new_keys_df = add_surrogate_key(new_ids_df, "customer_key", first=next_key)
        return (
            existing_df.unionByName(batch_df, allowMissingColumns=True)
            .unionByName(new_keys_df, allowMissingColumns=True)
            .groupBy("customer_id")
            .agg(
                *(max_by(name, "exported_at").alias(name) for name in attributes),
                *(F.min(c).alias(c) for c in ("customer_key", "first_exported_at")),
            )
        )

    master_table.merge(
        exports.withColumn("first_exported_at", col("exported_at")), merge_customers
    )
