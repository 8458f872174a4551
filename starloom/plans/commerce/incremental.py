"""Incremental loading of order headers and lines into both fact tables.

Headers and lines may arrive late, in separate batches or more than once. The first batch after a
full build copies the fact tables into two merge tables. After that, each batch writes only the
affected orders. The next full build supersedes all batches.
"""

from collections.abc import Collection
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from starloom.functions.decimals import exact_sum
from starloom.operators.dedup import first_per_key
from starloom.operators.joins import lookup_join
from starloom.operators.keys import get_next_key, add_surrogate_key
from starloom.plans.commerce import rules, star, tables
from starloom.plans.commerce.rules import DEFAULT_POLICY, Policy
from starloom.plans.commerce.tables import FACT_ORDERS, FACT_SALES
from starloom.plans.publishing import Star, store
from starloom.session import run_concurrently
from starloom.sources.manifest import Manifest
from starloom.sources.merge_table import MergeTable
from starloom.sources.scratch import ScratchScope, materialize
from starloom.sources.tables import Table
from starloom.sources.warehouse import IncompleteTableError, Warehouse

_ORDER_LOOKUP_OPTIONS = {"partition_by": None, "lookup_keys": ("order_id",)}
MERGED_FACTS = {
    FACT_SALES: replace(
        FACT_SALES,
        name="fact_sales_current",
        columns=f"{FACT_SALES.columns}, batch STRING COMMENT 'Null for a line of the build'",
        merge_key=("order_id", "sales_key"),
        **_ORDER_LOOKUP_OPTIONS,
    ),
    FACT_ORDERS: replace(
        FACT_ORDERS,
        name="fact_orders_current",
        merge_key=("order_id",),
        **_ORDER_LOOKUP_OPTIONS,
    ),
}
# Columns needed, besides the surrogate key and the order header, to recompute a line's measures.
_LINE_BASE_COLUMNS = (
    "order_id product_key quantity unit_price discount_pct line_cost batch".split()
)


def _empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    return spark.createDataFrame([], table.schema).limit(0)


def _get_batch_manifest(warehouse: Warehouse) -> Manifest:
    """Return the manifest that tracks the build ID of the merged facts and any incomplete batches."""
    return Manifest(warehouse.spark, f"{warehouse.root}/{tables.STAR}/_batches")


def _get_build_id(warehouse: Warehouse) -> list[str]:
    """Return an ID that changes whenever a dimension is written, as file names are never reused."""
    dimension_files = (
        warehouse.read(dimension).inputFiles() for dimension in tables.DIMENSIONS
    )
    return [min(paths, default="").rpartition("/")[2] for paths in dimension_files]


def _get_incomplete_batches(warehouse: Warehouse) -> set[str] | None:
    """Return the names of incomplete batches, or None if no batch has started since the build."""
    entry = _get_batch_manifest(warehouse).read()
    return (
        set(entry["unfinished"])
        if entry and entry["build"] == _get_build_id(warehouse)
        else None
    )


class CurrentStar:
    """A warehouse source whose fact tables include the batches loaded since the last full build."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.root = warehouse.root
        self._warehouse = warehouse

    @cached_property
    def _unfinished(self) -> set[str] | None:
        return _get_incomplete_batches(self._warehouse)

    def read(self, table: Table) -> DataFrame:
        """Read a table. Fact tables raise `IncompleteTableError` while a batch is partially loaded."""
        if table not in MERGED_FACTS or self._unfinished is None:
            return self._warehouse.read(table)
        if self._unfinished:
            raise IncompleteTableError(
                f"Load these batches again: {sorted(self._unfinished)}."
            )
        return MergeTable(self._warehouse, MERGED_FACTS[table]).read()


def initialize_star(shop: star.Shop, warehouse: Warehouse) -> None:
    """Write the dimensions and two empty fact tables, ready for incremental loads."""
    with ScratchScope(warehouse.spark):
        empty_facts = {
            fact: _empty_dataframe(warehouse.spark, fact) for fact in tables.FACTS
        }
        store(
            warehouse,
            {**star.build_dimensions(shop), **empty_facts},
            tables.STAR_TABLES,
        )


def _header_columns() -> list[str]:
    return [name for name in FACT_ORDERS.attributes if name in FACT_SALES.attributes]


def _append_new_rows(
    fact: MergeTable, existing_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Union existing and new rows, giving the new ones unused surrogate keys and ``is_new`` true."""
    key = fact.table.key
    keyed_df = add_surrogate_key(
        new_df, key, first=get_next_key(fact.read_all_versions(), key)
    )
    old_df = existing_df.select(*keyed_df.columns, lit(False).alias("is_new"))
    return old_df.union(keyed_df.withColumn("is_new", lit(True)))


def _combine_headers(
    fact: MergeTable, existing_df: DataFrame, orders: DataFrame, dims: Star
) -> DataFrame:
    headers_df = rules.deduplicate_orders(
        star.join_dimension_keys(orders, dims)
    ).select(_header_columns())
    return _append_new_rows(
        fact, existing_df, headers_df.join(existing_df, "order_id", "left_anti")
    )


def _combine_lines(
    fact: MergeTable,
    existing_df: DataFrame,
    items: DataFrame,
    dims: Star,
    batch_name: str,
) -> DataFrame:
    # Lines have no natural key. Merges are atomic, so one stored line implies the whole batch is stored.
    if not existing_df.filter(col("batch") == batch_name).isEmpty():
        items = items.limit(0)
    lines_df = rules.with_margin(star.join_product_costs(items, dims)).withColumn(
        "batch", lit(batch_name)
    )
    return _append_new_rows(fact, existing_df, lines_df.select(_LINE_BASE_COLUMNS))


def _merge_batch(
    warehouse: Warehouse, batch_name: str, orders: DataFrame, items: DataFrame
) -> None:
    spark = warehouse.spark
    line_fact, order_fact = (
        MergeTable(warehouse, MERGED_FACTS[fact]) for fact in tables.FACTS
    )
    dims = {dimension: warehouse.read(dimension) for dimension in tables.DIMENSIONS}
    order_ids_df = materialize(
        orders.select("order_id").union(items.select("order_id")).distinct()
    )
    in_id_range = col("order_id").between(
        *order_ids_df.agg(F.min("order_id"), F.max("order_id")).first()
    )

    def read_existing(fact: MergeTable, columns: list[str]) -> DataFrame:
        # These columns are identical across versions of a row, so deduplication can keep any version.
        versions_df = (
            fact.read_all_versions()
            .filter(in_id_range)
            .select(fact.table.key, *columns)
        )
        matched_df = lookup_join(versions_df, order_ids_df, "order_id", "left_semi")
        return materialize(
            first_per_key(matched_df, fact.table.merge_key), compact=True
        )

    headers_df, lines_df = run_concurrently(
        spark,
        [
            lambda: _combine_headers(
                order_fact, read_existing(order_fact, _header_columns()), orders, dims
            ),
            lambda: _combine_lines(
                line_fact,
                read_existing(line_fact, _LINE_BASE_COLUMNS),
                items,
                dims,
                batch_name,
            ),
        ],
    )
    num_new_headers, num_new_lines = (
        df.filter("is_new").count() for df in (headers_df, lines_df)
    )
    headers_df = headers_df.withColumnRenamed("is_new", "has_new_header")
    changed_df = lookup_join(lines_df, headers_df, "order_id", shuffle=True).filter(
        "is_new OR has_new_header"
    )
    # Merge lines first: on a retry, a header must still count as new until its lines are backfilled.
    line_fact.merge(rules.recompute_measures(changed_df), added=num_new_lines)
    order_fact.merge(
        rules.join_order_totals(headers_df, rules.recompute_measures(lines_df)),
        added=num_new_headers,
    )


def load_batch(
    warehouse: Warehouse,
    batch_name: str,
    orders: DataFrame | None = None,
    items: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Merge order headers, lines or both into an existing star schema, preserving surrogate keys.

    A late-arriving header backfills its existing lines, and a late-arriving line updates its
    order's totals. Headers are deduplicated, but lines are not. Loads are idempotent per
    ``batch_name``, so an interrupted load is recovered by rerunning it. Dimensions are not updated:
    an unknown customer, product or payment method gets a null foreign key.
    """
    spark = warehouse.spark
    build_id = _get_build_id(warehouse)
    incomplete_batches = _get_incomplete_batches(warehouse)
    if incomplete_batches is None:
        incomplete_batches = set()
        for fact, merged_fact in MERGED_FACTS.items():
            base_df = warehouse.read(fact).withColumn("batch", lit(None))
            MergeTable(warehouse, merged_fact).reload(base_df)

    def commit_manifest(batches: Collection[str]) -> None:
        _get_batch_manifest(warehouse).commit(
            {"build": build_id, "unfinished": sorted(batches)}
        )

    orders = _empty_dataframe(spark, tables.ORDERS) if orders is None else orders
    items = _empty_dataframe(spark, tables.ORDER_ITEMS) if items is None else items
    commit_manifest(incomplete_batches | {batch_name})
    with ScratchScope(spark):
        _merge_batch(
            warehouse, batch_name, rules.with_order_dates(orders, policy), items
        )
    commit_manifest(incomplete_batches - {batch_name})


def compute_daily_totals(source: CurrentStar, fact: Table) -> DataFrame:
    """Compute control totals for a fact table by order date and status.

    Rows are pre-aggregated by customer (each has one location), because two distinct counts in a
    single aggregation would expand the input threefold.
    """
    units_column, revenue_column, profit_column = {
        FACT_SALES: ("quantity", "line_net", "line_margin"),
        FACT_ORDERS: ("total_quantity", "net_revenue", "gross_margin"),
    }[fact]
    group_columns = "order_date_key", "order_status"
    by_customer = source.read(fact).groupBy(
        *group_columns, "customer_key", "location_key"
    )
    customer_totals_df = by_customer.agg(
        count("*").alias("row_count"),
        F.sum(units_column).alias(units_column),
        *(
            exact_sum(column).alias(column)
            for column in (revenue_column, profit_column)
        ),
    )
    aggregates = (
        F.sum("row_count").alias("row_count"),
        count("customer_key").alias("customers"),
        count_distinct("location_key").alias("countries"),
        F.sum(units_column).alias("units_sold"),
        exact_sum(revenue_column).alias("net_revenue"),
        exact_sum(profit_column).alias("gross_profit"),
    )
    return customer_totals_df.groupBy(
        lit(fact.name).alias("table_name"), *group_columns
    ).agg(*aggregates)
