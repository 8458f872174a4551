"""Tests that jobs shuffle few columns, bound partition sizes and write compressed files."""

import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from starloom.operators import joins
from starloom.plans.commerce import incremental, jobs, reports, star, tables
from starloom.plans.commerce.sales import StagedSales, StarSales
from starloom.plans.publishing import run_sql
from starloom.sources.warehouse import Warehouse
from tests.commerce.rows import SMALL_SHOP, make_order_line, order
from tests.support import (
    InMemorySource,
    make_df,
    listed,
    get_physical_plan,
    count_rows_written_since,
    list_parquet_files,
    collect_sorted,
)


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the column names in each shuffle of the physical plan. Requires AQE to be disabled."""

    def walk_exchanges(node):
        if node.nodeName() == "Exchange":
            yield set(re.findall(r"(\w+)#\d+", node.output().mkString(" ")))
        for i in range(node.children().size()):
            yield from walk_exchanges(node.children().apply(i))

    return list(walk_exchanges(df._jdf.queryExecution().executedPlan()))


def max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture(scope="module")
def stored(spark):
    warehouse = Warehouse.temporary(spark)
    jobs.store_star(star.Shop(SMALL_SHOP), warehouse)
    return warehouse


@pytest.fixture
def busy_shop(monkeypatch):
    """Return a source of 1,000 two-line orders, and set the target task size to 50 rows."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    sales_rows = {
        tables.ORDERS: [order(n) for n in range(1_000)],
        tables.ORDER_ITEMS: [make_order_line(n // 2) for n in range(2_000)],
    }
    return InMemorySource(SMALL_SHOP.rows | sales_rows)


@pytest.fixture
def large(configure):
    """Disable broadcast joins and AQE to get the static plans of tables too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")


@pytest.fixture
def written(large, monkeypatch):
    """Record the shuffle columns of every DataFrame written during a test."""
    shuffles = []
    original_init = DataFrameWriter.__init__

    def record_shuffles(writer, df):
        shuffles.extend(get_shuffle_columns(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_shuffles)
    return shuffles


def test_landed_and_staged_exports_are_compressed_and_unchanged(warehouse):
    jobs.ingest(SMALL_SHOP, warehouse)
    landing_files = Path(warehouse.root, tables.LANDING).glob("*/part-*")
    assert {file.suffix for file in landing_files} == {".gz"}
    for file in list_parquet_files(warehouse, tables.ORDERS):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
    assert collect_sorted(warehouse.read(tables.ORDERS)) == collect_sorted(
        SMALL_SHOP.read(tables.ORDERS)
    )


def test_clean_line_measures_are_not_shuffled_in_joins(warehouse, written):
    jobs.clean(SMALL_SHOP, warehouse)
    shop = star.Shop(warehouse, cleaned=True)
    fact_sales_df = star.fact_sales(
        shop, star.build_dimensions(shop, star.natural_keys)
    )
    assert any({"quantity", "product_key"} <= columns for columns in written)
    assert not any("line_net" in columns for columns in written)
    assert collect_sorted(fact_sales_df, "line_net") == [(10,), (10,), (90,), (150,)]


def test_top_products_on_star_schema_aggregates_before_shuffle(stored, large):
    top_products_df = reports.top_products(StarSales(stored))
    assert not any(
        {"product_key", "line_net"} <= columns
        for columns in get_shuffle_columns(top_products_df)
    )
    assert listed(top_products_df.drop("brand")) == [
        ("P1", "Toys", 5, 240, 90, 36.7),
        ("P2", None, 1, 10, 5, 50),
    ]


def test_category_margins_on_star_schema_aggregate_before_shuffle(stored, large):
    margins_df = reports.category_revenue_margin(StarSales(stored))
    assert not any(
        {"product_key", "line_net"} <= columns
        for columns in get_shuffle_columns(margins_df)
    )
    assert listed(margins_df) == [("Toys", 240, 36.7), (None, 10, 50)]


def test_new_order_batches_are_written_once_and_joined_without_measures(
    warehouse, written
):
    incremental.initialize_star(star.Shop(SMALL_SHOP), warehouse)
    for order_id in (1, 2):
        batch = make_df(tables.ORDERS, [order(order_id)]), make_df(
            tables.ORDER_ITEMS, [make_order_line(order_id)]
        )
        incremental.load_batch(warehouse, f"day-{order_id}", *batch)
    for merged_fact in incremental.MERGED_FACTS.values():
        assert count_rows_written_since(set(), warehouse, merged_fact) == 2
    assert not any({"is_new", "line_net"} <= columns for columns in written)
    totals_df = incremental.compute_daily_totals(
        incremental.CurrentStar(warehouse), tables.FACT_SALES
    )
    assert "Expand" not in get_physical_plan(totals_df)
    assert listed(totals_df) == [
        ("fact_sales", 20230301, "Delivered", 2, 1, 1, 2, 20, -40)
    ]


def test_distinct_order_count_uses_bounded_partitions(busy_shop):
    sales = StagedSales(star.Shop(busy_shop))
    assert max_partition_size(sales.active_lines(by_order=True)) <= 100
    hierarchy_rows = collect_sorted(
        reports.hierarchy_revenue(sales), "depth", "orders", "net_revenue"
    )
    assert hierarchy_rows == [(depth, 1_000, 20_000) for depth in range(4)]


def test_category_order_count_on_star_schema_shuffles_only_keys(stored, large):
    categories_df = reports.revenue_by_category(StarSales(stored))
    assert {
        len(columns)
        for columns in get_shuffle_columns(categories_df)
        if "order_id" in columns
    } == {2}
    assert listed(categories_df) == [
        ("Toys", 2, 5, 240, 90, 36.7),
        (None, 1, 1, 10, 5, 50),
    ]


def test_fact_sales_write_does_not_shuffle_derived_columns(warehouse, written):
    jobs.store_star(star.Shop(SMALL_SHOP), warehouse, [tables.FACT_SALES])
    assert any("sales_key" in columns for columns in written)
    assert not any(
        {"line_net", "margin_pct", "days_to_ship"} & columns for columns in written
    )
    assert collect_sorted(
        warehouse.read(tables.FACT_SALES),
        "order_id",
        "line_net",
        "margin_pct",
        "days_to_ship",
    ) == [
        (10, 10, 50, 2),
        (10, 90, 33.33, 2),
        (11, 150, 40, 6),
        (12, 10, 50, 1),
        (77, 10, None, None),
    ]


def test_facts_built_from_shared_join_match_separately_built_facts(
    stored, written, monkeypatch
):
    shop = star.Shop(SMALL_SHOP)
    dimensions = {t: stored.read(t) for t in tables.DIMENSIONS}
    shared_join_facts = star.build_facts(shop, dimensions)
    # Lines are shuffled by product and order; headers by customer, payment method and order.
    assert sum("order_id" in columns for columns in written) == 5
    monkeypatch.setattr(star, "has_hot_key", lambda *_: True)
    for fact, separate_df in star.build_facts(shop, dimensions).items():
        assert collect_sorted(
            shared_join_facts[fact], *fact.attributes
        ) == collect_sorted(separate_df, *fact.attributes)
        assert collect_sorted(shared_join_facts[fact], fact.key) == [*zip(range(1, 6))]


def test_fact_orders_write_does_not_shuffle_partial_aggregates_or_derived_columns(
    warehouse, written
):
    jobs.store_star(star.Shop(SMALL_SHOP), warehouse, [tables.FACT_ORDERS])
    assert any("order_fact_key" in columns for columns in written)
    assert not any(
        {"sum", "net_revenue", "days_to_ship"} & columns for columns in written
    )
    orders = collect_sorted(
        warehouse.read(tables.FACT_ORDERS), "order_id", "net_revenue", "days_to_ship"
    )
    assert orders == [
        (10, 100, 2),
        (11, 150, 6),
        (12, 10, 1),
        (13, None, None),
        (14, None, None),
    ]


def test_clean_table_csv_copy_is_gzipped_with_header(warehouse):
    table = tables.CLEAN_CURRENCIES
    warehouse.replace(
        table, make_df(table, [("EUR", "2023-01-01", 0.9, 0.9, False)]).coalesce(1)
    )
    (csv_file,) = Path(f"{warehouse.location(table)}.csv").glob("part-*")
    assert gzip.decompress(csv_file.read_bytes()).decode().splitlines() == [
        "currency_code,rate_date,raw_rate,rate_per_usd,was_capped",
        "EUR,2023-01-01,0.900000,0.900000,false",
    ]


def test_product_sales_view_is_partitioned_by_order_with_bounded_size(
    spark, busy_shop, large
):
    shop = star.Shop(busy_shop)
    tables_by_name = star.build_virtual_star(shop)
    statement = "SELECT * FROM product_sales"
    expected_df = run_sql(spark, tables_by_name, statement, {}, star.VIEWS)
    lines_df = run_sql(
        spark, tables_by_name, statement, {}, star.build_virtual_views(shop)
    )
    assert (lines_df.dtypes, collect_sorted(lines_df)) == (
        expected_df.dtypes,
        collect_sorted(expected_df),
    )
    dated_lines_df = lines_df.dropna(subset="order_date_key")
    assert max_partition_size(dated_lines_df) <= 100
    category_totals_df = dated_lines_df.groupBy("category").agg(
        count_distinct("order_id"), F.sum("quantity")
    )
    assert not any(
        {"order_id", "sum"} <= columns
        for columns in get_shuffle_columns(category_totals_df)
    )
