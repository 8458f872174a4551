"""Tests for physical plan properties that matter at scale: pruning, pushdown and shuffles."""

import re

import pytest

from starloom.cli import discover_queries
from starloom.plans.commerce import tables
from tests.support import get_physical_plan

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, data_dir, configure):
    """Return a function that gets a named query's physical plan with auto-broadcast disabled."""
    configure("spark.sql.maxMetadataStringLength", "2000")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda name: get_physical_plan(QUERIES[name](spark, data_dir))


def find_table_scan(plan_text, table_name):
    (scan,) = [
        line for line in plan_text.splitlines() if f"/{table_name}.parquet" in line
    ]
    return scan


def get_scanned_columns(scan):
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: struct")[2]))


def test_order_reports_prune_columns_and_push_down_filters(plan):
    plan_text = plan("monthly_revenue")
    orders_scan = find_table_scan(plan_text, "shop_orders")
    assert get_scanned_columns(orders_scan) == {"order_id", "order_date", "status"}
    assert "Not(In(status" in orders_scan.partition("PushedFilters")[2]
    assert "shop_products" not in plan_text


def test_order_line_join_shuffles_each_side_once(plan):
    assert plan("monthly_revenue").count("Exchange hashpartitioning(order_id") == 2


def test_category_order_count_reuses_order_id_partitioning(plan):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", plan("revenue_by_category")
    )
    assert not [
        keys for keys in shuffle_keys if "category" in keys and "order_id" in keys
    ]


def test_order_header_report_does_not_scan_order_items(plan):
    assert "shop_order_items" not in plan("shipping_performance")


def test_sql_on_virtual_star_schema_skips_unused_dimensions(plan):
    assert "shop_customers" not in plan("warehouse_sql")


def test_city_reports_scan_only_required_measures(plan):
    weather_scan = find_table_scan(plan("coldest_cities"), "weather_raw")
    assert get_scanned_columns(weather_scan) == {
        "id",
        "city_name",
        "country_code",
        "date",
        "temp_max",
        "temp_min",
    }
    assert "GreaterThanOrEqual(temp_min" in weather_scan.partition("PushedFilters")[2]


@pytest.mark.parametrize("name", ["hottest_days", "top_products", "geo_top_countries"])
def test_top_n_queries_avoid_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "kpi_summary",
        "revenue_by_year",
        "order_status_breakdown",
        "customer_lifetime_summary",
    ],
)
def test_only_aggregates_are_shuffled_to_single_partition(plan, name):
    plan_lines = plan(name).splitlines()
    single_partition_inputs = [
        child
        for line, child in zip(plan_lines, plan_lines[1:])
        if "SinglePartition" in line
    ]
    assert single_partition_inputs
    assert all("Aggregate" in line for line in single_partition_inputs)


def test_year_filter_prunes_sales_partitions(spark, data_dir, warehouse):
    QUERIES["sales_layout"](spark, data_dir, warehouse, lookup_keys=["customer_id"])
    one_year_df = warehouse.read(tables.SALES_LINES).filter("order_year = 2023")
    assert re.search(
        r"PartitionFilters: \[[^]]*order_year#\d+ = 2023",
        get_physical_plan(one_year_df),
    )
