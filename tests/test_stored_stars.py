"""Tests that queries on a persisted star schema prune partitions and never see partial writes."""

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from starloom import cli
from starloom.plans.commerce import jobs as commerce_jobs
from starloom.plans.commerce import queries as commerce
from starloom.plans.commerce import star as commerce_star
from starloom.plans.commerce import tables as commerce_tables
from starloom.plans.publishing import run_sql, store
from starloom.plans.weather import jobs as weather_jobs
from starloom.plans.weather import queries as weather
from starloom.plans.weather import star as weather_star
from starloom.plans.weather import tables as weather_tables
from starloom.sources.scratch import create_scratch_dir
from starloom.sources.warehouse import Warehouse
from tests.commerce.rows import SMALL_SHOP
from tests.support import (
    InMemorySource,
    SimulatedFailure,
    listed,
    get_physical_plan,
    collect_sorted,
)
from tests.weather.rows import make_country_row, make_weather_row

MISSING_INPUT_DIR = "/no/such/folder"
WEATHER_SOURCE = InMemorySource(
    {
        weather_tables.COUNTRIES_RAW: [make_country_row()],
        weather_tables.WEATHER_RAW: [
            make_weather_row("2022-07-01", 30),
            make_weather_row("2023-07-01", 40),
        ],
    }
)
BUILD_JOBS = {
    commerce_tables.FACT_SALES: partial(
        commerce_jobs.store_star, commerce_star.Shop(SMALL_SHOP)
    ),
    weather_tables.FACT_WEATHER: partial(
        weather_jobs.build_star_from_raw, WEATHER_SOURCE
    ),
}


@pytest.fixture(scope="module")
def stored(spark):
    warehouse = Warehouse.temporary(spark)
    warehouse.replace_all(
        {table: SMALL_SHOP.read(table) for table in commerce_tables.EXPORTS}
    )
    for build in BUILD_JOBS.values():
        build(warehouse)
    return warehouse


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (weather.hottest_cities, [("Ava", "Alia", None, 35, 40)]),
        (commerce.monthly_revenue, [(2022, 3, 100), (2023, 3, 150), (2023, 5, None)]),
        (commerce.category_revenue_margin, [("Toys", 240, 36.7), (None, 10, 50)]),
        (
            commerce.warehouse_sql,
            [
                (2022, "Toys", "Cash", 1, 90),
                (2022, None, "Cash", 1, 10),
                (2023, "Toys", "Credit Card", 1, 150),
            ],
        ),
    ],
)
def test_warehouse_report_does_not_require_input_files(spark, stored, query, expected):
    assert (
        collect_sorted(query(spark, MISSING_INPUT_DIR, warehouse=stored).drop("period"))
        == expected
    )


def test_cli_query_reads_from_given_warehouse(stored, capsys):
    cli.main(["query", "top_products", "--warehouse", stored.root])
    assert "240.00" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "view"),
    [
        ("commerce", "dated_sales"),
        ("commerce", "dated_orders"),
        ("weather", "dated_observations"),
    ],
)
def test_date_dimension_filter_prunes_fact_partitions(
    spark, stored, configure, name, view
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    dfs_by_table = {table: stored.read(table) for table in cli.STARS[name]}
    one_year_df = run_sql(
        spark,
        dfs_by_table,
        f"SELECT * FROM {view} WHERE year = 2023",
        {},
        cli.VIEWS[name],
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*(= 2023|dynamicpruning)",
        get_physical_plan(one_year_df),
    )


def test_date_dimension_broadcast_is_not_forced(stored, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastHashJoin [sk_date" not in get_physical_plan(
        weather_star.read_observations(stored)
    )


@pytest.mark.parametrize("fact", BUILD_JOBS, ids=lambda table: table.name)
def test_rebuild_interrupted_before_fact_write_leaves_no_catalog_entries_or_scratch_dirs(
    spark, warehouse, monkeypatch, fact
):
    BUILD_JOBS[fact](warehouse)
    scratch_root = Path(create_scratch_dir(spark).removeprefix("file:")).parent
    scratch_before = set(scratch_root.iterdir())
    original_overwrite = Warehouse._overwrite

    def fail_on_fact_write(self, table, content):
        if table is fact:
            raise SimulatedFailure
        return original_overwrite(self, table, content)

    monkeypatch.setattr(Warehouse, "_overwrite", fail_on_fact_write)
    with pytest.raises(SimulatedFailure):
        BUILD_JOBS[fact](warehouse)
    for table in (fact, *fact.references.values()):
        with pytest.raises(AnalysisException):
            spark.table(warehouse.catalog_name(table))
    assert set(scratch_root.iterdir()) == scratch_before


def test_reloading_only_dim_product_drops_fact_sales_from_catalog(
    spark, stored, warehouse
):
    warehouse.replace_all(
        {table: stored.read(table) for table in commerce_tables.STAR_TABLES}
    )
    dfs_by_table = {
        commerce_tables.DIM_PRODUCT: stored.read(commerce_tables.DIM_PRODUCT).limit(1)
    }
    store(warehouse, dfs_by_table, commerce_tables.STAR_TABLES)
    catalog_names = map(warehouse.catalog_name, commerce_tables.FACTS)
    assert list(map(spark.catalog.tableExists, catalog_names)) == [False, True]
