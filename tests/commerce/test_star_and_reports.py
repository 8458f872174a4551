"""Tests for the star schema and its reports, using a small dataset with hand-computed results."""

import re
from datetime import date
from pathlib import Path

import pytest

from starloom.plans.commerce import jobs, reports, star, tables
from starloom.plans.commerce.sales import StagedSales
from starloom.plans.publishing import audit_tables, run_sql
from starloom.sources.warehouse import Warehouse
from tests.commerce.rows import SMALL_SHOP, make_order_line, order, make_product
from tests.support import InMemorySource, listed, collect_sorted


@pytest.fixture(scope="module")
def stored(spark):
    warehouse = Warehouse.temporary(spark)
    jobs.store_star(star.Shop(SMALL_SHOP), warehouse)
    return warehouse


@pytest.fixture(scope="module")
def document(stored):
    return Path(
        jobs.write_reports(stored, stored, date(2025, 3, 4)).removeprefix("file:")
    )


@pytest.fixture(scope="module")
def sales():
    return StagedSales(star.Shop(SMALL_SHOP))


def test_star_deduplicates_rows_and_keeps_orphaned_facts(stored):
    assert listed(audit_tables(stored, tables.STAR_TABLES)) == [
        ("dim_date", 2191, 2191, 20261231, 0),
        ("dim_location", 2, 2, 2, 0),
        ("dim_customer", 3, 3, 3, 0),
        ("dim_product", 2, 2, 2, 0),
        ("dim_payment", 2, 2, 2, 0),
        ("fact_sales", 5, 5, 5, 0),
        ("fact_orders", 5, 5, 5, 0),
    ]


def test_facts_are_unchanged_with_auto_broadcast_disabled(stored, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    dimensions = {table: stored.read(table) for table in tables.DIMENSIONS}
    for table, fact_df in star.build_facts(star.Shop(SMALL_SHOP), dimensions).items():
        assert collect_sorted(fact_df, *table.attributes) == collect_sorted(
            stored.read(table).drop(table.key)
        )


@pytest.mark.usefixtures("document")
@pytest.mark.parametrize("report", jobs.REPORT_TABLES)
def test_star_and_staging_reports_match(stored, sales, report):
    assert listed(stored.read_in_order(jobs.REPORT_TABLES[report])) == listed(
        report(sales)
    )


@pytest.mark.usefixtures("document")
@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reports.kpi_summary, [(3, 6, 260, 10, 250, 155, 95, 16, 125, 1)]),
        (reports.revenue_by_year, [(2022, 1, 100, 35, None), (2023, 2, 150, 60, 50)]),
        (
            reports.revenue_by_category,
            [("Toys", 2, 5, 240, 90, 36.7), (None, 1, 1, 10, 5, 50)],
        ),
        (reports.geo_top_countries, [("Alia", "Unknown", 3, 250, 125)]),
        (
            reports.customer_segments,
            [("Gold", 2, 3, 250, 125, 125), ("Bronze", 1, 0, None, None, None)],
        ),
        (
            reports.payment_analysis,
            [
                ("Cash", "Other", False, 2, 66.7, 100),
                ("Credit Card", "Card", True, 1, 33.3, 150),
            ],
        ),
        (
            reports.shipping_performance,
            [("1-2 days (Express)", 2, 66.7, 4), ("6-10 days (Slow)", 1, 33.3, 7)],
        ),
    ],
)
def test_reports_match_hand_computed_values(stored, report, expected):
    assert listed(stored.read_in_order(jobs.REPORT_TABLES[report])) == expected


def test_markdown_report_has_dated_filename_and_fourteen_sections(document):
    text = document.read_text(encoding="utf-8")
    assert document.name == "sales_report_2025-03-04.md"
    assert re.findall(r"^## (\d+)\.", text, re.MULTILINE) == [
        str(n) for n in range(1, 15)
    ]
    assert "| net_revenue | $250.00 |" in text
    assert "Net revenue grew by 50.0% in 2023." in text
    assert "20.0% of orders are cancelled or returned." in text


def test_rollup_distinguishes_null_category_from_grand_total():
    source = InMemorySource(
        {
            tables.ORDERS: [order(1)],
            tables.PRODUCTS: [
                make_product(1),
                make_product(2),
                make_product(3, category="Toys"),
            ],
            tables.ORDER_ITEMS: [
                make_order_line(1, 1),
                make_order_line(1, 2, 3),
                make_order_line(1, 3, 0),
            ],
        }
    )
    rollup_df = reports.hierarchy_revenue(StagedSales(star.Shop(source)))
    assert collect_sorted(
        rollup_df, "depth", "category", "product_id", "orders", "pct_of_parent"
    ) == [
        (0, None, None, 1, None),
        (1, "Toys", None, 1, 0),
        (1, None, None, 1, 100),
        (2, "Toys", None, 1, None),
        (2, None, None, 1, 100),
        (3, "Toys", 3, 1, None),
        (3, None, 1, 1, 25),
        (3, None, 2, 1, 75),
    ]


def test_parameterized_sql_matches_on_stored_and_virtual_star(spark, stored):
    statement = """SELECT country_name, sum(line_net) FROM fact_sales
        JOIN dim_location USING (location_key) WHERE order_status <> :status GROUP BY 1"""
    # Simulated SQL injection. As a bound parameter, it is treated as a literal status value.
    parameters = {"status": "x' AND false --"}
    stored_star = {table: stored.read(table) for table in tables.STAR_TABLES}
    for tables_by_name in (stored_star, star.build_virtual_star(star.Shop(SMALL_SHOP))):
        assert listed(run_sql(spark, tables_by_name, statement, parameters)) == [
            ("Alia", 250)
        ]
