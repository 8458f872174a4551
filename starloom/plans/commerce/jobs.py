"""Pipeline stages for the retail warehouse. Each reads a source and overwrites its output tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starloom.plans.commerce import (
    cleaning,
    currencies,
    insights,
    quality,
    reports,
    star,
    tables,
)
from starloom.plans.commerce.incremental import CurrentStar
from starloom.plans.commerce.rules import DEFAULT_POLICY, Policy
from starloom.plans.commerce.sales import StarSales
from starloom.plans.publishing import write_constraint_report, publish
from starloom.plans.stages import Job, Stage
from starloom.session import run_concurrently
from starloom.sources.database import DatabaseTables
from starloom.sources.markdown import write_document
from starloom.sources.scratch import ScratchScope, create_scratch_dir
from starloom.sources.tables import InputFolder, Source, Table
from starloom.sources.text_files import CsvFolder
from starloom.sources.warehouse import Warehouse


def _report_table(name: str, comment: str) -> Table:
    return Table(tables.REPORTS, name, comment)


CONSTRAINT_REPORT = _report_table(
    "constraint_report", "Exported rows that break a rule of the star"
)
BUYER_HLL_SKETCHES = _report_table(
    "buyer_sketches", "Orders and a sketch of the buyers per month"
)
HEADLINE_KPIS = _report_table("headline", "Headline figures")
INSIGHTS = _report_table("insights", "Key findings")

_REPORT_TITLES = {
    reports.kpi_summary: "Totals over all active orders",
    reports.revenue_by_year: "Revenue and growth by year",
    reports.revenue_by_quarter: "Revenue by quarter",
    reports.top_products: "Best-selling products",
    reports.revenue_by_category: "Sales by category",
    reports.customer_segments: "Customers by loyalty tier",
    reports.geo_top_countries: "Leading countries",
    reports.geo_by_region: "Sales by region",
    reports.payment_analysis: "Payment methods",
    reports.order_status_breakdown: "Orders by status",
    reports.shipping_performance: "Time to ship",
    reports.age_group_revenue: "Customers by age group",
    reports.margin_by_category: "Margins by category",
}
# Chart datasets are written with the other reports but excluded from the Markdown document.
_CHART_TITLES = {
    reports.monthly_revenue: "Revenue by month",
    reports.category_revenue_margin: "Revenue against margin by category",
    reports.loyalty_revenue: "Revenue by loyalty tier",
}
REPORT_TABLES = {
    report: _report_table(report.__name__, title)
    for report, title in (_REPORT_TITLES | _CHART_TITLES).items()
}


def ingest(source: Source, warehouse: Warehouse) -> None:
    """Land the six exports as gzipped CSV, then load them unchanged into typed staging tables."""
    landing_zone = CsvFolder(
        warehouse.spark, f"{warehouse.root}/{tables.LANDING}", "gzip"
    )

    def land_export(export: Table) -> DataFrame:
        landing_zone.write(export, source.read(export))
        return landing_zone.read(export)

    landed_dfs = run_concurrently(
        warehouse.spark, [partial(land_export, export) for export in tables.EXPORTS]
    )
    warehouse.replace_all(dict(zip(tables.EXPORTS, landed_dfs)))


def load_rates(source: Source, warehouse: Warehouse) -> DataFrame:
    """Stage current exchange rates, falling back to the exported rates if no response is usable."""
    payloads_df = source.read(tables.RATE_PAYLOADS)
    exported_rates_df = source.read(tables.CURRENCIES)
    return warehouse.replace(
        tables.CURRENT_RATES, currencies.current_rates(payloads_df, exported_rates_df)
    )


def clean(
    source: Source,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    live_rates: bool = False,
) -> None:
    """Write the six cleaned tables, their CSV copies and their rejected rows."""
    with ScratchScope(warehouse.spark):
        results = cleaning.clean_all(source, policy, live_rates)
        warehouse.replace_all(
            {
                tables.CLEAN_TABLE_BY_EXPORT[export]: result.kept
                for export, result in results.items()
            }
            | {
                tables.REJECTS_TABLE_BY_EXPORT[export]: result.rejects
                for export, result in results.items()
            }
        )


def store_star(
    shop: star.Shop, warehouse: Warehouse, facts: Sequence[Table] = tables.FACTS
) -> None:
    """Build, validate and publish the dimension and fact tables. Surrogate keys restart at 1."""
    with ScratchScope(warehouse.spark):
        dimensions = star.build_dimensions(shop)
        star_dfs = {**dimensions, **star.build_facts(shop, dimensions, facts)}
        publish(warehouse, star_dfs, tables.STAR_TABLES, star.DERIVATIONS)


def build_star(
    source: Source, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> None:
    """Build and publish the star schema from the cleaned tables."""
    store_star(star.Shop(source, policy, cleaned=True), warehouse)


def build_star_from_database(
    staging_db: DatabaseTables, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> None:
    """Build and publish the star schema from a staging database, without modifying its tables.

    The build scans its input several times, so each table is extracted once to scratch Parquet files.
    """
    with ScratchScope(warehouse.spark):
        extract_folder = InputFolder(
            warehouse.spark, create_scratch_dir(warehouse.spark)
        )
        for export in tables.STAR_EXPORTS:
            staging_db.read(export).write.parquet(extract_folder.location(export))
        store_star(star.Shop(extract_folder, policy), warehouse)


def validate_staging(
    source: Source, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Write a constraint report for the exports, marking them as passed if they meet all constraints."""
    return write_constraint_report(
        warehouse, CONSTRAINT_REPORT, quality.constraint_report(source, policy)
    )


def write_reports(
    source: Source, warehouse: Warehouse, report_date: date | None = None
) -> str:
    """Write all report and insight tables, then render a dated Markdown report.

    Returns:
        The path of the Markdown report.
    """
    with ScratchScope(warehouse.spark):
        sales = StarSales(source).for_many_reports()
        warehouse.replace_all(
            {table: partial(report, sales) for report, table in REPORT_TABLES.items()}
        )

    def read_report(report: insights.Report) -> DataFrame:
        return warehouse.read(REPORT_TABLES[report])

    warehouse.replace_all(
        {
            HEADLINE_KPIS: reports.format_headline_kpis(
                read_report(reports.kpi_summary)
            ),
            INSIGHTS: insights.findings(warehouse.spark, read_report),
        }
    )
    report_date = report_date or date.today()
    output_path = (
        f"{warehouse.root}/{tables.REPORTS}/sales_report_{report_date.isoformat()}.md"
    )
    detail_tables = [
        REPORT_TABLES[report]
        for report in _REPORT_TITLES
        if report is not reports.kpi_summary
    ]
    write_document(
        warehouse,
        output_path,
        "Sales report",
        report_date,
        [HEADLINE_KPIS, *detail_tables, INSIGHTS],
    )
    return output_path


def _ingest_with_rates(source: Source, warehouse: Warehouse) -> None:
    ingest(source, warehouse)
    load_rates(source, warehouse)


def _report_on_current_star(_: Source, warehouse: Warehouse) -> None:
    write_reports(CurrentStar(warehouse), warehouse)


def build_job(policy: Policy = DEFAULT_POLICY, live_rates: bool = False) -> Job:
    """Build the ingest, clean, model and report pipeline, optionally using live exchange rates."""
    ingest_fn = _ingest_with_rates if live_rates else ingest
    clean_fn = partial(clean, policy=policy, live_rates=live_rates)
    return Job(
        "commerce",
        (
            Stage("ingest", ingest_fn, reads_inputs=True, uses_settings=live_rates),
            Stage("clean", clean_fn, uses_settings=True),
            Stage("model", partial(build_star, policy=policy), uses_settings=True),
            Stage("report", _report_on_current_star),
        ),
        settings=f"{policy!r} with live rates" if live_rates else repr(policy),
    )
