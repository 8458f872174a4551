"""Retail pipeline entry points. Each takes a SparkSession and a directory of input tables.

Entry points that persist tables write to ``warehouse``. If it is omitted, they use a temporary
warehouse in the cluster's checkpoint directory that lasts for the lifetime of the application.
Reports given a ``warehouse`` read its star schema instead of the input tables.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, month, zeroifnull

from starloom.functions.decimals import exact_sum
from starloom.operators.screening import ValidationResult
from starloom.operators.summaries import union_all
from starloom.plans.commerce import (
    customers,
    estimates,
    incremental,
    jobs,
    reports,
    rules,
    star,
    tables,
)
from starloom.plans.commerce.incremental import CurrentStar
from starloom.plans.commerce.rules import DEFAULT_POLICY, Policy
from starloom.plans.commerce.sales import Sales, StagedSales, StarSales
from starloom.plans.commerce.tables import (
    CURRENCIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from starloom.plans.publishing import audit_tables, run_sql, store
from starloom.sources.database import Database, DatabaseTables
from starloom.sources.merge_table import MergeTable
from starloom.sources.scratch import materialize
from starloom.sources.tables import InputFolder, Table
from starloom.sources.warehouse import Warehouse, open_inputs_and_warehouse

REVENUE_BY_YEAR_CATEGORY_AND_PAYMENT = """
    SELECT d.year, s.category, m.payment_method,
           count(DISTINCT s.order_id) AS orders,
           CAST(sum(s.line_net) AS DECIMAL(18, 2)) AS net_revenue
    FROM product_sales s
    JOIN dim_date d ON d.date_key = s.order_date_key AND d.year = s.order_year
    LEFT JOIN dim_payment m ON m.payment_key = s.payment_key
    WHERE NOT array_contains(:excluded_statuses, s.order_status)
    GROUP BY d.year, s.category, m.payment_method
"""

_FACT_SALES_COLUMNS = """
    sales_key order_id order_date_key ship_date_key customer_id product_id country_code
    payment_method order_status currency_code quantity unit_price discount_pct discount_amt
    line_gross line_net line_cost line_margin margin_pct shipping_cost days_to_ship
""".split()
_FACT_ORDERS_COLUMNS = """
    order_fact_key order_id order_date_key ship_date_key customer_id country_code payment_method
    order_status currency_code num_line_items total_quantity gross_revenue total_discount
    net_revenue total_cost gross_margin shipping_cost days_to_ship
""".split()


def _read(spark: SparkSession, data_dir: str, *wanted: Table) -> list[DataFrame]:
    return [InputFolder(spark, data_dir).read(table) for table in wanted]


def _shop(spark: SparkSession, data_dir: str) -> star.Shop:
    return star.Shop(InputFolder(spark, data_dir))


def _load_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Sales:
    return (
        StarSales(CurrentStar(warehouse))
        if warehouse
        else StagedSales(_shop(spark, data_dir))
    )


def _write_rejects(
    source_table: Table, result: ValidationResult, warehouse: Warehouse | None
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(result.kept.sparkSession)
    warehouse.replace(tables.REJECTS_TABLE_BY_EXPORT[source_table], result.rejects)
    return result.kept


def _read_stored_dimension(
    warehouse: Warehouse, dimension: Table, rows: DataFrame
) -> DataFrame:
    store(warehouse, {dimension: rows}, tables.STAR_TABLES)
    return warehouse.read(dimension)


# Loading and cleaning


def currency_rates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return each currency's live rate, falling back to its exported rate."""
    return jobs.load_rates(*open_inputs_and_warehouse(spark, data_dir, warehouse))


# Star schema


def commerce_dim_date(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the date dimension for the policy's date range; return it with daily order counts."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    date_dim = _read_stored_dimension(
        warehouse, tables.DIM_DATE, star.dim_date(spark, policy)
    )
    orders = rules.deduplicate_orders(star.Shop(inputs, policy).orders)
    daily_counts = orders.groupBy(col("order_date").alias("full_date")).count()
    return date_dim.join(daily_counts, "full_date", "left").select(
        *date_dim.columns, zeroifnull("count").alias("staged_orders")
    )


def dim_location(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the location dimension."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    return _read_stored_dimension(
        warehouse, tables.DIM_LOCATION, star.dim_location(star.Shop(inputs))
    )


def dim_customer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the customer and location dimensions; return the customers with their country code."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    store(warehouse, star.customer_dimensions(star.Shop(inputs)), tables.STAR_TABLES)
    customer_dim = star.read_with_natural_keys(warehouse, tables.DIM_CUSTOMER)
    leading_columns = [
        name for name in tables.DIM_CUSTOMER.schema.names if name != "city"
    ]
    return customer_dim.select(*leading_columns, "country_code", "city")


def dim_product(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the product dimension."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    return _read_stored_dimension(
        warehouse, tables.DIM_PRODUCT, star.dim_product(star.Shop(inputs))
    )


def dim_payment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the payment dimension."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    return _read_stored_dimension(
        warehouse, tables.DIM_PAYMENT, star.dim_payment(star.Shop(inputs))
    )


def fact_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the sales fact table and dimensions; return the fact table with natural keys."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    jobs.store_star(star.Shop(inputs), warehouse, [tables.FACT_SALES])
    return star.read_with_natural_keys(warehouse, tables.FACT_SALES).select(
        _FACT_SALES_COLUMNS
    )


def fact_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the order fact table and dimensions; return the fact table with natural keys."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    jobs.store_star(star.Shop(inputs), warehouse, [tables.FACT_ORDERS])
    return star.read_with_natural_keys(warehouse, tables.FACT_ORDERS).select(
        _FACT_ORDERS_COLUMNS
    )


def commerce_warehouse_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and write the star schema from the raw exports; return an audit of its tables."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    jobs.store_star(star.Shop(inputs), warehouse)
    return audit_tables(warehouse, tables.STAR_TABLES)


def commerce_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the star schema, all reports and the report document; return the headline KPIs."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    jobs.store_star(star.Shop(inputs), warehouse)
    jobs.write_reports(warehouse, warehouse)
    return warehouse.read_in_order(jobs.HEADLINE_KPIS)


def commerce_end_to_end(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start_at: str | None = None,
) -> DataFrame:
    """Run or resume the full pipeline; return the stored revenue-by-category report."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    jobs.build_job().run(inputs, warehouse, start_at)
    return warehouse.read_in_order(jobs.REPORT_TABLES[reports.revenue_by_category])


def dim_customer_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return every customer version with its validity period (SCD Type 2)."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    return warehouse.replace(
        tables.CUSTOMER_HISTORY, customers.build_version_history(inputs.read(CUSTOMERS))
    )


def sales_layout(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    lookup_keys: Sequence[str] = tables.SALES_LINES.lookup_keys,
) -> DataFrame:
    """Write all order lines, laid out by year and ``lookup_keys``; return their monthly totals."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    table = replace(tables.SALES_LINES, lookup_keys=tuple(lookup_keys))
    return (
        warehouse.replace(table, star.sales_lines(star.Shop(inputs)))
        .groupBy(
            "order_year", month("order_date").cast("smallint").alias("order_month")
        )
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("orders"),
            count_distinct("product_id").alias("products"),
            exact_sum("line_net").alias("net_revenue"),
        )
    )


def warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = REVENUE_BY_YEAR_CATEGORY_AND_PAYMENT,
    parameters: Mapping[str, object] | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run SQL against the star schema's tables and views, binding ``:name`` parameters.

    ``:excluded_statuses`` defaults to the inactive statuses unless overridden in ``parameters``.
    """
    bind_params = {
        "excluded_statuses": list(rules.INACTIVE_STATUSES),
        **(parameters or {}),
    }
    if warehouse:
        table_dfs = {
            table: CurrentStar(warehouse).read(table) for table in tables.STAR_TABLES
        }
        views = star.VIEWS
    else:
        shop = _shop(spark, data_dir)
        table_dfs = star.build_virtual_star(shop)
        views = star.build_virtual_views(shop)
    return run_sql(spark, table_dfs, statement, bind_params, views)


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str = "order_totals",
) -> DataFrame:
    """Write every order with its revenue to a database table, then read it back.

    ``database`` defaults to the session's database; see `Database.of_session`.
    """
    database = database or Database.of_session(spark)
    shop = _shop(spark, data_dir)
    totals = rules.join_order_totals(
        shop.orders, rules.with_revenue(shop.items)
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        col("status").alias("order_status"),
        "payment_method",
        "shipping_cost",
        "net_revenue",
    )
    database.replace(table, materialize(totals))
    return database.read(spark, table, split_by="order_id")


# Reports, computed from the stored star schema or directly from the exports


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, units, revenue, cost and margin per order ID, even without a header."""
    return rules.aggregate_order_totals(
        StagedSales(_shop(spark, data_dir)).costed_lines
    )


def kpi_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the ten headline KPIs across all active orders."""
    return reports.kpi_summary(_load_sales(spark, data_dir, warehouse))


def revenue_by_year(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return order count, revenue, profit and growth per year."""
    return reports.revenue_by_year(_load_sales(spark, data_dir, warehouse))


def revenue_by_quarter(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return order count, revenue, profit and average order value per quarter."""
    return reports.revenue_by_quarter(_load_sales(spark, data_dir, warehouse))


def monthly_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return net revenue per month."""
    return reports.monthly_revenue(_load_sales(spark, data_dir, warehouse))


def top_products(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the top products by net revenue."""
    return reports.top_products(_load_sales(spark, data_dir, warehouse), limit)


def revenue_by_category(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return order count, units, revenue and margin per product category."""
    return reports.revenue_by_category(_load_sales(spark, data_dir, warehouse))


def margin_by_category(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return line margin statistics and total margin per product category."""
    return reports.margin_by_category(_load_sales(spark, data_dir, warehouse))


def category_revenue_margin(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return net revenue and average margin per product category."""
    return reports.category_revenue_margin(_load_sales(spark, data_dir, warehouse))


def product_hierarchy_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return revenue at every product hierarchy level, with each node's share of its parent."""
    return reports.hierarchy_revenue(_load_sales(spark, data_dir, warehouse))


def customer_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return customer count, order count and revenue per loyalty tier, including non-buyers."""
    return reports.customer_segments(_load_sales(spark, data_dir, warehouse))


def age_group_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return customer count, order count and revenue per age group, including non-buyers."""
    return reports.age_group_revenue(_load_sales(spark, data_dir, warehouse))


def loyalty_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return customer count and revenue per loyalty tier."""
    return reports.loyalty_revenue(_load_sales(spark, data_dir, warehouse))


def geo_top_countries(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the top customer countries by net revenue."""
    return reports.geo_top_countries(_load_sales(spark, data_dir, warehouse), limit)


def geo_by_region(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return order count, revenue and average order value per customer region."""
    return reports.geo_by_region(_load_sales(spark, data_dir, warehouse))


def payment_analysis(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return order count, order share and revenue per payment method, across all statuses."""
    return reports.payment_analysis(_load_sales(spark, data_dir, warehouse))


def order_status_breakdown(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return order count, order share, revenue and margin per status."""
    return reports.order_status_breakdown(_load_sales(spark, data_dir, warehouse))


def shipping_performance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the share of shipped orders and average shipping cost per days-to-ship band."""
    return reports.shipping_performance(_load_sales(spark, data_dir, warehouse))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders, revenue, rank, first and last purchase and longest streak."""
    customer_exports, orders, items = _read(
        spark, data_dir, CUSTOMERS, ORDERS, ORDER_ITEMS
    )
    return customers.lifetime_summary(
        customer_exports, rules.get_purchases(orders, items)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each first-purchase cohort."""
    customer_exports, orders, items = _read(
        spark, data_dir, CUSTOMERS, ORDERS, ORDER_ITEMS
    )
    return customers.cohort_retention(
        customer_exports, rules.get_purchases(orders, items)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts that are transitively linked by shared email addresses."""
    return customers.resolve_identities(*_read(spark, data_dir, CUSTOMERS))


# Data quality


def commerce_constraint_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the exports against the star schema's constraints; write and return violations."""
    return jobs.validate_staging(*open_inputs_and_warehouse(spark, data_dir, warehouse))


# Estimates and models


def approx_active_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write monthly HLL sketches; estimate distinct buyers per month, per year and overall."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    orders = rules.deduplicate_orders(
        rules.filter_dated_active_orders(inputs.read(ORDERS))
    )
    sketches = warehouse.replace(
        jobs.BUYER_HLL_SKETCHES, estimates.build_monthly_buyer_sketches(orders)
    )
    return estimates.estimate_buyers_by_period(sketches)


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale price quartiles per category and the outlier lines beyond the IQR fences."""
    return estimates.estimate_price_fences(
        *_read(spark, data_dir, ORDER_ITEMS, PRODUCTS)
    )
