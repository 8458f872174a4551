"""Sales reports.

Reports cover active orders unless stated otherwise. Amounts are summed without currency conversion.
Orders with no priced lines are included in order counts but excluded from the average order value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    explode,
    lit,
    month,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from starloom.functions import dates
from starloom.functions.decimals import mean, percent, safe_divide, exact_sum
from starloom.functions.text import format_count, format_money
from starloom.operators.joins import lookup_join
from starloom.operators.summaries import (
    period_over_period_growth,
    sort_descending,
    percent_of_total,
)
from starloom.plans.commerce.rules import SHIPPING_BANDS, UNSHIPPED_STATUS
from starloom.plans.commerce.sales import (
    Sales,
    order_aggregates,
    order_rollup_aggregates,
)
from starloom.sources.scratch import materialize

HIERARCHY = ["category", "subcategory", "product_id"]

_DATED_ACTIVE_FILTER = "is_active AND order_date IS NOT NULL"

# Maps each monetary KPI to the order-level column it sums.
_HEADLINE_AMOUNTS = {
    "gross_revenue": "gross_revenue",
    "total_discounts": "total_discount",
    "net_revenue": "net_revenue",
    "total_cogs": "total_cost",
    "gross_profit": "gross_margin",
    "total_shipping": "shipping_cost",
}
_HEADLINE_COUNTS = ("total_orders", "units_sold", "active_customers")


def _with_avg_order_value(df: DataFrame) -> DataFrame:
    avg_order_value = safe_divide("net_revenue", "priced_orders")
    return df.withColumn("avg_order_value", avg_order_value).drop("priced_orders")


def _aggregate_by_period(
    orders: DataFrame, unit: str, *aggregates: Column
) -> DataFrame:
    """Aggregate orders by year, quarter or month, keyed by the period's ``start`` date."""
    return orders.groupBy(trunc("order_date", unit).alias("start")).agg(*aggregates)


def _aggregate_by_customer_group(sales: Sales, group_col: str) -> DataFrame:
    customer_count = F.sum("customers").alias("customers")
    return sales.customer_groups.groupBy(group_col).agg(
        customer_count, *order_rollup_aggregates()
    )


def _aggregate_by_location(sales: Sales, *group_cols: str) -> DataFrame:
    groups_with_orders = sales.customer_groups.filter(col("orders") > 0)
    by_location = groups_with_orders.join(sales.locations, "location_key").groupBy(
        *group_cols
    )
    location_metrics = _with_avg_order_value(
        by_location.agg(*order_rollup_aggregates())
    )
    return sort_descending(location_metrics, "net_revenue", group_cols)


def _sort_by_revenue_desc(df: DataFrame, revenue: str, tiebreak_col: str) -> DataFrame:
    return df.orderBy(desc_nulls_last(revenue), asc_nulls_last(tiebreak_col))


def kpi_summary(sales: Sales) -> DataFrame:
    """Return a single row of ten KPIs. The average order value is not rounded."""
    customer_totals = (
        sales.orders("is_active", costs=True)
        .groupBy("customer_key")
        .agg(
            count("*").alias("orders"),
            count("net_revenue").alias("priced_orders"),
            F.sum("total_quantity").alias("units"),
            *(
                exact_sum(column).alias(metric)
                for metric, column in _HEADLINE_AMOUNTS.items()
            ),
        )
    )
    known_customers = sales.customers.select(
        "customer_key", lit(True).alias("is_known")
    )
    avg_order_value = try_divide(exact_sum("net_revenue"), F.sum("priced_orders")).cast(
        "double"
    )
    return customer_totals.join(known_customers, "customer_key", "left").agg(
        zeroifnull(F.sum("orders")).alias("total_orders"),
        F.sum("units").alias("units_sold"),
        *(exact_sum(metric).alias(metric) for metric in _HEADLINE_AMOUNTS),
        avg_order_value.alias("avg_order_value"),
        count("is_known").alias("active_customers"),
    )


def format_headline_kpis(kpis: DataFrame) -> DataFrame:
    """Unpivot the `kpi_summary` row into ten rows of ``metric`` and formatted ``value``."""
    formatted_cols = {
        metric: (format_count if metric in _HEADLINE_COUNTS else format_money)(metric)
        for metric in kpis.columns
    }
    return kpis.withColumns(formatted_cols).unpivot([], kpis.columns, "metric", "value")


def revenue_by_year(sales: Sales) -> DataFrame:
    """Return yearly order count, revenue, profit and growth over the previous year with orders."""
    profit = exact_sum("gross_margin").alias("gross_profit")
    return (
        _aggregate_by_period(
            sales.orders(_DATED_ACTIVE_FILTER, costs=True),
            "year",
            *order_aggregates(),
            profit,
        )
        .select(
            year("start").cast("smallint").alias("year"),
            "orders",
            "net_revenue",
            "gross_profit",
            period_over_period_growth("net_revenue", "start").alias("yoy_growth_pct"),
        )
        .orderBy("year")
    )


def revenue_by_quarter(sales: Sales) -> DataFrame:
    """Return quarterly order count, revenue, profit and average order value, oldest first."""
    profit = exact_sum("gross_margin").alias("gross_profit")
    orders = sales.orders(_DATED_ACTIVE_FILTER, costs=True)
    quarterly_totals = _aggregate_by_period(
        orders, "quarter", *order_aggregates(), profit
    )
    labelled_totals = quarterly_totals.select(
        dates.quarter_label("start", " ").alias("period"), "*"
    )
    return _with_avg_order_value(labelled_totals).orderBy("start").drop("start")


def monthly_revenue(sales: Sales) -> DataFrame:
    """Return net revenue per month, oldest first."""
    monthly_totals = _aggregate_by_period(
        sales.orders(_DATED_ACTIVE_FILTER), "month", *order_aggregates()
    )
    return monthly_totals.orderBy("start").select(
        year("start").cast("smallint").alias("year"),
        month("start").cast("smallint").alias("month_number"),
        dates.month_label("start").alias("period"),
        "net_revenue",
    )


def top_products(sales: Sales, limit: int = 10) -> DataFrame:
    """Return the top products by net revenue, grouped by name, category and brand."""
    group_cols = ["product_name", "category", "brand"]
    products = sales.product_groups(*group_cols).drop(
        "min_margin_pct", "max_margin_pct"
    )
    return sort_descending(products, "net_revenue", group_cols).limit(limit)


def revenue_by_category(sales: Sales) -> DataFrame:
    """Return order count, units, revenue and margin per category.

    An order that spans several categories is counted once in each.
    """
    categories = sales.categories.drop("min_margin_pct", "max_margin_pct")
    return sort_descending(categories, "net_revenue", ["category"])


def category_revenue_margin(sales: Sales) -> DataFrame:
    """Return revenue and average line margin per category, highest revenue first."""
    categories = sales.category_margins().select(
        "category", "net_revenue", col("avg_margin_pct").alias("avg_margin")
    )
    return sort_descending(categories, "net_revenue", ["category"])


def margin_by_category(sales: Sales) -> DataFrame:
    """Return the average, minimum and maximum line margin and the total margin per category."""
    categories = sales.category_margins().select(
        "category",
        "avg_margin_pct",
        "min_margin_pct",
        "max_margin_pct",
        col("gross_profit").alias("total_margin"),
    )
    return sort_descending(categories, "avg_margin_pct", ["category"])


def hierarchy_revenue(sales: Sales) -> DataFrame:
    """Return sales overall (depth 0) and per category, subcategory and product, with parent share.

    Lines are exploded by depth because a rollup would discard their partitioning by order. Parent
    revenue comes from a join because a window would put all products of a subcategory in one task.
    The join keys are structs, so their fields are compared null-safely.
    """

    def build_path_columns(depth: Column) -> dict[str, Column]:
        return {level: when(depth > i, col(level)) for i, level in enumerate(HIERARCHY)}

    def build_join_key(depth: Column) -> Column:
        path_cols = (
            column.alias(level) for level, column in build_path_columns(depth).items()
        )
        return struct(depth.alias("depth"), *path_cols).alias("parent")

    depth = col("depth")
    nodes = materialize(
        sales.active_lines(by_order=True)
        .withColumn("depth", explode(sequence(lit(0), lit(len(HIERARCHY)))))
        .withColumns(build_path_columns(depth))
        .groupBy("depth", *HIERARCHY)
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units_sold"),
            exact_sum("line_net").alias("net_revenue"),
        )
    )
    parents = nodes.filter(depth < len(HIERARCHY)).select(
        build_join_key(depth), col("net_revenue").alias("parent_revenue")
    )
    return lookup_join(
        nodes.select("*", build_join_key(depth - 1)), parents, "parent"
    ).select(
        *nodes.columns, percent("net_revenue", "parent_revenue").alias("pct_of_parent")
    )


def customer_segments(sales: Sales) -> DataFrame:
    """Return customer count, order count and revenue per loyalty tier, including non-buyers."""
    tiers = _with_avg_order_value(_aggregate_by_customer_group(sales, "loyalty_tier"))
    tiers = tiers.withColumn(
        "revenue_per_customer", safe_divide("net_revenue", "customers")
    )
    return _sort_by_revenue_desc(tiers, "net_revenue", "loyalty_tier")


def age_group_revenue(sales: Sales) -> DataFrame:
    """Return customer count, order count and revenue per age group, including non-buyers."""
    age_groups = _with_avg_order_value(_aggregate_by_customer_group(sales, "age_group"))
    return _sort_by_revenue_desc(age_groups, "net_revenue", "age_group")


def loyalty_revenue(sales: Sales) -> DataFrame:
    """Return customer count and revenue per loyalty tier."""
    tiers = _aggregate_by_customer_group(sales, "loyalty_tier").select(
        "loyalty_tier", "customers", col("net_revenue").alias("total_revenue")
    )
    return _sort_by_revenue_desc(tiers, "total_revenue", "loyalty_tier")


def geo_top_countries(sales: Sales, limit: int = 10) -> DataFrame:
    """Return the top customer countries by net revenue."""
    return _aggregate_by_location(sales, "country_name", "region").limit(limit)


def geo_by_region(sales: Sales) -> DataFrame:
    """Return orders, revenue and average order value per customer region, highest revenue first."""
    return _aggregate_by_location(sales, "region")


def payment_analysis(sales: Sales) -> DataFrame:
    """Return order count, order share and revenue per payment method, most orders first.

    Includes orders of every status.
    """
    payment_totals = sales.orders().groupBy("payment_key").agg(*order_aggregates())
    payment_metrics = payment_totals.join(sales.payments, "payment_key").select(
        "payment_method",
        "payment_type",
        "is_digital",
        "orders",
        percent_of_total("orders").alias("pct_of_orders"),
        "net_revenue",
    )
    return sort_descending(payment_metrics, "orders", ["payment_method"])


def order_status_breakdown(sales: Sales) -> DataFrame:
    """Return order count, order share, revenue and margin for every status, most orders first."""
    status_metrics = (
        sales.orders(costs=True)
        .groupBy("order_status")
        .agg(*order_aggregates(), exact_sum("gross_margin").alias("gross_margin"))
        .withColumn("pct", percent_of_total("orders"))
        .select("order_status", "orders", "pct", "net_revenue", "gross_margin")
    )
    return sort_descending(status_metrics, "orders", ["order_status"])


def shipping_performance(sales: Sales) -> DataFrame:
    """Return shipped order count, share and average shipping cost per days-to-ship band.

    Includes shipped orders that were later cancelled or returned.
    """
    is_shipped = col("days_to_ship").isNotNull() & (
        col("order_status") != UNSHIPPED_STATUS
    )
    band_metrics = (
        sales.orders(is_shipped)
        .groupBy(SHIPPING_BANDS.label("days_to_ship").alias("shipping_band"))
        .agg(
            count("*").alias("orders"), mean("shipping_cost").alias("avg_shipping_cost")
        )
        .withColumn("pct", percent_of_total("orders"))
        .select("shipping_band", "orders", "pct", "avg_shipping_cost")
    )
    return sort_descending(band_metrics, "orders", ["shipping_band"])
