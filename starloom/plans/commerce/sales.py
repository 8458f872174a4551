"""Data access layer for the sales reports, backed by the stored star schema or by staging data."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from starloom.functions.dates import date_from_key
from starloom.functions.decimals import mean, safe_divide, round_decimal, exact_sum
from starloom.operators.joins import (
    repartition_with_salt,
    lookup_join,
    estimate_num_partitions,
    is_broadcastable,
)
from starloom.plans.commerce import rules, star, tables
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize
from starloom.sources.tables import Source

_PRODUCT_ATTRIBUTES = ["product_id", "product_name", "category", "subcategory", "brand"]


def order_aggregates() -> list[Column]:
    """Return additive order aggregates from which the average order value can be derived."""
    return [
        count("*").alias("orders"),
        exact_sum("net_revenue").alias("net_revenue"),
        count("net_revenue").alias("priced_orders"),
    ]


def order_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up `order_aggregates` results to a coarser grain."""
    return [
        zeroifnull(F.sum("orders")).alias("orders"),
        exact_sum("net_revenue").alias("net_revenue"),
        F.sum("priced_orders").alias("priced_orders"),
    ]


def line_aggregates() -> list[Column]:
    """Return order line aggregates: units, revenue, profit and unweighted average margin."""
    return [
        F.sum("quantity").alias("units_sold"),
        exact_sum("line_net").alias("net_revenue"),
        exact_sum("line_margin").alias("gross_profit"),
        mean("margin_pct", 1).alias("avg_margin_pct"),
    ]


def margin_range_aggregates(
    min_col: str = "margin_pct", max_col: str = "margin_pct"
) -> list[Column]:
    """Return min and max margin aggregates over order lines or pre-aggregated min/max columns."""
    return [
        round_decimal(F.min(min_col), 1).alias("min_margin_pct"),
        round_decimal(F.max(max_col), 1).alias("max_margin_pct"),
    ]


class Sales(ABC):
    """Interface to orders, order lines, their dimensions and two aggregates shared by reports.

    Attributes:
        customers: The customer dimension. An order's ``customer_key`` may have no match in it.
        locations: The location dimension.
        payments: The payment dimension.
    """

    customers: DataFrame
    locations: DataFrame
    payments: DataFrame

    @abstractmethod
    def orders(
        self, condition: Column | str = "true", *, costs: bool = False
    ) -> DataFrame:
        """Return one row per order whose header matches ``condition``, with its line totals.

        Headers include ``order_date`` and ``is_active``. Cost and margin may require an extra join,
        so they are only guaranteed to be present when ``costs`` is true.
        """

    @abstractmethod
    def active_lines(self, *, by_order: bool = False) -> DataFrame:
        """Return the lines of active orders for known products, with measures and attributes.

        Set ``by_order`` when counting distinct orders downstream. Where possible, the lines stay
        partitioned by order so the count needs no extra shuffle. Each task then holds all of its
        orders in memory, so the number of partitions scales with the number of lines.
        """

    def product_groups(self, *group_cols: str) -> DataFrame:
        """Compute `line_aggregates` and `margin_range_aggregates` of active lines per group."""
        return (
            self.active_lines()
            .groupBy(*group_cols)
            .agg(*line_aggregates(), *margin_range_aggregates())
        )

    @cached_property
    def customer_groups(self) -> DataFrame:
        """Customer counts and active order totals per loyalty tier, age group and location.

        Includes non-buyers. Orders are pre-aggregated per customer so that a high-volume customer
        cannot skew the join.
        """
        customer_totals = (
            self.orders("is_active").groupBy("customer_key").agg(*order_aggregates())
        )
        return (
            self.customers.join(customer_totals, "customer_key", "left")
            .groupBy("loyalty_tier", "age_group", "location_key")
            .agg(count("*").alias("customers"), *order_rollup_aggregates())
        )

    @cached_property
    def categories(self) -> DataFrame:
        """Active line metrics per category. Spark prunes any aggregates that are not used."""
        lines = self.active_lines(by_order=True)
        return lines.groupBy("category").agg(
            count_distinct("order_id").alias("orders"),
            *line_aggregates(),
            *margin_range_aggregates(),
        )

    def category_margins(self) -> DataFrame:
        """Return `categories` without the order count, for reports that do not need it."""
        return self.categories.drop("orders")

    def for_many_reports(self) -> "Sales":
        """Eagerly materialize the shared aggregates so each report does not recompute them."""
        run_concurrently(
            self.customers.sparkSession, [self._share_orders, self._share_categories]
        )
        return self

    def _share_orders(self) -> None:
        self.customer_groups = materialize(self.customer_groups)

    def _share_categories(self) -> None:
        self.categories = materialize(self.categories)


class StarSales(Sales):
    """`Sales` implementation backed by the stored star schema."""

    def __init__(self, source: Source) -> None:
        is_active = rules.is_active("order_status")
        self._orders = source.read(tables.FACT_ORDERS).withColumns(
            {"order_date": date_from_key("order_date_key"), "is_active": is_active}
        )
        self._source = source
        self.customers = source.read(tables.DIM_CUSTOMER)
        self.locations = source.read(tables.DIM_LOCATION)
        self.payments = source.read(tables.DIM_PAYMENT)

    def orders(
        self, condition: Column | str = "true", *, costs: bool = False
    ) -> DataFrame:
        return self._orders.filter(condition)

    def active_lines(self, *, by_order: bool = False) -> DataFrame:
        if by_order:
            return repartition_with_salt(
                self._active_lines,
                "order_id",
                self._lines,
                estimate_num_partitions(self._lines),
            )
        return self._active_lines

    @cached_property
    def categories(self) -> DataFrame:
        """Category metrics. Orders are counted separately so only keys are shuffled per line."""
        by_category = self.active_lines(by_order=True).groupBy(
            col("category").alias("counted")
        )
        order_counts = by_category.agg(count_distinct("order_id").alias("orders"))
        metrics = self.category_margins()
        joined = metrics.join(order_counts, col("category").eqNullSafe(col("counted")))
        return joined.select("category", "orders", *metrics.columns[1:])

    def product_groups(self, *group_cols: str) -> DataFrame:
        return self._product_totals.groupBy(*group_cols).agg(
            F.sum("quantity").alias("units_sold"),
            exact_sum("line_net").alias("net_revenue"),
            exact_sum("line_margin").alias("gross_profit"),
            safe_divide(exact_sum("margin_pct"), F.sum("margins"), 1).alias(
                "avg_margin_pct"
            ),
            *margin_range_aggregates("min_margin_pct", "max_margin_pct"),
        )

    def category_margins(self) -> DataFrame:
        return self.product_groups("category")

    @cached_property
    def _lines(self) -> DataFrame:
        return self._source.read(tables.FACT_SALES).filter(
            rules.is_active("order_status")
        )

    @cached_property
    def _products(self) -> DataFrame:
        return self._source.read(tables.DIM_PRODUCT).select(
            "product_key", *_PRODUCT_ATTRIBUTES
        )

    @cached_property
    def _active_lines(self) -> DataFrame:
        return lookup_join(self._lines, self._products, "product_key", "inner")

    @cached_property
    def _product_totals(self) -> DataFrame:
        """Per-product totals, aggregated before the dimension join so only totals are shuffled."""
        totals = self._lines.groupBy("product_key").agg(
            F.sum("quantity").alias("quantity"),
            *(
                exact_sum(name).alias(name)
                for name in ("line_net", "line_margin", "margin_pct")
            ),
            count("margin_pct").alias("margins"),
            *margin_range_aggregates(),
        )
        return totals.join(self._products.hint("merge"), "product_key")

    def _share_categories(self) -> None:
        self._product_totals = materialize(self._product_totals)
        super()._share_categories()


class StagedSales(Sales):
    """`Sales` computed from staging data, using natural keys and only the joins a report needs."""

    def __init__(self, shop: star.Shop) -> None:
        self._shop = shop
        self._shared_orders: DataFrame | None = None

    def orders(
        self, condition: Column | str = "true", *, costs: bool = False
    ) -> DataFrame:
        if self._shared_orders is not None:
            return self._shared_orders.filter(condition)
        headers = self._shop.orders.select(
            "order_id",
            "order_date",
            "days_to_ship",
            "shipping_cost",
            col("customer_id").alias("customer_key"),
            col("payment_method").alias("payment_key"),
            col("status").alias("order_status"),
            rules.is_active("status").alias("is_active"),
        )
        lines = self.costed_lines if costs else rules.with_revenue(self._shop.items)
        return rules.join_order_totals(headers.filter(condition), lines)

    @cached_property
    def costed_lines(self) -> DataFrame:
        """Every order line with its revenue, cost and margin."""
        costs = self._shop.products.select("product_id", "cost_price")
        return rules.with_margin(lookup_join(self._shop.items, costs, "product_id"))

    def active_lines(self, *, by_order: bool = False) -> DataFrame:
        items = self._shop.items
        products = self._shop.products.select(*_PRODUCT_ATTRIBUTES, "cost_price")
        active_order_ids = (
            self._shop.orders.filter(rules.is_active("status"))
            .select("order_id")
            .distinct()
        )
        num_partitions = estimate_num_partitions(items) if by_order else None

        def join_active_orders(lines: DataFrame) -> DataFrame:
            return lookup_join(
                lines,
                active_order_ids,
                "order_id",
                "inner",
                sample_from=items,
                shuffle=True,
                tasks=num_partitions,
            )

        def join_products(lines: DataFrame) -> DataFrame:
            return lookup_join(
                lines, products, "product_id", "inner", sample_from=items
            )

        if by_order and not is_broadcastable(products):
            return rules.with_margin(join_active_orders(join_products(items)))
        return rules.with_margin(join_products(join_active_orders(items)))

    @cached_property
    def customers(self) -> DataFrame:
        column_mapping = {"customer_id": "customer_key", "country_code": "location_key"}
        return self._shop.customers.withColumnsRenamed(column_mapping)

    @cached_property
    def locations(self) -> DataFrame:
        return star.dim_location(self._shop, star.natural_keys)

    @cached_property
    def payments(self) -> DataFrame:
        return star.dim_payment(self._shop, star.natural_keys)

    def _share_orders(self) -> None:
        self._shared_orders = materialize(self.orders(costs=True))
        super()._share_orders()
