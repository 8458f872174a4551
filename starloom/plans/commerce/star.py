"""Build the retail star schema: five dimensions, an order line fact and an order fact."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    dayofmonth,
    dayofyear,
    explode,
    expr,
    format_string,
    lit,
    month,
    monthname,
    quarter,
    weekday,
    weekofyear,
    when,
)

from starloom.functions import dates
from starloom.functions.decimals import round_decimal
from starloom.functions.text import fill_unknown
from starloom.operators.conform import conform_to_schema
from starloom.operators.dedup import first_per_key
from starloom.operators.joins import (
    repartition_with_salt,
    has_hot_key,
    lookup_join,
    estimate_num_partitions,
    is_broadcastable,
)
from starloom.operators.keys import add_surrogate_keys_per_table, add_surrogate_key
from starloom.plans.commerce import rules, tables
from starloom.plans.commerce.rules import DEFAULT_POLICY, Policy
from starloom.plans.publishing import Star
from starloom.session import run_concurrently
from starloom.sources.tables import Source, Table

KeyAssigner = Callable[[DataFrame, Table], DataFrame]


@dataclass(frozen=True)
class Shop:
    """Input DataFrames for the star schema.

    If ``cleaned`` is set, reads the clean tables. Otherwise reads the raw exports and adds the
    derived columns the star schema needs, without validating or correcting rows.
    """

    source: Source
    policy: Policy = DEFAULT_POLICY
    cleaned: bool = False

    def _read(
        self, export: Table, prepare: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if self.cleaned:
            return self.source.read(tables.CLEAN_TABLE_BY_EXPORT[export])
        return prepare(self.source.read(export))

    @cached_property
    def countries(self) -> DataFrame:
        """One row per country code, with a non-null name and region."""

        def deduplicate_countries(countries: DataFrame) -> DataFrame:
            with_code = countries.dropna(subset="country_code")
            labels = {
                column: fill_unknown(column) for column in ("country_name", "region")
            }
            return first_per_key(with_code, ["country_code"], "row_id").withColumns(
                labels
            )

        return self._read(tables.COUNTRIES, deduplicate_countries)

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer, with full name, age and age group."""
        return self._read(
            tables.CUSTOMERS,
            lambda df: rules.enrich_customers(
                rules.get_latest_customers(df), self.policy
            ),
        )

    @cached_property
    def products(self) -> DataFrame:
        """One row per product, with its margin."""
        return self._read(tables.PRODUCTS, rules.with_product_margin)

    @cached_property
    def orders(self) -> DataFrame:
        """Order headers with parsed dates. May contain duplicate orders."""
        return self._read(
            tables.ORDERS, partial(rules.with_order_dates, policy=self.policy)
        )

    @cached_property
    def items(self) -> DataFrame:
        """Order lines without measures, which the fact builders compute after joining."""
        lines = self._read(tables.ORDER_ITEMS, lambda items: items)
        return lines.select(tables.ORDER_ITEMS.schema.names)


def dense_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Add sequential surrogate keys from 1 for storage, in natural key order for dimensions."""
    order_by = table.unique if table in tables.DIMENSIONS else ()
    return add_surrogate_key(rows, table.key, order_by)


def natural_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Alias the natural key, if any, as the surrogate key of a query-only table, at no cost."""
    return rows.select(*(col(key).alias(table.key) for key in table.unique), "*")


def _assign_keys(rows: DataFrame, table: Table, keying: KeyAssigner) -> DataFrame:
    return keying(rows.select(table.attributes), table)


def dim_date(spark: SparkSession, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the date dimension. The fiscal year is the calendar year; no holidays are flagged."""
    num_days = (policy.last_day - policy.first_day).days + 1
    offsets = spark.range(num_days, numPartitions=1)
    day = col("full_date")
    calendar = offsets.select(
        date_add(lit(policy.first_day), col("id").cast("int")).alias("full_date")
    ).withColumns(
        {
            "date_key": dates.date_key(day),
            "day_of_week": weekday(day) + 1,
            "day_name": dates.day_name(day),
            "day_of_month": dayofmonth(day),
            "day_of_year": dayofyear(day),
            "week_of_year": weekofyear(day),
            "month_number": month(day),
            "month_name": dates.month_name(month(day)),
            "month_short": monthname(day),
            "quarter": quarter(day),
            "quarter_name": format_string("Q%d", quarter(day)),
            "year": F.year(day),
            "fiscal_year": F.year(day),
            "is_weekend": dates.is_weekend(day),
            "is_holiday": lit(False),
            "season": dates.season(day),
        }
    )
    return conform_to_schema(calendar, tables.DIM_DATE.schema)


def dim_location(shop: Shop, keying: KeyAssigner = dense_keys) -> DataFrame:
    """Build the location dimension, with one row per country code."""
    return _assign_keys(shop.countries, tables.DIM_LOCATION, keying)


def dim_customer(
    shop: Shop, locations: DataFrame, keying: KeyAssigner = dense_keys
) -> DataFrame:
    """Build one row per customer; ``location_key`` is null if the country has no match."""
    location_keys = locations.select("country_code", "location_key")
    with_location = lookup_join(shop.customers, location_keys, "country_code")
    return _assign_keys(with_location, tables.DIM_CUSTOMER, keying)


def dim_product(shop: Shop, keying: KeyAssigner = dense_keys) -> DataFrame:
    """Build the product dimension, with one row per product, including inactive ones."""
    return _assign_keys(shop.products, tables.DIM_PRODUCT, keying)


def dim_payment(shop: Shop, keying: KeyAssigner = dense_keys) -> DataFrame:
    """Build one row per distinct payment method string, with its payment type."""
    methods = (
        shop.orders.select("payment_method")
        .dropna()
        .distinct()
        .withColumn("payment_type", rules.payment_type("payment_method"))
        .withColumn(
            "is_digital", ~col("payment_type").isin(*rules.NON_DIGITAL_PAYMENTS)
        )
    )
    return _assign_keys(methods, tables.DIM_PAYMENT, keying)


def customer_dimensions(shop: Shop, keying: KeyAssigner = dense_keys) -> Star:
    """Build the customer dimension and the location dimension it references."""
    locations = dim_location(shop, keying)
    customers = dim_customer(shop, locations, keying)
    return {tables.DIM_LOCATION: locations, tables.DIM_CUSTOMER: customers}


def build_dimensions(shop: Shop, keying: KeyAssigner = dense_keys) -> Star:
    """Build all five dimensions."""
    spark = shop.source.spark
    builders = (customer_dimensions, dim_product, dim_payment)
    customer_dims, products, payments = run_concurrently(
        spark, [partial(b, shop, keying) for b in builders]
    )
    return {
        tables.DIM_DATE: dim_date(spark, shop.policy),
        **customer_dims,
        tables.DIM_PRODUCT: products,
        tables.DIM_PAYMENT: payments,
    }


def join_dimension_keys(orders: DataFrame, dims: Star) -> DataFrame:
    """Add dimension keys to order headers.

    Callers deduplicate after this step, because that leaves the rows partitioned by ``order_id``
    for the join with order lines.
    """
    customers = dims[tables.DIM_CUSTOMER].select(
        "customer_id", "customer_key", "location_key"
    )
    payments = dims[tables.DIM_PAYMENT].select("payment_method", "payment_key")
    with_keys = lookup_join(orders, customers, "customer_id")
    with_keys = lookup_join(with_keys, payments, "payment_method", sample_from=orders)
    date_keys = {
        f"{column}_key": dates.date_key(column)
        for column in ("order_date", "ship_date")
    }
    return with_keys.withColumns(date_keys).withColumnRenamed("status", "order_status")


def _with_days_to_ship(rows: DataFrame) -> DataFrame:
    ship_date, order_date = map(
        dates.date_from_key, ("ship_date_key", "order_date_key")
    )
    return rows.withColumn(
        "days_to_ship", datediff(ship_date, order_date).cast("smallint")
    )


def _with_date_derived_columns(rows: DataFrame) -> DataFrame:
    """Recompute columns derived from the date keys, so earlier shuffles can omit them."""
    year = F.year(dates.date_from_key("order_date_key")).cast("smallint")
    return _with_days_to_ship(rows).withColumn("order_year", year)


def _with_net_revenue(orders: DataFrame) -> DataFrame:
    # A line's gross, discount and net amounts are all set or all null, so their sums reconcile.
    net = col("gross_revenue") - col("total_discount")
    return orders.withColumn("net_revenue", round_decimal(net))


# Functions that recompute each fact's derived columns, so the write layout step can omit them.
DERIVATIONS = {
    tables.FACT_SALES: lambda lines: _with_days_to_ship(
        rules.recompute_measures(lines)
    ),
    tables.FACT_ORDERS: lambda orders: _with_days_to_ship(_with_net_revenue(orders)),
}


def _select_product_costs(dims: Star) -> DataFrame:
    return dims[tables.DIM_PRODUCT].select("product_id", "product_key", "cost_price")


def join_product_costs(items: DataFrame, dims: Star) -> DataFrame:
    """Add the product key and cost price to order lines."""
    return lookup_join(items, _select_product_costs(dims), "product_id")


def fact_sales(shop: Shop, dims: Star, keying: KeyAssigner = dense_keys) -> DataFrame:
    """Build one row per order line. Measures are added last, so joins and keying use narrow rows."""
    headers = rules.deduplicate_orders(join_dimension_keys(shop.orders, dims))
    items = join_product_costs(shop.items, dims)
    lines = lookup_join(
        items, headers, "order_id", sample_from=shop.items, shuffle=True
    )
    lines = _with_date_derived_columns(lines)
    available_columns = [
        column for column in tables.FACT_SALES.attributes if column in lines.columns
    ]
    with_keys = keying(
        lines.select(*available_columns, "cost_price"), tables.FACT_SALES
    )
    return rules.with_margin(with_keys).drop("cost_price")


def _prepare_lines_for_totals(shop: Shop, dims: Star) -> DataFrame:
    lines = join_product_costs(shop.items, dims)
    if not is_broadcastable(_select_product_costs(dims).drop("product_key")):
        # The shuffle join on product_id spread each order's lines across all partitions.
        lines = repartition_with_salt(lines, "order_id", shop.items)
    return rules.with_margin(lines)


def fact_orders(
    shop: Shop,
    dims: Star,
    keying: KeyAssigner = dense_keys,
    line_fact: DataFrame | None = None,
) -> DataFrame:
    """Build one row per order with its line totals, aggregated from ``line_fact`` if given."""
    lines = _prepare_lines_for_totals(shop, dims) if line_fact is None else line_fact
    with_totals = rules.join_order_totals(join_dimension_keys(shop.orders, dims), lines)
    return _assign_keys(
        _with_date_derived_columns(with_totals), tables.FACT_ORDERS, keying
    )


def _join_lines_and_headers(shop: Shop, dims: Star) -> DataFrame:
    """Add order totals to each line, then full outer join the lines to their order headers."""
    num_partitions = estimate_num_partitions(shop.items)
    items = join_product_costs(shop.items, dims).repartition(num_partitions, "order_id")
    lines = rules.with_order_totals(rules.with_margin(items))
    orders = join_dimension_keys(shop.orders, dims).repartition(
        num_partitions, "order_id"
    )
    headers = rules.deduplicate_orders(orders).withColumn("has_header", lit(True))
    return _with_date_derived_columns(
        lines.join(headers.hint("merge"), "order_id", "full")
    )


def _build_facts_single_join(shop: Shop, dims: Star) -> Star:
    """Build both facts, shuffling lines and headers by ``order_id`` once. Requires no hot keys."""
    joined = _join_lines_and_headers(shop, dims)
    line_key, order_key = (fact.key for fact in tables.FACTS)
    order_columns = tables.FACT_ORDERS.attributes
    header_columns = [
        name for name in order_columns if name in tables.FACT_SALES.attributes
    ]
    line_columns = [
        "product_key",
        "unit_price",
        "cost_price",
        "quantity",
        "discount_pct",
    ]

    def null_unless_fact(fact_key: str, names: Sequence[str]) -> list[Column]:
        return [when(col("fact") == fact_key, col(name)).alias(name) for name in names]

    line_tag = when(col("line_number").isNotNull(), line_key)
    order_tag = when(expr("has_header AND coalesce(line_number, 1) = 1"), order_key)
    rows = joined.withColumn("fact", explode(array(line_tag, order_tag))).dropna(
        subset="fact"
    )
    rows = rows.select(
        *header_columns,
        *null_unless_fact(line_key, line_columns),
        *null_unless_fact(
            order_key, [name for name in order_columns if name not in header_columns]
        ),
        "fact",
    )
    rows = rows.sortWithinPartitions("fact", "order_id")
    lines, orders = add_surrogate_keys_per_table(rows, "fact", [line_key, order_key])
    with_measures = rules.with_margin(
        lines.select(line_key, *header_columns, *line_columns)
    )
    return {
        tables.FACT_SALES: with_measures.select(tables.FACT_SALES.schema.names),
        tables.FACT_ORDERS: orders.select(tables.FACT_ORDERS.schema.names),
    }


def build_facts(shop: Shop, dims: Star, wanted: Sequence[Table] = tables.FACTS) -> Star:
    """Build the requested facts from the given dimensions, with surrogate keys for storage.

    Both facts share one join of lines and headers, unless an order is too large for one task. In
    that case they are built concurrently, provided the products can be broadcast. If not, each
    fact would shuffle all lines by product, so the order fact is aggregated from the line fact.
    """
    build_both = set(wanted) == set(tables.FACTS)
    if build_both and not any(
        has_hot_key(df, "order_id") for df in (shop.items, shop.orders)
    ):
        return _build_facts_single_join(shop, dims)
    if build_both and not is_broadcastable(_select_product_costs(dims)):
        lines = fact_sales(shop, dims)
        orders = fact_orders(shop, dims, line_fact=lines)
        return {tables.FACT_SALES: lines, tables.FACT_ORDERS: orders}
    builders = {tables.FACT_SALES: fact_sales, tables.FACT_ORDERS: fact_orders}
    tasks = [partial(builders[table], shop, dims) for table in wanted]
    return dict(zip(wanted, run_concurrently(shop.source.spark, tasks)))


def build_virtual_star(shop: Shop) -> Star:
    """Define all seven tables as lazy queries, so SQL can run without materialising the star."""
    dims = dict(build_dimensions(shop, natural_keys))
    # Knowing customer_id is unique lets Spark eliminate the join when a query reads none of its keys.
    dims[tables.DIM_CUSTOMER] = dims[tables.DIM_CUSTOMER].dropDuplicates(
        ["customer_id"]
    )
    return dims | {
        tables.FACT_SALES: fact_sales(shop, dims, natural_keys),
        tables.FACT_ORDERS: fact_orders(shop, dims, natural_keys),
    }


def read_with_natural_keys(source: Source, table: Table) -> DataFrame:
    """Read a stored table and add the natural key of each non-date dimension it references."""
    rows = stored = source.read(table)
    for key, dimension in table.references.items():
        if dimension is not tables.DIM_DATE:
            key_lookup = source.read(dimension).select(key, *dimension.unique)
            rows = lookup_join(rows, key_lookup, key, sample_from=stored)
    return rows


def sales_lines(shop: Shop) -> DataFrame:
    """Return every order line with its revenue, order date and customer."""
    headers = shop.orders.select("order_id", "customer_id", "order_date", "order_year")
    lines = lookup_join(
        shop.items, rules.deduplicate_orders(headers), "order_id", shuffle=True
    )
    return rules.with_revenue(lines)


def _join_dim_date(fact: DataFrame, star: Star) -> DataFrame:
    # Joining on the fact's partition column lets filters on dim_date prune fact partitions.
    join_condition = (col("order_date_key") == col("date_key")) & (
        col("order_year") == col("year")
    )
    return fact.join(star[tables.DIM_DATE], join_condition)


def dated_orders(star: Star) -> DataFrame:
    """Inner join orders to the date dimension. Filters on its columns prune year partitions."""
    return _join_dim_date(star[tables.FACT_ORDERS], star)


def dated_sales(star: Star) -> DataFrame:
    """Inner join order lines to the date dimension. Filters on its columns prune year partitions."""
    return _join_dim_date(star[tables.FACT_SALES], star)


def product_sales(star: Star) -> DataFrame:
    """Inner join order lines to the product dimension, handling skewed product keys."""
    return lookup_join(
        star[tables.FACT_SALES], star[tables.DIM_PRODUCT], "product_key", "inner"
    )


VIEWS = (dated_orders, dated_sales, product_sales)


def build_virtual_views(shop: Shop) -> tuple[Callable[[Star], DataFrame], ...]:
    """Return the equivalents of `VIEWS` for a star from `build_virtual_star`.

    In ``product_sales``, one join adds the cost and all other product columns, and headers are
    joined last. Lines stay in bounded-size ``order_id`` partitions for distinct order counts.
    """

    def product_sales(star: Star) -> DataFrame:
        fact = star[tables.FACT_SALES]
        products = star[tables.DIM_PRODUCT]
        product_lookup = products.withColumnRenamed("unit_price", "list_price")
        items = lookup_join(shop.items, product_lookup, "product_id", "inner")
        headers = rules.deduplicate_orders(join_dimension_keys(shop.orders, star))
        num_partitions = estimate_num_partitions(shop.items)
        lines = lookup_join(
            items,
            headers,
            "order_id",
            sample_from=shop.items,
            shuffle=True,
            tasks=num_partitions,
        )
        fact_columns = ["product_key", *fact.drop("product_key").columns]
        lines = rules.with_margin(lines).select(
            *fact_columns, *product_lookup.drop("product_key").columns
        )
        return lines.toDF(*fact_columns, *tables.DIM_PRODUCT.attributes)

    return dated_orders, dated_sales, product_sales
