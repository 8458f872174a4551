"""Retail business rules shared by data cleaning, the star schema and the reports."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    lower,
    month,
    quarter,
    weekday,
    weekofyear,
    when,
    year,
)

from starloom.functions import ColumnOrName, as_column
from starloom.functions.bands import Bands
from starloom.functions.dates import completed_years, parse_iso_date
from starloom.functions.decimals import HUNDREDTH, percent, round_decimal, exact_sum
from starloom.functions.text import full_name
from starloom.operators.dedup import first_per_key, last_per_key
from starloom.operators.order_statistics import IQR_MULTIPLIER

# Orders with these statuses generate no revenue.
INACTIVE_STATUSES = ("Cancelled", "Returned")
UNSHIPPED_STATUS = "Processing"

# Bands for age in completed years and for whole days between order date and ship date.
AGE_GROUPS = Bands(
    {"<18": 17, "18-24": 24, "25-34": 34, "35-44": 44, "45-54": 54, "55-64": 64},
    top="65+",
    inclusive=True,
)
SHIPPING_BANDS = Bands(
    {"1-2 days (Express)": 2, "3-5 days (Standard)": 5, "6-10 days (Slow)": 10},
    top="11+ days (Very Slow)",
    inclusive=True,
)

# Keywords that identify each payment type, in order of precedence.
PAYMENT_TYPES = {
    "Card": ("credit", "debit"),
    "Digital Wallet": ("paypal", "wallet"),
    "Bank Transfer": ("bank", "transfer"),
    "Crypto": ("crypto",),
    "BNPL": ("later", "bnpl"),
}
OTHER_PAYMENT = "Other"
NON_DIGITAL_PAYMENTS = ("Bank Transfer", OTHER_PAYMENT)

# Maps each order total to the line-level measure it sums.
_ORDER_TOTAL_COLUMNS = {
    "gross_revenue": "line_gross",
    "total_discount": "discount_amt",
    "net_revenue": "line_net",
    "total_cost": "line_cost",
    "gross_margin": "line_margin",
}


@dataclass(frozen=True)
class Policy:
    """Configurable date bounds and thresholds for a pipeline run.

    Attributes:
        first_day: First day of the retail calendar. Earlier dates are treated as placeholders.
        last_day: Last day of the retail calendar. Later dates are treated as placeholders.
        as_of: Reference date for calculating ages.
        max_age: Maximum valid age.
        whisker: IQR multiplier for the fences at which outlier prices and rates are capped.
    """

    first_day: date = date(2021, 1, 1)
    last_day: date = date(2026, 12, 31)
    as_of: date = date(2025, 1, 1)
    max_age: int = 120
    whisker: Decimal = IQR_MULTIPLIER

    def calendar_date(self, text: ColumnOrName) -> Column:
        """Parse a ``yyyy-MM-dd`` string, returning null if it is invalid or out of range."""
        text = as_column(text)
        in_range = text.between(self.first_day.isoformat(), self.last_day.isoformat())
        return when(in_range, parse_iso_date(text))

    def age(self, birth_date: ColumnOrName) -> Column:
        """Return age in completed years, or null if the birth date is missing or implausible."""
        years = completed_years(birth_date, self.as_of)
        return when(years.between(0, self.max_age), years.cast("smallint"))


DEFAULT_POLICY = Policy()


def is_active(status: ColumnOrName) -> Column:
    """Return whether an order generates revenue. A null status yields null, which filters drop."""
    return ~as_column(status).isin(*INACTIVE_STATUSES)


def payment_type(method: ColumnOrName) -> Column:
    """Classify a free-text payment method as the first payment type with a matching keyword."""
    text = lower(method)
    matches = [
        when(text.rlike("|".join(keywords)), label)
        for label, keywords in PAYMENT_TYPES.items()
    ]
    return coalesce(*matches, lit(OTHER_PAYMENT))


def get_latest_customers(customer_exports: DataFrame) -> DataFrame:
    """Return the most recently exported record for each customer."""
    return last_per_key(customer_exports, ["customer_id"], "exported_at")


def enrich_customers(
    customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``age`` and ``age_group``, plus ``full_name`` if that column is missing."""
    if "full_name" not in customers.columns:
        customers = customers.withColumn(
            "full_name", full_name("first_name", "last_name")
        )
    customers_with_age = customers.withColumn("age", policy.age("birth_date"))
    return customers_with_age.withColumn("age_group", AGE_GROUPS.label("age"))


def with_product_margin(products: DataFrame) -> DataFrame:
    """Add the margin as a percentage of the list price."""
    margin = col("unit_price") - col("cost_price")
    return products.withColumn("gross_margin_pct", percent(margin, "unit_price", 2))


def with_order_dates(orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Parse the order and ship dates, and add the order date parts and ``days_to_ship``."""
    derived_cols = {
        "order_year": year("order_date"),
        "order_quarter": quarter("order_date"),
        "order_month": month("order_date"),
        "order_week": weekofyear("order_date"),
        "order_dow": weekday("order_date") + 1,
        "days_to_ship": datediff("ship_date", "order_date"),
    }
    parsed_orders = orders.withColumns(
        {c: policy.calendar_date(c) for c in ("order_date", "ship_date")}
    )
    return parsed_orders.withColumns(
        {name: expr.cast("smallint") for name, expr in derived_cols.items()}
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate on ``order_id``. Rows sharing an ID are identical, so any one can be kept."""
    return first_per_key(orders, ["order_id"])


def filter_dated_active_orders(
    orders: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return active order headers dated within the calendar range, without deduplicating."""
    return with_order_dates(orders.filter(is_active("status")), policy).dropna(
        subset="order_date"
    )


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add each line's gross amount, its discount rounded to cents, and its net amount."""
    discount = col("line_gross") * coalesce("discount_pct", lit(Decimal(0))) * HUNDREDTH
    return (
        lines.withColumn(
            "line_gross", round_decimal(col("quantity") * col("unit_price"))
        )
        .withColumn("discount_amt", round_decimal(discount))
        .withColumn("line_net", round_decimal(col("line_gross") - col("discount_amt")))
    )


def with_margin(lines: DataFrame) -> DataFrame:
    """Add revenue, cost and margin to order lines. Requires the product's ``cost_price`` column."""
    cost = round_decimal(col("quantity") * col("cost_price"))
    return _with_profit(with_revenue(lines).withColumn("line_cost", cost))


def recompute_measures(lines: DataFrame) -> DataFrame:
    """Recompute revenue and margin for order lines that already have ``line_cost``.

    Calling this after a shuffle avoids shuffling five derived columns per line.
    """
    return _with_profit(with_revenue(lines))


def _with_profit(lines: DataFrame) -> DataFrame:
    lines = lines.withColumn(
        "line_margin", round_decimal(col("line_net") - col("line_cost"))
    )
    return lines.withColumn("margin_pct", percent("line_margin", "line_net", 2))


def aggregate_order_totals(lines: DataFrame) -> DataFrame:
    """Return the line count and the sum of each available measure per order."""
    return lines.groupBy("order_id").agg(
        count("*").alias("num_line_items"),
        F.sum("quantity").alias("total_quantity"),
        *(
            exact_sum(measure).alias(name)
            for name, measure in _ORDER_TOTAL_COLUMNS.items()
            if measure in lines.columns
        ),
    )


def with_order_totals(lines: DataFrame) -> DataFrame:
    """Add ``line_number`` and the `aggregate_order_totals` columns to each line.

    The window sends all lines of an order to a single task.
    """
    order_window = "PARTITION BY order_id ORDER BY order_id"
    unbounded_window = (
        f"{order_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return lines.withColumns(
        {
            "line_number": F.expr(f"row_number() OVER ({order_window})"),
            "num_line_items": F.expr(f"count(*) OVER ({unbounded_window})"),
            "total_quantity": F.expr(f"sum(quantity) OVER ({unbounded_window})"),
        }
        | {
            name: exact_sum(measure, over=unbounded_window)
            for name, measure in _ORDER_TOTAL_COLUMNS.items()
        }
    )


def join_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join deduplicated orders to their line totals. Orders with no lines get null, not zero.

    Both sides are first reduced to one row per order, partitioned by the join key, so very large
    or heavily duplicated orders do not skew the join.
    """
    return deduplicate_orders(orders).join(
        aggregate_order_totals(lines).hint("merge"), "order_id", "left"
    )


def get_purchases(
    orders: DataFrame, items: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return deduplicated active orders that have a valid order date, with their revenue."""
    return join_order_totals(
        filter_dated_active_orders(orders, policy), with_revenue(items)
    )
