"""Exact decimal arithmetic for measures. Rounding is always HALF_UP (ties away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import count, expr, try_divide

from starloom.functions import ColumnOrName, as_column

HUNDREDTH = Decimal("0.01")
HALF = Decimal("0.5")


def round_decimal(value: ColumnOrName, scale: int = 2) -> Column:
    """Round ``value`` by casting it to ``decimal(18, scale)``."""
    return as_column(value).cast(f"decimal(18,{scale})")


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2
) -> Column:
    """Return the rounded quotient, or null if the denominator is zero."""
    return round_decimal(try_divide(numerator, denominator), scale)


def percent(part: ColumnOrName, total: ColumnOrName, scale: int = 1) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return safe_divide(as_column(part) * Decimal(100), total, scale)


def midpoint(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Return the unrounded midpoint of two decimals."""
    return (as_column(low) + as_column(high)) * HALF


def exact_sum(measure: str, over: str | None = None) -> Column:
    """Aggregate function: return the exact sum of a measure with at most two decimal places.

    Values are scaled by 100 and summed as 64-bit integers. This is much faster than ``sum`` on an
    18-digit decimal, whose accumulator no longer fits in a machine word. Pass a SQL window
    specification as ``over`` to sum over that window.
    """
    window = f" OVER ({over})" if over else ""
    return expr(
        f"CAST(sum(CAST(`{measure}` * 100 AS BIGINT)){window} * 0.01 AS DECIMAL(18,2))"
    )


def mean(measure: str, scale: int = 2) -> Column:
    """Aggregate function: return the mean of the non-null values, rounded once.

    Rounding Spark's ``avg`` would cause double rounding, because it keeps only four extra decimal
    places.
    """
    return safe_divide(exact_sum(measure), count(measure), scale)
