"""Normalization of codes, names and email addresses, and number formatting for display."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    format_number,
    lit,
    lower,
    nullif,
    trim,
    upper,
)

from starloom.functions import ColumnOrName, as_column
from starloom.functions.decimals import round_decimal

UNKNOWN = "Unknown"
NOT_AVAILABLE = "N/A"

_EMAIL_PATTERN = r"\A[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"
_MAX_WHITESPACE_CODE_POINT = ord("\N{IDEOGRAPHIC SPACE}")
_WHITESPACE_CHARS = "".join(
    filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
)


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces; return null if the result is empty."""
    return nullif(trim(text), lit(""))


def fill_unknown(text: ColumnOrName) -> Column:
    """Replace null with ``Unknown``."""
    return coalesce(text, lit(UNKNOWN))


def normalize_code(code: ColumnOrName) -> Column:
    """Trim and uppercase a country or currency code."""
    return upper(trim(code))


def normalize_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address."""
    return lower(trim(email))


def is_valid_email(email: ColumnOrName) -> Column:
    """Return whether a normalized email address is well formed."""
    return as_column(email).rlike(_EMAIL_PATTERN)


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join first and last name with a space, skipping nulls and trimming outer whitespace."""
    return btrim(concat_ws(" ", first_name, last_name), lit(_WHITESPACE_CHARS))


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount as ``$1,234.50`` or ``$-1,234.50``; null becomes ``N/A``."""
    formatted = format_number(round_decimal(amount), 2)
    return coalesce(concat(lit("$"), formatted), lit(NOT_AVAILABLE))


def format_count(count: ColumnOrName) -> Column:
    """Format a count as ``1,234``, truncating any fraction; null becomes ``N/A``."""
    return coalesce(
        format_number(as_column(count).cast("bigint"), 0), lit(NOT_AVAILABLE)
    )


def format_percent(percentage: ColumnOrName) -> Column:
    """Format a percentage as ``12.5%``; null becomes ``N/A``."""
    formatted = format_number(round_decimal(percentage, 1), 1)
    return coalesce(concat(formatted, lit("%")), lit(NOT_AVAILABLE))
