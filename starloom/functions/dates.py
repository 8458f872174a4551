"""Date parsing, integer date keys, and English calendar labels."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    dayofyear,
    floor,
    get,
    lit,
    make_date,
    monthname,
    quarter,
    split,
    unix_seconds,
    weekday,
    when,
    year,
)

from starloom.functions import ColumnOrName, as_column

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
# Northern hemisphere meteorological seasons: three months each, starting in December.
SEASONS = ["Winter", "Spring", "Summer", "Autumn"]

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_SECONDS_PER_DAY = 86_400


def _label_at(labels: list[str], index: Column) -> Column:
    return get(split(lit(",".join(labels)), ","), index)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date; return null for anything else."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer YYYYMM key."""
    return year(date_col) * 100 + F.month(date_col)


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer YYYYMMDD key."""
    return month_key(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert an integer YYYYMMDD key to a date."""
    key = as_column(key)
    return make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def completed_years(start_date: ColumnOrName, as_of: date) -> Column:
    """Return the whole years from ``start_date`` to ``as_of``; negative if the start is later."""
    return floor((date_key(lit(as_of)) - date_key(start_date)) / 10_000)


def month_name(month: ColumnOrName) -> Column:
    """Return the full name for a month number (1-12)."""
    return _label_at(MONTH_NAMES, as_column(month) - 1)


def day_name(date_col: ColumnOrName) -> Column:
    """Return the full weekday name of a date."""
    return _label_at(DAY_NAMES, weekday(date_col))


def is_weekend(date_col: ColumnOrName) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return weekday(date_col) >= 5


def is_leap_year(date_col: ColumnOrName) -> Column:
    """Return whether a date falls in a leap year."""
    return dayofyear(make_date(year(date_col), lit(12), lit(31))) == 366


def season(date_col: ColumnOrName, is_southern: Column | None = None) -> Column:
    """Return the season of a date, shifted by six months where ``is_southern`` is true."""
    month_offset = 0 if is_southern is None else when(is_southern, 6).otherwise(0)
    return _label_at(SEASONS, ((F.month(date_col) + month_offset) % 12 / 3).cast("int"))


def quarter_label(date_col: ColumnOrName, separator: str = "") -> Column:
    """Format a date as a quarter label such as ``2023Q1``, with ``separator`` after the year."""
    return concat(
        year(date_col).cast("string"),
        lit(f"{separator}Q"),
        quarter(date_col).cast("string"),
    )


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date as a month label such as ``Jan 2023``."""
    return concat(monthname(date_col), lit(" "), year(date_col).cast("string"))
