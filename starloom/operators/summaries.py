"""Report helpers for shares, growth rates and sorting of already aggregated data."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, lag

from starloom.functions.decimals import percent


def percent_of_total(measure: str) -> Column:
    """Return each row's measure as a percentage of the grand total."""
    return percent(measure, F.sum(measure).over(Window.partitionBy()))


def period_over_period_growth(measure: str, period: str) -> Column:
    """Return the percentage change from the previous period's row, or null for the first row."""
    previous = lag(measure).over(Window.orderBy(period))
    return percent(col(measure) - previous, previous)


def sort_descending(
    df: DataFrame, measure: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Sort by ``measure`` descending, then ``tiebreakers`` ascending. Nulls compare as largest."""
    return df.orderBy(desc_nulls_first(measure), *map(asc_nulls_last, tiebreakers))


def sort_ascending(
    df: DataFrame, measure: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Sort by ``measure``, then ``tiebreakers``, all ascending with nulls last."""
    return df.orderBy(*map(asc_nulls_last, [measure, *tiebreakers]))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
