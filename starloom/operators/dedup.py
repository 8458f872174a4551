"""Skew-resistant deduplication by key, safe for hot keys with millions of versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit

from starloom.functions import ColumnOrName


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key in the given order. Tied rows must be exact duplicates.

    Spark plans a filter on the row number as a window group limit on both sides of the shuffle.
    Each task therefore deduplicates locally and shuffles at most one row per key, like a partial
    aggregation but without the cost of an aggregate for each column.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(*order_by or key_cols)
    )
    deduped_df = (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )
    # Which duplicate is kept can differ between attempts. The alias hides the file position
    # metadata that distinguishes them, so downstream code cannot depend on it.
    return deduped_df.alias("firsts")


def last_per_key(df: DataFrame, key_cols: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row per key with the highest ``order_by`` values, treating null as lowest."""
    return first_per_key(df, key_cols, *map(desc_nulls_last, order_by))


def flag_first_occurrence(
    df: DataFrame, key: Column, row_id_col: str, flag_col: str
) -> DataFrame:
    """Add a flag that is false where a row with a lower ``row_id_col`` has the same non-null key.

    First occurrences are joined back on their unique id rather than the key to avoid join skew.
    """
    first_ids_df = (
        df.filter(key.isNotNull()).groupBy(key).agg(F.min(row_id_col).alias(row_id_col))
    )
    flagged_df = df.join(
        first_ids_df.select(row_id_col, lit(True).alias(flag_col)), row_id_col, "left"
    )
    return flagged_df.withColumn(flag_col, key.isNull() | col(flag_col).isNotNull())
