"""Distributed surrogate key generation."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    shiftright,
    spark_partition_id,
    split,
)

from starloom.sources.scratch import materialize

_FILE_COLUMN = "_file"


def _file_offset(stored_df: DataFrame, size_agg: Column, first: int) -> Column:
    """Return each row's file offset: ``first`` plus ``size_agg`` summed over all preceding files."""
    file_sizes = dict(stored_df.groupBy(_FILE_COLUMN).agg(size_agg).collect())
    preceding_sizes = (
        file_sizes.get(file_id, 0) for file_id in range(max(file_sizes, default=0))
    )
    offsets = ",".join(map(str, accumulate(preceding_sizes, initial=first)))
    return get(split(lit(offsets), ",").cast("array<bigint>"), col(_FILE_COLUMN))


def _row_number(stored_df: DataFrame, first: int) -> Column:
    return _file_offset(stored_df, count("*"), first) + col("_metadata.row_index")


def add_surrogate_key(
    df: DataFrame, key: str, order_by: Sequence[str] = (), first: int = 1
) -> DataFrame:
    """Prepend a surrogate key column ``key`` of consecutive integers starting at ``first``.

    Each partition is written to a scratch file. A row's key is its row index in that file plus the
    file's offset, so each task reads only its own rows and task retries produce the same keys.

    With a unique ``order_by``, keys follow that order and are deterministic across runs.
    Without ``order_by``, the rows are not shuffled.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    stored_df = materialize(
        ordered_df.withColumn(_FILE_COLUMN, spark_partition_id()), compact=True
    )
    return stored_df.select(_row_number(stored_df, first).alias(key), *df.columns)


def add_surrogate_keys_per_table(
    df: DataFrame, split_column: str, keys: Sequence[str]
) -> list[DataFrame]:
    """Materialize several tables in one pass and assign keys to each as in `add_surrogate_key`.

    ``split_column`` holds one of ``keys`` for each row, identifying the table it belongs to.
    """
    tagged_df = df.withColumn(_FILE_COLUMN, spark_partition_id())
    stored_df = materialize(tagged_df, compact=True, split_by=split_column)
    dfs_by_key = {key: stored_df.filter(col(split_column) == key) for key in keys}
    columns = df.drop(split_column).columns
    return [
        table_df.select(_row_number(table_df, 1).alias(key), *columns)
        for key, table_df in dfs_by_key.items()
    ]


def allocate_key_ranges(
    df: DataFrame, key: str, size_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Reserve ``size_column`` consecutive keys per row and add the start of each range as ``key``.

    Ranges begin at 1 and follow ``order_by``, which must be unique. This allows child rows to be
    numbered in parent order without sorting them.
    """
    stored_df = materialize(
        df.orderBy(*order_by).withColumn(_FILE_COLUMN, spark_partition_id())
    )
    row_offset = F.sum(size_column).over(
        Window.partitionBy(_FILE_COLUMN).orderBy(*order_by)
    ) - col(size_column)
    return stored_df.select(
        (_file_offset(stored_df, F.sum(size_column), 1) + row_offset).alias(key),
        *df.columns,
    )


def get_next_key(df: DataFrame, key: str) -> int:
    """Return the smallest positive integer greater than every value of ``key``."""
    max_key = df.agg(F.max(key)).first()[0]
    return max(max_key or 0, 0) + 1


def compute_key_statistics(df: DataFrame, key: str, *flags: str) -> DataFrame:
    """Return one row of ``row_count``, ``distinct_keys``, ``min_key`` and ``max_key``.

    ``key`` must be an integer column. The result also counts the true values of each column in
    ``flags``. Keys are shuffled as 64-bit bitmaps, which for consecutive keys is much cheaper than
    a regular distinct count.
    """
    bitmaps_df = df.groupBy(shiftright(key, 6)).agg(
        expr("count(*) AS row_count"),
        expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS taken"),
        expr(f"min({key}) AS min_key"),
        expr(f"max({key}) AS max_key"),
        *(count_if(flag).alias(flag) for flag in flags),
    )
    return bitmaps_df.selectExpr(
        "zeroifnull(sum(row_count)) AS row_count",
        "zeroifnull(sum(bit_count(taken))) AS distinct_keys",
        "bigint(zeroifnull(min(min_key))) AS min_key",
        "bigint(zeroifnull(max(max_key))) AS max_key",
        *(f"zeroifnull(sum({flag})) AS {flag}" for flag in flags),
    )
