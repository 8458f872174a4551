"""Partition and cluster Parquet files for data skipping, in place of database indexes."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starloom.operators.joins import deterministic_salt
from starloom.sources.scratch import (
    COMPACT_PARQUET_OPTIONS,
    ScratchScope,
    materialize,
    create_scratch_dir,
)
from starloom.sources.tables import Table

DeriveFn = Callable[[DataFrame], DataFrame]

ROWS_PER_RANGE = 250_000

_TIE_BREAK_COLUMN = "_tie_break"
_KEY_RANGE_COLUMN = "key_range"


def build_parquet_writer(
    rows: DataFrame, table: Table, derive_fn: DeriveFn | None = None
) -> DataFrameWriter:
    """Return a writer that applies the table's partitioning and clustering to ``rows``.

    Each value of the partition column gets a directory. Within it, files cover consecutive ranges
    of the lookup keys, so min/max statistics prune most files for filters on the first key. The
    other keys get Bloom filters, which skip most row groups for point lookups.

    ``derive_fn`` recomputes some columns row by row after repartitioning, which keeps those columns
    out of the shuffle.
    """
    partition_columns = [table.partition_by] if table.partition_by else []
    if table.lookup_keys:
        sort_columns = [*partition_columns, *table.lookup_keys]
        # A tie-breaker lets the rows of a hot key spread across multiple files.
        if not table.key:
            rows = rows.withColumn(_TIE_BREAK_COLUMN, deterministic_salt(rows))
        rows = rows.repartitionByRange(*sort_columns, table.key or _TIE_BREAK_COLUMN)
        rows = rows.drop(_TIE_BREAK_COLUMN).sortWithinPartitions(*sort_columns)
    elif partition_columns:
        # Rebalance to avoid small files, while AQE still splits large partitions across tasks.
        rows = rows.hint("rebalance", *partition_columns)
    if derive_fn:
        rows = derive_fn(rows)
    bloom_filter_options = {
        f"parquet.bloom.filter.enabled#{key}": True for key in table.lookup_keys[1:]
    }
    return (
        rows.write.format("parquet")
        .partitionBy(*partition_columns)
        .options(**COMPACT_PARQUET_OPTIONS, **bloom_filter_options)
        .option("parquet.bloom.filter.adaptive.enabled", True)
    )


def _range_bucket(key: str, width: int) -> Column:
    return expr(f"{key} DIV {width}")


@dataclass(frozen=True)
class KeyRanges:
    """Scratch data range-partitioned on an integer key, so selective joins can prune partitions."""

    stored: DataFrame
    key: str
    width: int

    @classmethod
    def store(cls, rows: DataFrame, key: str) -> "KeyRanges":
        """Materialize ``rows`` into key range partitions that average `ROWS_PER_RANGE` rows."""
        spark = rows.sparkSession
        location = f"{create_scratch_dir(spark)}/rows"
        with ScratchScope(spark):
            rows = materialize(rows)
            min_key, max_key, row_count = rows.agg(
                F.min(key), F.max(key), count(key)
            ).first()
            width = (
                (max_key - min_key) // ceil(row_count / ROWS_PER_RANGE) + 1
                if row_count
                else 1
            )
            bucketed = rows.withColumn(_KEY_RANGE_COLUMN, _range_bucket(key, width))
            bucketed.hint("rebalance", _KEY_RANGE_COLUMN).write.partitionBy(
                _KEY_RANGE_COLUMN
            ).parquet(location)
        return cls(spark.read.schema(bucketed.schema).parquet(location), key, width)

    def near(self, wanted: DataFrame) -> DataFrame:
        """Return all rows in the key ranges that ``wanted`` has keys in, pruning the other ranges."""
        buckets = (
            wanted.select(_range_bucket(self.key, self.width)).distinct().collect()
        )
        return self.stored.filter(
            col(_KEY_RANGE_COLUMN).isin([bucket for (bucket,) in buckets])
        ).drop(_KEY_RANGE_COLUMN)
