"""Skew-resistant many-to-one joins that salt hot keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    element_at,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

SAMPLE_FRACTION = 0.01
# Keys and tables below these thresholds are small enough for a single task.
MIN_HOT_KEY_ROWS = 10_000
MIN_SKEWED_BYTES = 2**20
# Target size of each salt bucket, as a fraction of an average shuffle partition.
HOT_KEY_SPLIT_FRACTION = 0.125
# This many rows fit in task memory even if each one takes several hash table entries.
ROWS_PER_TASK = 300_000

_SALT_COLUMN = "_salt"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to choose broadcast joins."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame is within the session's auto-broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def deterministic_salt(rows: DataFrame) -> Column:
    """Return a salt that varies across duplicate rows but is stable across task retries.

    A random value or a counter would not be stable, because row order after a shuffle is
    nondeterministic. The salt uses the partition ID and, when available, the Parquet row index.
    """
    try:
        row_index = rows.metadataColumn("_metadata")["row_index"]
        rows.select(row_index)
    except AnalysisException:
        return spark_partition_id()
    return F.hash(spark_partition_id(), row_index)


def find_hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets, most frequent key first.

    A hot key has more rows than an average shuffle partition, so there are fewer hot keys than
    partitions. Counts are estimated from a sample, which affects balance but never results.
    """
    num_partitions = rows.sparkSession._jconf.numShufflePartitions()
    sample_df = rows.sample(SAMPLE_FRACTION, seed=0).select(key_hash.alias("key"))
    # Hashes are never null, so the null key identifies the rollup's grand total.
    counts = dict(
        sample_df.rollup("key").count().orderBy(desc("count")).take(num_partitions + 1)
    )
    avg_rows = counts.pop(None, 0) / num_partitions
    threshold = max(avg_rows, MIN_HOT_KEY_ROWS * SAMPLE_FRACTION)
    return {
        key: ceil(n / (avg_rows * HOT_KEY_SPLIT_FRACTION))
        for key, n in counts.items()
        if n > threshold
    }


def _pieces(rows: DataFrame, key: Sequence[str], source_df: DataFrame) -> Column | None:
    """Return the salt bucket count for each row's key, or None if ``source_df`` has no hot keys."""
    if estimate_size_bytes(source_df) < MIN_SKEWED_BYTES:
        return None
    # Equal values of different types hash differently, so cast both sides to the same types.
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in key)
    )
    hot_keys = find_hot_keys(source_df, key_hash)
    if not hot_keys:
        return None
    num_salts_by_key = map_from_arrays(
        lit(list(hot_keys)), lit(list(hot_keys.values()))
    )
    return when(
        key_hash.isin(*hot_keys), element_at(num_salts_by_key, key_hash)
    ).otherwise(1)


def has_hot_key(rows: DataFrame, column: str) -> bool:
    """Return whether any value of ``column`` is frequent enough to skew a shuffle."""
    return _pieces(rows, [column], rows) is not None


def estimate_num_partitions(stored_df: DataFrame) -> int:
    """Return a partition count that uses all cores and averages at most `ROWS_PER_TASK` rows each.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, which can put millions of
    narrow rows in one task.
    """
    num_cores = stored_df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, ceil(stored_df.count() / ROWS_PER_TASK))


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    sample_from: DataFrame | None = None,
    shuffle: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has at most one row per join key.

    A lookup table within the broadcast threshold uses a regular join. Otherwise the join key is
    sampled eagerly, hot keys (including null) are salted, and only their matching lookup rows are
    replicated for each salt. AQE skew handling is not a substitute: it does not split a join whose
    other side was just aggregated by the same key.

    Args:
        rows: The many side of the join.
        lookup_df: The lookup table, unique on the join key.
        on: The join key columns, which must have the same names on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        sample_from: The stored table that ``rows`` derives from, if it is cheaper to sample.
        shuffle: Force a sort-merge join. Use this when the lookup table grows with ``rows``.
        tasks: With ``shuffle``, the number of join partitions, overriding Spark's choice.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    join_keys = [on] if isinstance(on, str) else list(on)
    source_df = rows if sample_from is None else sample_from

    def join(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
        if shuffle and tasks:
            left, right = (side.repartition(tasks, *columns) for side in (left, right))
        return left.join(right.hint("merge") if shuffle else right, columns, how)

    num_salts = (
        _pieces(rows, join_keys, source_df)
        if shuffle or not is_broadcastable(lookup_df)
        else None
    )
    if num_salts is None:
        return join(rows, lookup_df, join_keys)

    salted_df = rows.withColumn(_SALT_COLUMN, pmod(deterministic_salt(rows), num_salts))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return join(salted_df, replicated_df, [*join_keys, _SALT_COLUMN]).drop(_SALT_COLUMN)


def repartition_with_salt(
    rows: DataFrame, by: str, sample_from: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Repartition by a key, salting hot keys across several partitions.

    When keys do not repeat within input partitions, partial aggregation shuffles one aggregation
    buffer per row. Repartitioning first shuffles the narrower input rows instead.
    """
    num_salts = _pieces(rows, [by], sample_from)
    keys = [by] if num_salts is None else [by, _SALT_COLUMN]
    if num_salts is not None:
        rows = rows.withColumn(_SALT_COLUMN, pmod(deterministic_salt(rows), num_salts))
    return (rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)).drop(
        _SALT_COLUMN
    )


def flag_key_exists(
    rows: DataFrame,
    parent_df: DataFrame,
    on: str,
    flag: str,
    *,
    sample_from: DataFrame | None = None,
    shuffle: bool = False,
) -> DataFrame:
    """Flag the rows whose key exists in ``parent_df``, which may contain duplicate keys."""
    parent_keys_df = parent_df.select(on).distinct().withColumn(flag, lit(True))
    joined_df = lookup_join(
        rows, parent_keys_df, on, sample_from=sample_from, shuffle=shuffle
    )
    return joined_df.withColumn(flag, col(flag).isNotNull())
