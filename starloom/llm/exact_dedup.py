"""Exact deduplication: group by a 128-bit hash, then compare the bytes within each group.

Only hashes are shuffled for the full corpus. Content is shuffled only for rows that share a hash,
and each task deduplicates locally first, so even a billion duplicates of a text cause no skew.

Both public functions take the same options:

- ``content`` is the expression to compare. It defaults to the text, with null treated as empty.
- ``prefer`` is a numeric priority; the row with the highest value is kept. On ties, or if it is
  omitted, the smallest ``doc_id`` is kept. Nulls sort last in both, and only one of any fully
  identical rows is kept.
- ``hash_fn`` is the hash function. Results do not depend on it, regardless of collisions.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from starloom.llm.expressions import hash128, text_or_empty
from starloom.llm.sieve import split_by_bloom_filter
from starloom.operators.dedup import first_per_key
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize

Digest = Callable[[Column], Column]


def _as_bytes(content: Column | None) -> Column:
    content_col = text_or_empty() if content is None else content
    return coalesce(content_col.cast("binary"), lit(b""))


def _dedup_priority(prefer: Column | None) -> Column:
    """Return a sort key struct that is smallest for the row to keep."""
    preference = lit(0) if prefer is None else prefer
    return struct(
        preference.isNull().alias("unrated"),
        (-preference).alias("rank"),
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
    )


def _find_duplicate_keys(fingerprints: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``group_size``."""
    groups = fingerprints.groupBy("key").agg(
        count("*").alias("group_size"), *extra_aggs
    )
    return materialize(groups.filter("group_size > 1"))


def _split_duplicate_candidates(
    docs: DataFrame, fingerprints: DataFrame, duplicate_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the documents into possible duplicates and those guaranteed to be unique."""
    candidate_fingerprints, _ = split_by_bloom_filter(
        fingerprints, duplicate_keys, "key"
    )
    return split_by_bloom_filter(docs, candidate_fingerprints, "doc_id")


def _find_hash_collisions(
    candidates: DataFrame, content: Column, hash_fn: Digest
) -> DataFrame:
    """Return the hashes shared by more than one distinct content value."""
    hashed = candidates.select(content.alias("bytes")).select(
        hash_fn(col("bytes")), "bytes"
    )
    return (
        hashed.toDF("key", "bytes")
        .distinct()
        .groupBy("key")
        .count()
        .filter("count > 1")
    )


def find_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    prefer: Column | None = None,
    hash_fn: Digest = hash128,
    describe: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each input row.

    ``describe`` maps extra output column names to functions of the compared bytes. Other input
    columns are ignored, and empty input produces no rows.
    """
    content, describe = _as_bytes(content), describe or {}
    projected = docs.select(
        "doc_id", _dedup_priority(prefer).alias("rank"), content.alias("bytes")
    )
    hashed = projected.withColumn("key", hash_fn(col("bytes")))

    def materialize_fingerprints(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        extra_cols = [fn(col("bytes")).alias(name) for name, fn in describe.items()]
        # Once materialized, the row ID is stable and distinguishes identical rows in later reads.
        sort_key = struct("rank.*", monotonically_increasing_id().alias("row")).alias(
            "place"
        )
        materialized = materialize(df.select("doc_id", "key", sort_key, *extra_cols))
        return materialized, _find_duplicate_keys(
            materialized, F.min("place").alias("first")
        )

    fingerprints, duplicate_keys = materialize_fingerprints(hashed)
    candidates, _ = _split_duplicate_candidates(docs, fingerprints, duplicate_keys)
    collisions = materialize(_find_hash_collisions(candidates, content, hash_fn))
    if not collisions.isEmpty():
        exact_key = coalesce(when(col("count") > 1, concat("key", "bytes")), "key")
        fingerprints, duplicate_keys = materialize_fingerprints(
            lookup_join(hashed, collisions, "key").withColumn("key", exact_key)
        )

    canonical = coalesce("first", "place")
    return lookup_join(fingerprints, duplicate_keys, "key").select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical["row"] == col("place.row")).alias("kept"),
        *describe,
    )


def drop_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    prefer: Column | None = None,
    hash_fn: Digest = hash128,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    content = _as_bytes(content)
    fingerprints = materialize(docs.select("doc_id", hash_fn(content).alias("key")))
    candidates, unique_docs = _split_duplicate_candidates(
        docs, fingerprints, _find_duplicate_keys(fingerprints)
    )
    keyed = candidates.select(
        struct("*").alias("row"),
        _dedup_priority(prefer).alias("rank"),
        content.alias("bytes"),
    ).withColumn("key", hash_fn(col("bytes")))
    return unique_docs.union(
        first_per_key(keyed, ["key", "bytes"], "rank").select("row.*")
    )
