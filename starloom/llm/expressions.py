"""Native Spark column expressions shared by the corpus operators."""

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    explode,
    from_json,
    lit,
    md5,
    regexp_replace,
    size,
    split,
    transform,
    unhex,
)

# Words are delimited by ASCII whitespace: space and the control characters from tab to CR.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split the text on each ASCII whitespace character, keeping empty strings."""
    # Splitting on a single literal character is several times faster than matching each word.
    return split(regexp_replace(text, r"[\x09-\x0D]", " "), " ")


def words(text: Column) -> Column:
    """Return the non-empty, whitespace-delimited words of the text."""
    return array_remove(split_on_whitespace(text), "")


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def hash128(content: Column) -> Column:
    """Return a 128-bit hash as 16 bytes."""
    return unhex(md5(content))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may inline a column referenced inside a lambda, which re-evaluates it for every
    element. Lambda variables are never inlined.
    """
    return transform(array(value), lambda x: body(x))[0]


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def _expand_struct(df: DataFrame, passthrough_cols: str, fields: Column) -> DataFrame:
    temp_col = f"fields_{uuid4().hex}"
    packed = df.select(passthrough_cols, fields.alias(temp_col))
    new_cols = {
        field: col(temp_col)[field] for field in packed.schema[temp_col].dataType.names
    }
    return packed.withColumns(new_cols).drop(temp_col)


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names.

    The struct goes through a generator so that later filters and projections cannot re-evaluate it.
    """
    return _expand_struct(df, "*", explode(array(fields)))


def unpack_row(df: DataFrame, struct_col: str, fields: Column) -> DataFrame:
    """Expand ``struct_col`` into top-level columns, then add or replace columns from ``fields``.

    Operators pack the caller's columns into a struct to avoid name collisions with their own.
    """
    return _expand_struct(df, f"{struct_col}.*", fields)


def json_literal(value: Any, data_type: str) -> Column:
    """Build a large nested literal from one JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def with_large_literal(
    df: DataFrame, name: str, constant: Column, body: Callable[[Column], Column]
) -> DataFrame:
    """Add ``body(constant)`` as column ``name``, for a `json_literal` with thousands of entries.

    An inline literal would be printed in every query plan string and serialized to each task object
    by object. As a scalar subquery, it is folded once into a single binary buffer.
    """
    subquery = df.sparkSession.sql("VALUES (0)").select(constant.alias(name)).scalar()
    # The generator acts as an optimizer barrier: above it, the subquery is inlined into its only
    # use instead of being copied into every row.
    barrier_df = df.withColumn(name, explode(array(lit(0))))
    return barrier_df.withColumn(name, subquery).withColumn(name, let(col(name), body))


def literal_map(entries: Mapping[str, Any], value_type: str) -> Column:
    """Build a constant map for use with `map_get`.

    Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps.
    """
    buckets: list[dict[str, Any]] = [{} for _ in range(len(entries) // 3 + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    return json_literal(buckets, f"array<map<string, {value_type}>>")


def map_get(buckets: Column, key: Column) -> Column:
    """Look up a key in a `literal_map` in constant time, returning null if it is missing."""
    return buckets[(crc32(key) % size(buckets)).cast("int")][key]
