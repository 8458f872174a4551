"""Helpers for conforming DataFrames to a target table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

_FLOATING_TYPES = ("float", "double")


def conform_to_schema(
    df: DataFrame, schema: StructType, lenient: bool = False
) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types.

    With ``lenient``, a value that cannot be cast becomes null instead of failing the job.
    """
    cast_fn = "TRY_CAST" if lenient else "CAST"
    return df.selectExpr(
        *(
            f"{cast_fn}(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, data_type in df.dtypes if data_type in _FLOATING_TYPES]
    return df.withColumns({name: when(~isnan(name), col(name)) for name in float_cols})


def add_audit_timestamp(
    df: DataFrame, column: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add an audit column set to ``timestamp``, which defaults to the current load time."""
    return df.withColumn(
        column, current_timestamp() if timestamp is None else lit(timestamp)
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows behind a barrier that blocks predicate pushdown.

    Pushing a filter below a projection inlines the filtered column's full expression. For a column
    derived from parsing a document, that would re-parse the document for every reference.
    """
    return df.select(inline(array(struct("*"))))
