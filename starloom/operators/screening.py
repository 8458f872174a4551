"""Rule-based validation that splits a DataFrame into valid and rejected rows."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from starloom.sources.scratch import materialize

REASON_COLUMN = "reason"


class ValidationResult(NamedTuple):
    """Valid rows, and rejected rows with their rejection ``reason``."""

    kept: DataFrame
    rejects: DataFrame


def first_failure_reason(rules: Mapping[str, Column]) -> Column:
    """Return the reason for the first rule that evaluates to false or null, or null if all pass."""
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in rules.items()
        )
    )


def split_by_reason(checked_df: DataFrame) -> ValidationResult:
    """Split rows into valid (null ``reason``) and rejected (non-null ``reason``)."""
    is_valid = col(REASON_COLUMN).isNull()
    return ValidationResult(
        checked_df.filter(is_valid).drop(REASON_COLUMN), checked_df.filter(~is_valid)
    )


def validate_rows(df: DataFrame, rules: Mapping[str, Column]) -> ValidationResult:
    """Validate rows against ``rules``, which map rejection reasons to required conditions.

    The result is materialized eagerly, so upstream joins run only once no matter how often the
    valid and rejected rows are read.
    """
    checked_df = df.withColumn(REASON_COLUMN, first_failure_reason(rules))
    return split_by_reason(materialize(checked_df, compact=True))
