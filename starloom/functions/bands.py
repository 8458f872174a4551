"""Bucketing of numeric values into labeled ranges."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from starloom.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class Bands:
    """Labeled ranges for bucketing a numeric column.

    Attributes:
        limits: Mapping of label to upper bound, in ascending order.
        top: Label for values beyond the last range.
        missing: Label for null values.
        inclusive: Whether upper bounds are inclusive.
    """

    limits: Mapping[str, int]
    top: str
    missing: str | None = None
    inclusive: bool = False

    def label(self, value: ColumnOrName) -> Column:
        """Return the label of the range that contains ``value``."""
        value = as_column(value)
        case_expr = when(value.isNull(), self.missing)
        for name, limit in self.limits.items():
            case_expr = case_expr.when(
                value <= limit if self.inclusive else value < limit, name
            )
        return case_expr.otherwise(self.top)
