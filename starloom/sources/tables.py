"""Table definitions and a source that reads them from an input directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DataType, StructType


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and storage layout.

    Attributes:
        layer: The namespace and warehouse directory that the table belongs to.
        name: The table name within the layer.
        comment: The description shown in the catalog.
        columns: The schema as a DDL string. None for result tables, which use their query's schema.
        key: The primary key column, referenced by other tables' foreign keys.
        unique: An additional set of columns that uniquely identifies a row.
        references: Mapping of foreign key column to referenced table.
        checks: Check constraints, as a mapping of name to SQL condition.
        partition_by: An integer column to partition the table by.
        lookup_keys: Columns that readers filter on, most important first.
        merge_key: For merge tables, the columns that identify the group of rows a change replaces.
            Must include the first lookup key.
        csv_copy: Whether to also write a gzipped CSV copy, for tools that cannot read Parquet.
    """

    layer: str
    name: str
    comment: str
    columns: str | None = None
    key: str | None = None
    unique: tuple[str, ...] = ()
    references: Mapping[str, "Table"] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    lookup_keys: tuple[str, ...] = ()
    merge_key: tuple[str, ...] = ()
    csv_copy: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The declared schema. Parsing the DDL requires an active SparkSession."""
        return StructType.fromDDL(self.columns)

    @property
    def attributes(self) -> list[str]:
        """The declared column names, excluding the primary key."""
        return [name for name in self.schema.names if name != self.key]

    def type_of(self, column: str) -> DataType:
        """Return the declared data type of a column."""
        return self.schema[column].dataType

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader that applies the declared schema, if any, instead of inferring one."""
        return spark.read.schema(self.columns) if self.columns else spark.read


class Source(Protocol):
    """Interface for reading tables, implemented by input directories and warehouses."""

    spark: SparkSession
    root: str

    def read(self, table: Table) -> DataFrame:
        """Read the table as a DataFrame."""


@dataclass(frozen=True)
class InputFolder:
    """A directory that stores each table as a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    root: str

    def location(self, table: Table) -> str:
        """Return the path of the table's file or directory."""
        return f"{self.root}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the table. Declared columns that are missing from the files are read as null."""
        return table.reader(self.spark).parquet(self.location(table))
