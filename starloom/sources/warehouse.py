"""A warehouse of Parquet tables, organized by layer and registered in the Spark catalog."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starloom.operators.conform import conform_to_schema
from starloom.session import run_concurrently
from starloom.sources import filesystem
from starloom.sources.layout import DeriveFn, build_parquet_writer
from starloom.sources.scratch import create_scratch_dir
from starloom.sources.tables import InputFolder, Table
from starloom.sources.text_files import CsvFolder


@dataclass(frozen=True)
class Derivable:
    """Rows to write, with columns that are cheaper to recompute via ``derive`` than to shuffle."""

    rows: DataFrame
    derive: DeriveFn | None


Rows = DataFrame | Derivable | Callable[[], DataFrame]

_INCOMPLETE = "incomplete"
_COMPLETE = "complete"

# Metastores can fail when two threads create the same namespace concurrently.
_CATALOG_LOCK = Lock()


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing, partially written or invalidated."""


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``<root>/<layer>/<name>`` and registered as ``<prefix><layer>.<name>``.

    Overwriting Parquet is not atomic, so each table has a status file that is marked incomplete
    before a write and complete afterwards. The table is dropped from the catalog in between.
    Concurrent writers to the same table are not supported.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a scratch directory, with a unique namespace prefix."""
        return cls(
            spark, create_scratch_dir(spark), prefix=f"scratch_{uuid4().hex[:12]}_"
        )

    def location(self, table: Table) -> str:
        """Return the path of the table's data directory."""
        return f"{self.root}/{table.layer}/{table.name}"

    def catalog_name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.prefix}{table.layer}.{table.name}"

    def is_complete(self, table: Table) -> bool:
        """Return whether the table's status file marks it as complete."""
        return filesystem.read_text(self.spark, self._status_file(table)) == _COMPLETE

    def require_complete(self, tables: Sequence[Table]) -> None:
        """Raise `IncompleteTableError` if any of the tables is not marked complete."""
        for table in tables:
            if not self.is_complete(table):
                raise IncompleteTableError(
                    f"{self.location(table)} is missing, half written or stale; rebuild it."
                )

    def read(self, table: Table) -> DataFrame:
        """Read a table, raising `IncompleteTableError` if it is not marked complete."""
        self.require_complete([table])
        return table.reader(self.spark).parquet(self.location(table))

    def read_in_order(self, table: Table) -> DataFrame:
        """Read a stored query result, preserving the query's row order."""
        return self.read(table).orderBy("_metadata.file_name", "_metadata.row_index")

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back."""
        self.replace_all({table: rows})
        return self.read(table)

    def replace_all(self, *groups: Mapping[Table, Rows]) -> None:
        """Overwrite a set of related tables. None is readable until all have been written.

        Groups are written sequentially and the tables within a group concurrently. DataFrames
        passed as callables are also planned concurrently.
        """
        tables = [table for group in groups for table in group]
        self.invalidate(tables)
        schemas: list[StructType] = []
        for group in groups:
            write_tasks = [partial(self._overwrite, *entry) for entry in group.items()]
            schemas += run_concurrently(self.spark, write_tasks)
        run_concurrently(
            self.spark,
            [partial(self.register, *entry) for entry in zip(tables, schemas)],
        )
        self._set_status(tables, _COMPLETE)

    def invalidate(self, tables: Sequence[Table]) -> None:
        """Unregister tables and mark them incomplete until rewritten. Data files are not deleted."""
        for table in tables:
            self._unregister(table)
        self._set_status(
            [table for table in tables if self.is_complete(table)], _INCOMPLETE
        )

    def replace_partition(
        self, table: Table, partition_value: int, rows: DataFrame
    ) -> None:
        """Overwrite one partition with ``rows``, creating the table if it does not exist."""
        rows = conform_to_schema(
            rows.withColumn(table.partition_by, lit(partition_value)), table.schema
        )
        partition_path = (
            f"{self.location(table)}/{table.partition_by}={partition_value}"
        )
        rows.drop(table.partition_by).write.mode("overwrite").parquet(partition_path)
        self._define(table, table.columns)
        partition_spec = f"PARTITION ({table.partition_by} = {partition_value})"
        self.spark.sql(
            f"ALTER TABLE {self.catalog_name(table)} ADD IF NOT EXISTS {partition_spec}"
        )
        if not self.is_complete(table):
            self._set_status([table], _COMPLETE)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to an existing table as new files, matching columns by name."""
        writer = build_parquet_writer(
            conform_to_schema(rows, self.read(table).schema), table
        )
        writer.mode("append").save(self.location(table))
        self.register(table)

    def register(self, table: Table, schema: StructType | None = None) -> None:
        """Create or recreate a table's catalog entry without modifying its data files."""
        self._unregister(table)
        self._define(
            table, table.columns or (schema or self.read(table).schema).toDDL()
        )
        if table.partition_by:
            self.spark.catalog.recoverPartitions(self.catalog_name(table))

    def register_view(self, table: Table, query: str) -> None:
        """Create or replace a view of ``query`` under the table's catalog name."""
        self._define_namespace(table)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(table)} AS {query}")

    def _unregister(self, table: Table) -> None:
        name = self.catalog_name(table)
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            # Dropping a managed table would delete its files; warehouse tables are always external.
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is another owner's table; choose another prefix."
                )
            self.spark.sql(f"DROP TABLE {name}")

    def _define_namespace(self, table: Table) -> str:
        # Qualify the path, as the catalog would resolve a relative one against its own directory.
        layer_path = filesystem.qualify_path(self.spark, f"{self.root}/{table.layer}")
        with _CATALOG_LOCK:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}{table.layer} LOCATION :location",
                args={"location": layer_path},
            )
        return layer_path

    def _define(self, table: Table, schema_ddl: str) -> None:
        layer_path = self._define_namespace(table)
        partition_clause = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name(table)} ({schema_ddl}) USING parquet "
            f"{partition_clause} COMMENT :comment LOCATION :location",
            args={"comment": table.comment, "location": f"{layer_path}/{table.name}"},
        )

    def _overwrite(self, table: Table, data: Rows) -> StructType:
        derive_fn = None
        if isinstance(data, Derivable):
            data, derive_fn = data.rows, data.derive
        rows = data if isinstance(data, DataFrame) else data()
        if table.columns:
            rows = conform_to_schema(rows, table.schema)
        writer = build_parquet_writer(rows, table, derive_fn).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").save(self.location(table))
        if table.csv_copy:
            written_df = table.reader(self.spark).parquet(self.location(table))
            CsvFolder(self.spark, f"{self.root}/{table.layer}", "gzip").write(
                table, written_df
            )
        return rows.schema

    def _status_file(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/_{table.name}.status"

    def _set_status(self, tables: list[Table], status: str) -> None:
        write_status = partial(filesystem.write_text, self.spark, text=status)
        run_concurrently(
            self.spark,
            [partial(write_status, self._status_file(table)) for table in tables],
        )


def open_inputs_and_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> tuple[InputFolder, Warehouse]:
    """Return the input source and the warehouse, creating a temporary warehouse if none is given."""
    return InputFolder(spark, data_dir), warehouse or Warehouse.temporary(spark)
