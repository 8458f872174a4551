"""Helpers for building test DataFrames and comparing results. All test data is synthetic."""

import json
from collections import Counter
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.operators.conform import conform_to_schema
from starloom.sources.tables import Table


def make_df(ddl_or_table: str | Table, rows) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Values are cast from strings, or null if omitted."""
    schema = (
        ddl_or_table.schema
        if isinstance(ddl_or_table, Table)
        else StructType.fromDDL(ddl_or_table)
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    string_columns = {
        name: pa.array(
            [None if r.get(name) is None else str(r[name]) for r in records], "string"
        )
        for name in schema.names
    }
    return conform_to_schema(
        SparkSession.active().createDataFrame(pa.table(string_columns)), schema
    )


def plain(value):
    """Convert decimals to floats and dates to ISO strings, so expected rows are easy to write."""
    if isinstance(value, Decimal):
        return float(value)
    return value.isoformat() if isinstance(value, date | datetime) else value


def listed(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as normalized tuples, preserving row order."""
    return [tuple(map(plain, row)) for row in df.select(*columns or "*").collect()]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as normalized tuples in ascending order, nulls last."""
    return sorted(listed(df, *columns), key=lambda row: [(v is None, v) for v in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_parquet_files(warehouse, table: Table) -> set[Path]:
    return set(Path(warehouse.location(table)).rglob("*.parquet"))


def count_rows_written_since(files_before: set[Path], warehouse, table: Table) -> int:
    """Count the rows in a table's new files, asserting that all ``files_before`` still exist."""
    current_files = list_parquet_files(warehouse, table)
    assert files_before <= current_files
    return sum(pq.read_metadata(file).num_rows for file in current_files - files_before)


@dataclass
class InMemorySource:
    """A source backed by in-memory rows. Tables that are not provided are read as empty."""

    rows: dict[Table, list]
    root: str = "made-up"

    @property
    def spark(self) -> SparkSession:
        return SparkSession.active()

    def read(self, table: Table) -> DataFrame:
        return make_df(table, self.rows.get(table, []))


class SimulatedFailure(Exception):
    """Raised to simulate an interrupted job."""


def fail_on_call(
    monkeypatch, target, method_name: str, call: int = 1, after: bool = False
) -> None:
    """Patch a method to raise `SimulatedFailure` on its n-th call, before or after it runs."""
    original, calls = getattr(target, method_name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedFailure

    monkeypatch.setattr(target, method_name, failing_wrapper)


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in a directory."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def assert_same_result(
    result_df: DataFrame, expected: pa.Table, ordered=False, as_json=()
) -> None:
    """Assert that column names, types and rows match, comparing ``as_json`` columns as JSON."""

    def normalize_value(column: str, value):
        if column in as_json:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        return round(value, 8) if isinstance(value, float) else value

    def normalize_rows(table: pa.Table) -> list[tuple]:
        return [
            tuple(normalize_value(*entry) for entry in row.items())
            for row in table.to_pylist()
        ]

    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    if ordered:
        assert normalize_rows(actual) == normalize_rows(expected)
    else:
        actual_counts = Counter(normalize_rows(actual))
        expected_counts = Counter(normalize_rows(expected))
        assert (
            list(actual_counts - expected_counts)[:3],
            list(expected_counts - actual_counts)[:3],
        ) == ([], [])
