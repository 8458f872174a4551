"""Intermediate results written to shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.session import is_single_process
from starloom.sources import filesystem

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

# Parquet v2 pages delta-encode and bit-pack ids and amounts instead of using eight bytes each.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class ScratchScope:
    """Context manager that deletes the scratch directories created within it on exit.

    A DataFrame that reads from them must not be used outside the block; use `keep` to retain it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folders: list[str] = []

    def __enter__(self) -> Self:
        self._outer = _current_scope.get()
        _current_scope.set(self)
        return self

    def __exit__(self, *_) -> None:
        _current_scope.set(self._outer)
        self.free()

    def free(self, keep_last: int = 0) -> None:
        """Delete this scope's scratch directories, except for the ``keep_last`` most recent."""
        while len(self.folders) > keep_last:
            filesystem.remove_temp_dir(self.spark, self.folders.pop(0))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the outer scope so that it outlives this one."""
        token = _current_scope.set(self._outer)
        try:
            return materialize(rows)
        finally:
            _current_scope.reset(token)


_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def create_application_dir(spark: SparkSession) -> str:
    """Create a directory under the checkpoint directory that is kept until the application ends."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/starloom-{uuid4().hex}"
    filesystem.create_temp_dir(spark, path)
    return path


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared directory that is deleted when the enclosing `ScratchScope`, if any, exits."""
    path = create_application_dir(spark)
    if scope := _current_scope.get():
        scope.folders.append(path)
    return path


def materialize(
    rows: DataFrame,
    rows_per_file: int = 0,
    *,
    compact: bool = False,
    split_by: str | None = None,
) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and return a DataFrame that reads them back.

    Unlike caching, this truncates the lineage and survives executor loss, and downstream plans get
    column pruning and accurate size statistics. Each task writes a single file unless
    ``rows_per_file`` caps the row count. ``compact`` trades write time for smaller files.
    ``split_by`` names a column to partition the output by.
    """
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    parquet_options = COMPACT_PARQUET_OPTIONS if compact else {}
    writer = rows.write.options(**parquet_options, maxRecordsPerFile=rows_per_file)
    writer.parquet(path, partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
