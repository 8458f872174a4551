"""Helpers for reading file streams and running checkpointed, restartable streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, unix_millis
from pyspark.sql.streaming import StreamingQuery

from starloom.session import is_single_process
from starloom.sources.batches import batch_length, read_files, rows_per_file
from starloom.sources.manifest import Manifest
from starloom.sources.tables import InputFolder, Table
from starloom.sources.warehouse import Warehouse

Trigger = Mapping[str, object]

# Process all available data, then stop. Use {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
MAX_FILES_PER_BATCH = 10_000

# Updates can arrive arbitrarily late, so state never expires; RocksDB keeps it on disk, off-heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    table: Table,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files under ``path`` as a stream."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(table.columns).option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


class InputFileChangedError(RuntimeError):
    """Raised when an already ingested file was modified, since the stream cannot retract its rows."""


def _list_file_metadata(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Return the size and modification time of each file, without reading file contents."""
    files_df = spark.read.format("binaryFile").load(path)
    metadata_col = array("length", unix_millis("modificationTime"))
    return dict(files_df.select("path", metadata_col).collect())


def replay_as_stream(
    inputs: InputFolder, warehouse: Warehouse, table: Table, min_batches: int
) -> DataFrame:
    """Replay an input table as a stream of at least ``min_batches`` micro-batches, given enough rows.

    A table that has enough files on the first call is streamed in place. Otherwise each file is
    split once into smaller files staged in the warehouse. Either way, later calls pick up new
    files and raise `InputFileChangedError` if a previously seen file was modified.
    """
    spark = inputs.spark
    staging_dir = f"{warehouse.root}/arrivals/{table.name}"
    manifest = Manifest(spark, staging_dir)
    file_metadata = _list_file_metadata(spark, inputs.location(table))
    state = manifest.read() or {
        "in_place": len(file_metadata) >= max(min_batches, 2),
        "calls": 0,
        "seen": {},
    }
    if changed_files := [
        path
        for path, meta in file_metadata.items()
        if state["seen"].get(path, meta) != meta
    ]:
        raise InputFileChangedError(
            f"{changed_files[0]} has changed. Land new rows in new files."
        )

    if new_files := sorted(file_metadata.keys() - state["seen"].keys()):
        if not state["in_place"]:
            new_df = read_files(inputs.read(table), new_files)
            writer = new_df.write.option(
                "maxRecordsPerFile", rows_per_file(new_df, min_batches)
            )
            writer.mode("overwrite").parquet(f"{staging_dir}/{state['calls']}")
        manifest.commit(
            state | {"calls": state["calls"] + 1, "seen": state["seen"] | file_metadata}
        )

    source_path = inputs.location(table) if state["in_place"] else f"{staging_dir}/*"
    num_files = (
        len(table.reader(spark).parquet(source_path).inputFiles())
        if file_metadata
        else 0
    )
    return read_file_stream(
        spark,
        source_path,
        table,
        min(batch_length(num_files, min_batches), MAX_FILES_PER_BATCH),
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any state store configs that the session has not set."""
    defaults = dict(_STATE_STORE_CONF)
    if is_single_process(spark):
        # Each shuffle partition has its own state store, and 200 is excessive on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: Table,
    write_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its id to ``write_batch``.

    The checkpoint is stored next to the target table. After a restart, the last micro-batch may be
    replayed with the same rows and id, so ``write_batch`` must be idempotent.
    """
    batch_path = f"{warehouse.location(target)}.batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that it can be reread without repeating parsing or state updates.
        batch_df.write.mode("overwrite").parquet(batch_path)
        write_batch(
            warehouse.spark.read.schema(batch_df.schema).parquet(batch_path), batch_id
        )

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query copies the session config when it starts, so the config can be restored right after.
    with _use_state_store_defaults(warehouse.spark):
        return writer.start(
            checkpointLocation=f"{warehouse.location(target)}.checkpoint"
        )
