"""Spark session setup for the CLI, and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Beyond 2,000 shuffle partitions Spark tracks only the average block size, which would hide
    # skew from adaptive query execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A pipeline stage runs dozens of queries, so cache their generated code and avoid capturing
    # a Python call site for every expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default config, extended or overridden by ``extra_conf``."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, tasks: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets jobs on small tables use the cores that a large job leaves idle. All tasks finish
    before the first failure is raised, so no write is left running in the background.
    """
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        wrapped_tasks = map(inheritable_thread_target(spark), tasks)
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
    return [future.result() for future in futures]
