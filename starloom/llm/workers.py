"""Helpers for running NumPy code over a text column on executors, in chunks of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from starloom.llm.expressions import text_or_empty
from starloom.sources.shipping import ship_package

# Small enough that a chunk's per-character arrays fit in the CPU cache.
CHUNK_BYTES = 2**18
CHUNK_ROWS = 256
# Arrow rebuilds the word list's index on every lookup, so use larger chunks to amortize the cost.
LOOKUP_CHUNK_LIMITS = {"size": 2**23, "rows": 2**15}
# The executor and its Python worker each hold several copies of a batch.
ARROW_BATCH_BYTES = 7 * 2**20

_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    _release_memory()
    if spark.conf.get(_ARROW_BATCH_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF, str(ARROW_BATCH_BYTES))


def _release_memory() -> None:
    """Return freed memory to the OS so reused processes do not carry peak usage into later jobs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def sanitized_text() -> Column:
    """Return ``text`` made safe for Python, with null as empty and invalid UTF-8 replaced."""
    return make_valid_utf8(text_or_empty())


def iter_chunks(
    texts: pa.Array, size: int = CHUNK_BYTES, rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``rows`` texts and ``size`` bytes.

    A text larger than ``size`` gets its own slice.
    """
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]
    start = 0
    while start < len(texts):
        stop_by_size = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(max(stop_by_size, start + 1), start + rows)
        yield slice(start, stop)
        start = stop


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
    **chunk_limits: int,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``func`` to `sanitized_text` input, using `iter_chunks`."""
    prepare_workers(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunks(texts, **chunk_limits)]
        )
        _release_memory()
        return results

    return arrow_udf(apply_in_chunks, data_type)


def count_tokens(
    docs: DataFrame, tokenize: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Return the ``count`` of each ``word`` from ``tokenize``, pre-aggregated within each task."""
    prepare_workers(docs.sparkSession)

    def count_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], **LOOKUP_CHUNK_LIMITS):
                counts = tokenize(batch["text"][chunk]).value_counts()
                yield pa.record_batch(counts.flatten(), ["word", "count"])
        _release_memory()

    texts = docs.select(sanitized_text().alias("text"))
    partial_counts = texts.mapInArrow(count_in_chunks, "word string, count bigint")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
