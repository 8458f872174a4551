"""Streaming reader for JSON files that contain a single large array."""

import json
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    timestamp_micros,
    unix_micros,
)

from starloom.sources.shipping import ship_package

# Spark cannot parse a larger document, so stop scanning for the end of an element at this size.
MAX_ELEMENT_CHARS = 2**27

_READ_AHEAD = 2**20
_ELEMENTS_PER_BATCH = 64
_WHITESPACE_RE = re.compile(r"[ \t\r\n]*")
_NEXT_OBJECT_RE = re.compile(r",[ \t\r\n]*\{")
_JSON_DECODER = json.JSONDecoder(parse_int=str, parse_float=str)
_OUTPUT_SCHEMA = "path string, modified_us bigint, position bigint, body string"


class _StreamBuffer:
    """Sliding buffer over chunked text. ``at`` is the offset of the first unconsumed character."""

    def __init__(self, chunks: Iterable[str]) -> None:
        self._pieces = iter(chunks)
        self.text = ""
        self.at = 0

    def widen(self) -> bool:
        """Drop consumed text and read enough to at least double the rest. Return False at EOF."""
        parts, chars_read = [self.text[self.at :]], 0
        for chunk in self._pieces:
            parts.append(chunk)
            if (chars_read := chars_read + len(chunk)) > max(
                len(parts[0]), _READ_AHEAD
            ):
                break
        if chars_read:
            self.text, self.at = "".join(parts), 0
        return chars_read > 0

    def after_blanks(self, start: int) -> int:
        return _WHITESPACE_RE.match(self.text, start).end()

    def take(self, end: int) -> str:
        """Consume and return the stripped text up to ``end``, skipping the delimiter at ``end``."""
        consumed, self.at = self.text[self.at : end], end + 1
        return consumed.strip(" \t\r\n")


def _find_element_end(stream: _StreamBuffer) -> int | None:
    """Return the offset of the delimiter after the next element, or None if it is malformed."""
    while True:
        try:
            _, end = _JSON_DECODER.raw_decode(
                stream.text, stream.after_blanks(stream.at)
            )
            end = stream.after_blanks(end)
            if end < len(stream.text):
                return end if stream.text[end] in ",]" else None
        except json.JSONDecodeError as error:
            if error.pos < len(stream.text) and not error.msg.startswith(
                "Unterminated"
            ):
                return None
        except RecursionError:
            return None
        if len(stream.text) - stream.at > MAX_ELEMENT_CHARS or not stream.widen():
            return None


def _find_malformed_element_end(stream: _StreamBuffer) -> int:
    """Return the offset of the comma before the next object, or else of the end of the array."""
    while not (match := _NEXT_OBJECT_RE.search(stream.text, stream.at)):
        if not stream.widen():
            return len(stream.text.rstrip().removesuffix("]"))
    return match.start()


def split_array(chunks: Iterable[str]) -> Iterator[str]:
    """Yield the raw text of each JSON array element, or the whole input if it is not an array.

    Chunk boundaries must fall immediately before a ``{``. A malformed element ends at the next
    object that follows a comma, so adjacent valid elements are preserved.
    """
    stream = _StreamBuffer(chunks)
    while stream.after_blanks(0) == len(stream.text) and stream.widen():
        pass
    if not stream.text.startswith("[", stream.after_blanks(0)):
        while stream.widen():
            pass
        yield stream.text
        return
    stream.take(stream.after_blanks(0))
    while stream.after_blanks(stream.at) < len(stream.text) or stream.widen():
        end = _find_element_end(stream)
        if element := stream.take(
            max(_find_malformed_element_end(stream) if end is None else end, stream.at)
        ):
            yield element


def _restore_braces(rows: Iterable[dict]) -> Iterator[str]:
    for index, row in enumerate(rows):
        yield "{" + row["piece"] if index else row["piece"]


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    elements = (
        {"path": path, "modified_us": modified_us, "position": position, "body": body}
        for (path, modified_us), file_rows in groupby(
            rows, lambda row: (row["path"], row["modified_us"])
        )
        for position, body in enumerate(split_array(_restore_braces(file_rows)))
    )
    while batch := list(islice(elements, _ELEMENTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)


def read_array_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per `split_array` element: ``path``, ``modified``, ``position`` and ``body``.

    Element boundaries depend on all preceding text, so each file is parsed by a single task. The
    task buffers roughly one element at a time, so files can be of any size.
    """
    ship_package(spark)
    chunks = spark.read.text(folder, lineSep="{").select(
        col("_metadata.file_path").alias("path"),
        unix_micros("_metadata.file_modification_time").alias("modified_us"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        make_valid_utf8("value").alias("piece"),
    )
    sorted_chunks = chunks.repartition("path").sortWithinPartitions(
        "path", "split", "row"
    )
    return sorted_chunks.mapInArrow(_split_files, _OUTPUT_SCHEMA).select(
        "path", timestamp_micros("modified_us").alias("modified"), "position", "body"
    )
