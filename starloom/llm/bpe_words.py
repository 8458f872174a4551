"""The Python side of BPE encoding: pre-tokenization and lookup of pre-encoded words."""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from starloom.llm.characters import to_list_array

_ENCODED_WORDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})


class _TextBuffer:
    """Concatenated texts with a mask of safe split points.

    A split point is safe where a space follows a visible ASCII character. No word spans such a
    position, so splitting or concatenating there does not change the words the pattern matches.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.bounds = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]
        self._buffer = pa.concat_arrays([texts]).buffers()[2]
        content = np.frombuffer(self._buffer, np.uint8, self.bounds[-1])
        self.is_safe = np.zeros(len(content) + 1, bool)
        self.is_safe[1:-1] = (
            (content[1:] == 0x20) & (content[:-1] > 0x20) & (content[:-1] < 0x7F)
        )

    def between(self, split_points: np.ndarray) -> pa.StringArray:
        offsets = pa.py_buffer(split_points.astype(np.int32))
        return pa.StringArray.from_buffers(len(split_points) - 1, offsets, self._buffer)


def _match_words(segments: pa.Array, pattern: str) -> pa.ListArray:
    """Return the words of each segment, matching in large chunks to reduce per-call overhead."""
    buffer = _TextBuffer(segments)
    chunks = buffer.between(buffer.bounds[~buffer.is_safe[buffer.bounds]]).to_pylist()
    words = pa.array(
        list(chain(*map(regex.compile(pattern).findall, chunks))), pa.string()
    )
    return to_list_array(
        words, np.diff(np.searchsorted(_TextBuffer(words).bounds, buffer.bounds))
    )


def split(texts: pa.Array, pattern: str) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of all texts in order, and the offsets that delimit each text's words.

    Regex matching is the bottleneck, so segments are deduplicated and each is matched only once.
    """
    buffer = _TextBuffer(texts)
    is_split_point = buffer.is_safe.copy()
    is_split_point[buffer.bounds] = True
    split_points = np.flatnonzero(is_split_point)
    segments = buffer.between(split_points).dictionary_encode()
    matches = _match_words(segments.dictionary, pattern)
    words = matches.values.dictionary_encode()
    word_indices = pa.ListArray.from_arrays(matches.offsets, words.indices).take(
        segments.indices
    )
    text_offsets = word_indices.offsets.to_numpy()[
        np.searchsorted(split_points, buffer.bounds)
    ]
    return (
        pa.DictionaryArray.from_arrays(word_indices.values, words.dictionary),
        text_offsets,
    )


def pack(folded: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize and compress each batch of encoded words, so only executors hold them in full."""
    for batch in folded:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch.sort_by("word"))
        yield pa.record_batch({"pack": [sink.getvalue().to_pybytes()]})


def deserialize_encoded_words(blobs: Iterable[bytes]) -> pa.Table:
    """Deserialize the output of `pack` into a single table of encoded words."""
    tables = (
        pa.ipc.open_stream(blob).read_all().cast(_ENCODED_WORDS_SCHEMA)
        for blob in blobs
    )
    return pa.concat_tables([_ENCODED_WORDS_SCHEMA.empty_table(), *tables])


def lookup_encoded_words(
    texts: pa.Array, pattern: str, folded: pa.Table
) -> pa.StructArray:
    """Look up each text's words in ``folded``, the table of pre-encoded words.

    Return one struct per text: ``unfolded`` lists the words that were not found, and ``stretches``
    holds the runs of token IDs before, between and after them.
    """
    words, text_offsets = split(texts, pattern)
    # Build the hash table from the texts' distinct words, which are the smaller side of the lookup.
    positions = pc.index_in(folded["word"], words.dictionary).combine_chunks()
    rows = pc.index_in(
        np.arange(len(words.dictionary), dtype=np.int32), positions.drop_null()
    )
    ids = (
        folded["ids"]
        .filter(positions.is_valid())
        .combine_chunks()
        .take(rows)
        .take(words.indices)
    )

    miss_indices = np.flatnonzero(ids.is_null())
    miss_counts = np.diff(np.searchsorted(miss_indices, text_offsets))
    run_offsets = ids.offsets.to_numpy()[np.sort(np.r_[text_offsets, miss_indices])]
    id_runs = to_list_array(
        to_list_array(ids.values, np.diff(run_offsets)), miss_counts + 1
    )
    fields = [
        id_runs,
        to_list_array(words.take(miss_indices).dictionary_decode(), miss_counts),
    ]
    return pa.StructArray.from_arrays(fields, ["stretches", "unfolded"])
