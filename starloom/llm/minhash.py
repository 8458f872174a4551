"""Per-task kernels for the Jaccard join: MinHash LSH band hashes and exact similarities."""

from dataclasses import dataclass
from hashlib import blake2b
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.characters import SpanHasher, to_list_array, splitmix64

# Maximum number of cells of the text-by-n-gram matrix held in memory at once.
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Banding:
    """LSH parameters: texts are candidates if all ``rows`` MinHashes match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that reaches ``recall`` for pairs at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                band_miss_prob = 1 - threshold**rows
                return cls(
                    (
                        ceil(log(1 - recall) / log(band_miss_prob))
                        if band_miss_prob
                        else 1
                    ),
                    rows,
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
        )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words. A blank text yields one empty word."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts)))


def _ngram_spans(
    words: pa.ListArray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's text index, start and end. A text under ``n`` words is one n-gram."""
    offsets = words.offsets.to_numpy().astype(np.int64)
    counts = np.maximum(np.diff(offsets) - n + 1, 1)
    text_indices = np.repeat(np.arange(len(words)), counts)
    starts = (
        np.arange(len(text_indices))
        + (offsets[:-1] - (np.cumsum(counts) - counts))[text_indices]
    )
    return text_indices, starts, np.minimum(starts + n, offsets[1:][text_indices])


def _compute_digests(words: pa.ListArray) -> pa.Array:
    normalized_texts = pc.binary_join(words, pa.scalar(" ", words.type.value_type))
    return pa.array(
        [
            blake2b(text.as_buffer(), digest_size=16).digest()
            for text in normalized_texts
        ]
    )


def wording_digests(texts: pa.Array) -> pa.Array:
    """Return a 128-bit hash of each text after normalizing case and whitespace."""
    return _compute_digests(_tokenize(texts))


def sketch(texts: pa.Array, n: int, banding: Banding) -> pa.StructArray:
    """Compute each text's ``wording`` digest and the hashed ``bands`` of its MinHash signature."""
    words = _tokenize(texts)
    flat_words = words.flatten()
    ends = np.cumsum(pc.binary_length(flat_words).to_numpy())
    word_bytes = np.frombuffer(flat_words.buffers()[2], np.uint8, ends[-1])
    word_hashes = SpanHasher(word_bytes)(np.r_[0, ends[:-1]], ends)
    text_indices, *span = _ngram_spans(words, n)
    ngram_hashes = SpanHasher(word_hashes)(*span).astype(np.uint32)

    text_offsets = np.flatnonzero(np.diff(text_indices, prepend=-1))
    seeds = (
        splitmix64(np.arange(2 * banding.bands * banding.rows))
        .astype(np.uint32)
        .reshape(-1, 2)
    )
    minhashes = [
        np.minimum.reduceat((ngram_hashes ^ mask) * (multiplier | 1), text_offsets)
        for mask, multiplier in seeds
    ]
    band_hashes = splitmix64(np.arange(banding.bands))[:, None]
    for row in np.reshape(minhashes, (banding.rows, banding.bands, -1)):
        band_hashes = splitmix64(band_hashes + row)
    band_lists = to_list_array(
        band_hashes.T.ravel().view(np.int64), np.full(len(texts), banding.bands)
    )
    return pa.StructArray.from_arrays(
        [_compute_digests(words), band_lists], ["wording", "bands"]
    )


def _count_overlaps(
    items: pa.Array, text_indices: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct item count and the intersection size of each left-right pair."""
    n_texts = text_indices[-1] + 1
    encoded_items = items.dictionary_encode().indices.to_numpy().astype(np.int64)
    pairs = np.sort(encoded_items * n_texts + text_indices)
    item_ids, text_indices = np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], n_texts)
    is_shared = np.bincount(item_ids) > 1
    shared_mask = is_shared[item_ids]
    rows = text_indices[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[item_ids[shared_mask]]

    intersection_sizes = np.zeros((len(left), len(right)))
    n_columns = int(is_shared.sum())
    chunk_width = max(_MAX_MATRIX_CELLS // n_texts, 1)
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        has_item = np.zeros((n_texts, min(chunk_width, n_columns - start)), np.float32)
        has_item[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += has_item[left] @ has_item[right].T
    return np.bincount(text_indices), intersection_sizes


def shares_lsh_bucket(
    buckets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether each pair of ``left`` and ``right`` texts shares an LSH bucket."""
    _, intersection_sizes = _count_overlaps(
        buckets.flatten(), buckets.value_parent_indices().to_numpy(), left, right
    )
    return intersection_sizes > 0


def compute_jaccard_similarities(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, n: int
) -> np.ndarray:
    """Compute the exact n-gram Jaccard similarity of each pair of ``left`` and ``right`` texts.

    N-grams are encoded as sequences of word IDs, so hash collisions cannot affect the result.
    """
    words = _tokenize(texts)
    word_ids = np.append(
        words.flatten().dictionary_encode().indices.to_numpy(), np.int32(-1)
    )
    text_indices, starts, ends = _ngram_spans(words, n)
    positions = starts[:, None] + np.arange(n)
    encoded_ngrams = word_ids[np.where(positions < ends[:, None], positions, -1)]
    ngrams = pa.Array.from_buffers(
        pa.binary(4 * n), len(encoded_ngrams), [None, pa.py_buffer(encoded_ngrams)]
    )
    set_sizes, intersection_sizes = _count_overlaps(ngrams, text_indices, left, right)
    return intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )
