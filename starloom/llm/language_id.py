"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar (+1/-1) vector. A trigram vector binds its three letter
vectors by rotating each according to its position and multiplying them elementwise. A text's
profile is the sum of its trigram vectors, and a language's prototype is the sum of its texts'
profiles. A text is assigned the language whose prototype has the highest cosine similarity to its
profile.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from starloom.llm.characters import LOWER, MARK, CharacterBatch, splitmix64
from starloom.llm.expressions import with_struct_fields
from starloom.llm.training import MAX_LANGUAGES, validate_language_count
from starloom.llm.workers import (
    iter_chunks,
    make_text_udf,
    prepare_workers,
    sanitized_text,
)

UNDETERMINED = "und"

# Signs are bit-packed into 64-bit words, so elementwise multiplication is an XOR.
_WORD_BITS = 64
_TRIGRAM_BATCH_SIZE = 512
_SPACE_CODE_POINT = ord(" ")


def generate_letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the bit-packed random vector for each code point. A set bit represents -1."""
    n_words = dimensions // _WORD_BITS
    return splitmix64(
        code_points.astype(np.int64)[:, None] * n_words + np.arange(n_words)
    )


def _count_trigrams(chars: CharacterBatch) -> tuple[np.ndarray, ...]:
    """Return the alphabet and the distinct (trigram, text) pairs with counts, sorted by trigram.

    A trigram is encoded as a three-digit number in base ``len(alphabet)``. Each run of characters
    between words is collapsed to a single space.
    """
    in_word = chars.kinds >= MARK
    keep_mask = in_word | np.roll(in_word, 1)
    codes = np.where(in_word, chars.codes, _SPACE_CODE_POINT)[keep_mask]
    text_indices = chars.owners[keep_mask]
    is_present = np.bincount(codes) > 0
    alphabet = np.flatnonzero(is_present)
    digits = (np.cumsum(is_present) - 1)[codes]
    # Every text ends with a space, which also serves as the leading space of the next text.
    trigrams = (np.roll(digits, 1) * len(alphabet) + digits) * len(alphabet) + np.roll(
        digits, -1
    )
    within_text = np.diff(text_indices, append=-1) == 0
    pairs, counts = np.unique(
        (trigrams * len(chars.lengths) + text_indices)[within_text], return_counts=True
    )
    return alphabet, *np.divmod(pairs, len(chars.lengths)), counts


def sum_trigram_vectors(
    chars: CharacterBatch, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors for each group of texts; ``group_ids`` gives each text's group.

    Each trigram is weighted by the rounded square root of its count in the text, so repeated
    trigrams do not dominate. Each distinct trigram's vector is computed only once.
    """
    alphabet, trigrams, text_indices, counts = _count_trigrams(chars)
    weights = np.rint(np.sqrt(counts))
    rows = group_ids[text_indices]
    is_new = np.diff(trigrams, prepend=-1) != 0
    columns = np.cumsum(is_new) - 1
    distinct_trigrams = trigrams[is_new]
    letter_vectors = generate_letter_vectors(alphabet, dimensions)
    rotated = [np.roll(letter_vectors, shift, axis=1) for shift in range(3)]

    n_groups = group_ids.max() + 1
    negative_sums = np.zeros((n_groups, dimensions))
    for start in range(0, len(distinct_trigrams), _TRIGRAM_BATCH_SIZE):
        batch = distinct_trigrams[start : start + _TRIGRAM_BATCH_SIZE]
        left, middle, right = np.unravel_index(batch, (len(alphabet),) * 3)
        trigram_vectors = rotated[2][left] ^ rotated[1][middle] ^ rotated[0][right]
        pair_slice = slice(*np.searchsorted(columns, [start, start + len(batch)]))
        flat_indices = rows[pair_slice] * len(batch) + columns[pair_slice] - start
        batch_weights = np.bincount(
            flat_indices, weights[pair_slice], n_groups * len(batch)
        ).astype(np.float32)
        bits = np.unpackbits(trigram_vectors.view(np.uint8), axis=1).astype(np.float32)
        negative_sums += batch_weights.reshape(n_groups, -1) @ bits
    return np.bincount(rows, weights, n_groups)[:, None] - 2 * negative_sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """The fitted languages in sorted order, each with a unit-length prototype vector."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        chars = CharacterBatch(texts)
        profiles = sum_trigram_vectors(
            chars, np.arange(len(texts)), self.prototypes.shape[1]
        )
        similarities = (_l2_normalize(profiles) @ self.prototypes.T).round(12)
        has_letter = chars.count(chars.kinds >= LOWER) > 0
        best_indices = np.where(
            has_letter, similarities.argmax(axis=1), len(self.languages)
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        scores = np.where(has_letter, similarities.max(axis=1).clip(0, 1), 0)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` (cosine similarity, clipped at 0) without a shuffle.

        The prediction uses the full text and no other column. Texts that are null or have no
        letters get ``und`` with score 0, as do all texts if no languages were fitted. Ties resolve
        to the first language in sorted order.
        """
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        predict_udf = make_text_udf(
            docs.sparkSession, self._nearest, "lang_pred string, score double"
        )
        return with_struct_fields(docs, predict_udf(sanitized_text()))


def _sum_vectors_by_language(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(partial(np.zeros, dimensions, np.int64))
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            labels = batch["lang"][chunk].dictionary_encode()
            vectors = sum_trigram_vectors(
                CharacterBatch(batch["text"][chunk]),
                labels.indices.to_numpy(),
                dimensions,
            )
            for language, vector in zip(labels.dictionary.to_pylist(), vectors):
                sums[language] += vector.astype(np.int64)
            validate_language_count(len(sums))
    if sums:
        yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})


def fit_language_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Fit one prototype per language from the full text of every row with a non-null ``lang``.

    Each task emits one vector per language, so a dominant language does not become a hot key. The
    sums are integers and do not depend on partitioning. ``dimensions`` must be a multiple of 64 and
    at least 192; higher values distinguish similar languages better.
    """
    if dimensions % _WORD_BITS or dimensions < 3 * _WORD_BITS:
        raise ValueError(
            "The number of dimensions must be a multiple of 64, and at least 192."
        )
    prepare_workers(docs.sparkSession)
    sums = (
        docs.filter("lang IS NOT NULL AND text IS NOT NULL")
        .select(col("lang").cast("string"), sanitized_text().alias("text"))
        .mapInArrow(
            partial(_sum_vectors_by_language, dimensions=dimensions),
            "lang string, vector array<bigint>",
        )
        .select("lang", posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .orderBy("lang", "dimension")
        .limit((MAX_LANGUAGES + 1) * dimensions)
        .toArrow()
    )
    vectors = sums["value"].to_numpy().reshape(-1, dimensions).astype(float)
    validate_language_count(len(vectors))
    return LanguageProfiles(
        tuple(sums["lang"].unique().to_pylist()), _l2_normalize(vectors)
    )
