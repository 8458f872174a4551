"""Text scoring with a hashed maximum-entropy language model trained on the full corpus.

Tokens are ASCII-lowercased words plus one end-of-text token, and all are counted exactly. A
frequent word has its own `MaxEnt` symbol. Rarer words share a symbol, whose probability is split
among them by count, so the model is a distribution over all words plus one unknown word.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). In each pass, tasks take
gradient steps on their own partitions, and Spark averages their updates. The broadcast tables grow
with the corpus up to a limit. Rare-word counts stay in a materialized table that is joined during
scoring.
"""

import tempfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import ceil, log10
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from starloom.llm.characters import to_list_array
from starloom.llm.maxent import (
    WIDTH,
    MaxEnt,
    TokenBatch,
    choose_num_levels,
    choose_slot_bits,
)
from starloom.llm.workers import (
    iter_chunks,
    count_tokens,
    make_text_udf,
    sanitized_text,
)
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import ScratchScope, materialize

# End-of-text token. Words are ASCII-lowercased, so it cannot collide with one.
END = "END"
# Additive smoothing applied to the count of every word, including the unknown word.
SMOOTHING = 0.5

# Approximate minimum number of tokens per task, to amortize the cost of shuffling its updates.
TOKENS_PER_TASK = 6_000_000
# Updates are split into BLOCKS ranges of slots, and at most FAN_IN updates are averaged at once.
BLOCKS, FAN_IN = 64, 128

_CHUNK_LIMITS = {"size": 2**22, "rows": 2**14}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UPDATES_SCHEMA = "block int, task int, visits binary, change binary"
_SLOT_SUMS_DTYPE = np.dtype([("visits", np.float64), ("weights", np.float32, WIDTH)])
_TEXT_STATS_SCHEMA = (
    "n_tokens bigint, log_counts double, log_probability double, unlisted array<string>"
)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens of all texts in order, and the index of each token's source text."""
    end_token, separator = (pa.scalar(text, texts.type) for text in (END, " "))
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts), end_token, separator
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    tokens = token_lists.flatten()
    text_indices = token_lists.value_parent_indices()
    is_nonempty = pc.not_equal(tokens, "")
    return tokens.filter(is_nonempty), text_indices.filter(is_nonempty).to_numpy()


@dataclass(frozen=True)
class WordList:
    """Vocabulary of the most frequent words.

    Each NumPy array has one extra entry at the end for out-of-vocabulary (OOV) words.

    Attributes:
        words: The in-vocabulary words.
        symbols: Each word's symbol.
        log_counts: Log10 of each word's smoothed count; 0 for OOV words, whose counts are joined
            in later.
        log_shares: Log10 of each word's share of its symbol's count; for OOV words, the word's own
            count is likewise joined in later.
    """

    words: pa.Array
    symbols: np.ndarray
    log_counts: np.ndarray
    log_shares: np.ndarray

    def find(self, tokens: pa.Array, text_indices: np.ndarray) -> TokenBatch:
        """Look up the word ID, symbol and position of each token.

        An in-vocabulary word's ID is its vocabulary index. An OOV word gets a higher ID derived
        from its hash, so that it acts as a distinct context.
        """
        vocab_indices = (
            pc.index_in(tokens, self.words).fill_null(len(self.words)).to_numpy()
        )
        is_oov = vocab_indices == len(self.words)
        word_ids = vocab_indices.astype(np.int64)
        oov_bytes = (
            tokens.filter(is_oov).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        word_ids[is_oov] += np.fromiter(map(zlib.crc32, oov_bytes), np.int64) >> 2
        positions = (
            np.arange(len(text_indices))
            - np.flatnonzero(np.diff(text_indices, prepend=-1))[text_indices]
        )
        return TokenBatch(word_ids, self.symbols[vocab_indices], positions)


def _build_word_list(
    counts: DataFrame, smoothed_total: float, limit: int, n_symbols: int
) -> tuple[WordList, np.ndarray]:
    """Return the vocabulary and the smoothed count of each symbol.

    Words are sorted lexicographically and binned into symbols of equal frequency, so a symbol groups
    words with the same stem, mostly from one language. The last symbol is reserved for OOV words.
    """
    top_words = (
        counts.orderBy(desc("count"), "word").limit(limit).toArrow().sort_by("word")
    )
    words = top_words["word"].combine_chunks()
    smoothed = top_words["count"].to_numpy() + SMOOTHING
    cdf_midpoints = (np.cumsum(smoothed) - smoothed / 2) / max(smoothed.sum(), 1)
    symbols = np.append((cdf_midpoints * (n_symbols - 1)).astype(int), n_symbols - 1)
    frequencies = np.bincount(
        symbols, np.append(smoothed, smoothed_total - smoothed.sum())
    )
    log_counts = np.append(np.log10(smoothed), 0)
    log_shares = log_counts - np.log10(frequencies[symbols])
    return WordList(words, symbols, log_counts, log_shares), frequencies


@contextmanager
def _broadcast_model(
    spark: SparkSession, listed: WordList, compact: MaxEnt
) -> Iterator[Broadcast]:
    """Broadcast the model for the actions inside the ``with`` block."""
    model_broadcast = spark.sparkContext.broadcast((listed, compact))
    try:
        yield model_broadcast
    finally:
        model_broadcast.destroy()


def _compute_text_stats(texts: pa.Array, shared: Broadcast) -> pa.StructArray:
    vocab, maxent = shared.value
    maxent.widen()
    tokens, text_indices = _tokenize(texts)
    token_batch = vocab.find(tokens, text_indices)
    vocab_indices = np.minimum(token_batch.words, len(vocab.words))
    log_probabilities = (
        maxent.log10_probabilities(token_batch) + vocab.log_shares[vocab_indices]
    )
    is_oov = vocab_indices == len(vocab.words)
    n_oov = np.bincount(text_indices[is_oov], minlength=len(texts))
    stats = {
        "n_tokens": np.bincount(text_indices),
        "log_counts": np.bincount(text_indices, vocab.log_counts[vocab_indices]),
        "log_probability": np.bincount(text_indices, log_probabilities),
        "unlisted": to_list_array(tokens.filter(is_oov), n_oov),
    }
    return pa.StructArray.from_arrays(stats.values(), list(stats))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    Attributes:
        counts: The ``count`` of every ``word`` in the training texts.
        n_tokens: The sum of those counts.
        smoothed_total: The sum of the smoothed counts, including the unknown word's.
        listed: The vocabulary of most frequent words.
        compact: The trained parameters, in the compact form used for broadcasting.
    """

    counts: DataFrame
    n_tokens: int
    smoothed_total: float
    listed: WordList
    compact: MaxEnt

    @property
    def maxent(self) -> MaxEnt:
        """A copy of the trained parameters, in the form that tasks use for scoring."""
        return self.compact.copy()

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each document, returning one row per input row, even duplicates.

        The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``base_score`` (smoothed unigram log10 probability) and ``score`` (log10 probability under
        the model). A null or empty text has only the end-of-text token. Other input columns are
        ignored.
        """
        spark = docs.sparkSession
        with _broadcast_model(spark, self.listed, self.compact) as model_broadcast:
            stats_udf = make_text_udf(
                spark,
                partial(_compute_text_stats, shared=model_broadcast),
                _TEXT_STATS_SCHEMA,
                **_CHUNK_LIMITS,
            )
            nested_stats = docs.select(
                "doc_id", stats_udf(sanitized_text()).alias("sums")
            )
            text_stats = materialize(
                nested_stats.select(
                    monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
                )
            )
        oov_tokens = text_stats.select("row", explode("unlisted").alias("word"))
        oov_stats = (
            lookup_join(oov_tokens, self.counts, "word", shuffle=True)
            .groupBy("row")
            .agg(
                count_if(col("count").isNull()).alias("n_unknown"),
                F.sum(F.log10(zeroifnull("count") + SMOOTHING)).alias(
                    "log_rare_counts"
                ),
            )
        )
        log_rare_counts = zeroifnull("log_rare_counts")
        log_normalizer = col("n_tokens") * log10(self.smoothed_total)
        return text_stats.join(oov_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - zeroifnull("n_unknown")).alias("n_known"),
            (col("log_counts") + log_rare_counts - log_normalizer).alias("base_score"),
            (col("log_probability") + log_rare_counts).alias("score"),
        )


def _train_partition(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Train a local copy of the model on one partition and yield the parameter updates."""
    vocab, base_model = shared.value
    local_model = base_model.copy()
    for batch in batches:
        for chunk in iter_chunks(batch["text"], **_CHUNK_LIMITS):
            local_model.learn(vocab.find(*_tokenize(batch["text"][chunk])))
    if (local_model.visits != base_model.visits).any():
        for block in range(BLOCKS):
            slots = _block_slice(block, base_model)
            visit_deltas = local_model.visits[slots] - base_model.visits[slots]
            weight_deltas = local_model.weights[slots] - base_model.weights[slots]
            yield from _serialize_update(
                block, 0, visit_deltas, weight_deltas
            ).to_batches()


def _block_slice(block: int, maxent: MaxEnt) -> slice:
    block_size = len(maxent.visits) // BLOCKS
    return slice(block * block_size, (block + 1) * block_size)


def _serialize_update(
    block: int, task: int, visits: np.ndarray, change: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "block": pa.array([block], pa.int32()),
            "task": pa.array([task], pa.int32()),
            "visits": [visits.astype(np.float32).tobytes()],
            "change": [change.astype(np.float16).tobytes()],
        }
    )


def _deserialize_updates(changes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    visits = np.frombuffer(b"".join(changes["visits"].to_pylist()), np.float32)
    weight_deltas = np.frombuffer(b"".join(changes["change"].to_pylist()), np.float16)
    return visits.reshape(len(changes), -1, 1), weight_deltas.reshape(
        len(changes), -1, WIDTH
    )


def _average_updates(key: tuple[pa.Scalar, ...], changes: pa.Table) -> pa.Table:
    """Average the updates to each slot, weighted by each task's visit count for that slot."""
    visits, weight_deltas = _deserialize_updates(changes)
    mean_delta = (visits * weight_deltas).sum(axis=0, dtype=float) / np.maximum(
        visits.sum(axis=0), 1
    )
    return _serialize_update(
        *(part.as_py() for part in key), visits.sum(axis=0), mean_delta
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily delete shuffle files after each query so they do not accumulate across passes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _train_pass(
    texts: DataFrame, listed: WordList, compact: MaxEnt, n_tasks: int
) -> DataFrame:
    """Run one training pass and return the averaged updates, materialized as one file per block."""
    spark = texts.sparkSession
    with _broadcast_model(
        spark, listed, compact
    ) as model_broadcast, _shuffle_cleanup_enabled(spark):
        updates = texts.coalesce(n_tasks).mapInArrow(
            partial(_train_partition, shared=model_broadcast), _UPDATES_SCHEMA
        )
        updates = updates.withColumn("task", spark_partition_id())
        while n_tasks > 1:
            n_tasks = ceil(n_tasks / FAN_IN)
            grouped = updates.withColumn("task", col("task") % n_tasks).groupBy(
                "block", "task"
            )
            updates = grouped.applyInArrow(_average_updates, _UPDATES_SCHEMA)
        return materialize(updates, rows_per_file=1)


def _apply_updates(changes: DataFrame, sums_file: BinaryIO, compact: MaxEnt) -> None:
    """Add the updates to the running sums block by block, and round the sums into the model.

    Accumulating directly in the compact weights would round away the small updates of later passes.
    """
    for row in changes.toLocalIterator():
        slots = _block_slice(row.block, compact)
        sums = np.zeros(slots.stop - slots.start, _SLOT_SUMS_DTYPE)
        sums_file.seek(row.block * sums.nbytes)
        sums_file.readinto(sums)
        sums["visits"] += np.frombuffer(row.visits, np.float32)
        sums["weights"] += np.frombuffer(row.change, np.float16).reshape(-1, WIDTH)
        sums_file.seek(row.block * sums.nbytes)
        sums_file.write(sums)
        compact.visits[slots], compact.weights[slots] = sums["visits"], sums["weights"]


def fit_language_model(
    docs: DataFrame,
    mixes: int = 3,
    listed_words: int = 2**18,
    max_weight_bytes: int = 2**27,
) -> LanguageModel:
    """Count the tokens and train for one epoch over all rows, including duplicates.

    The texts are hash-partitioned into ``mixes`` shards, and the tasks' updates are averaged after
    each shard. Weights depend slightly on partitioning; counts do not. The ``listed_words`` most
    frequent words are broadcast with their counts. If the input is empty, every token maps to the
    unknown word, which has probability 1.

    The numbers of symbols and slots are derived from the counts. The slots use at most
    ``max_weight_bytes``; a task needs 1x their size for scoring and 1.5x for training. The driver
    holds 0.5x in memory, plus 1x in a temporary file during training.
    """
    counts = materialize(count_tokens(docs, lambda texts: _tokenize(texts)[0]))
    n_tokens, n_words = counts.agg(zeroifnull(F.sum("count")), count("*")).first()
    smoothed_total = n_tokens + SMOOTHING * (n_words + 1)
    n_levels = choose_num_levels(n_tokens, min(n_words, listed_words))
    vocab, frequencies = _build_word_list(
        counts, smoothed_total, listed_words, WIDTH**n_levels
    )

    slot_bits = choose_slot_bits(n_tokens, n_levels, max_weight_bytes)
    compact_model = MaxEnt.untrained(frequencies, n_levels, slot_bits)
    with tempfile.TemporaryFile() as sums_file:
        for shard_id in range(mixes if n_tokens else 0):
            shard = docs.filter(
                pmod(xxhash64("doc_id", "text"), lit(mixes)) == shard_id
            )
            texts = shard.select(sanitized_text().alias("text"))
            n_tasks = ceil(n_tokens / mixes / TOKENS_PER_TASK)
            with ScratchScope(docs.sparkSession):
                _apply_updates(
                    _train_pass(texts, vocab, compact_model, n_tasks),
                    sums_file,
                    compact_model,
                )
    return LanguageModel(counts, n_tokens, smoothed_total, vocab, compact_model)
