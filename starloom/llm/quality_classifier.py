"""A quality classifier: a support vector machine on Naive Bayes features (Wang and Manning, 2012).

A text is represented by its set of n-grams, each scaled by its log-count ratio between good and bad
texts. The hinge loss is minimised by dual coordinate descent (Hsieh et al., 2008). Shards are
optimised in parallel on the executors and their updates are summed as in CoCoA+ (Ma et al., 2015),
so the driver only collects fixed-size vectors and one scalar per example.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, struct, xxhash64

from starloom.llm.characters import (
    DIGIT,
    SIGN,
    CharacterBatch,
    SpanHasher,
    to_list_array,
    find_runs,
    splitmix64,
)
from starloom.llm.expressions import with_struct_fields
from starloom.llm.training import sample_labelled_examples
from starloom.llm.workers import make_text_udf, sanitized_text
from starloom.sources.scratch import cached

FEATURE_BITS = 18
N_FEATURES = 2**FEATURE_BITS
NUM_SHARDS = 8
# One in this many examples is held out from training to calibrate margins into probabilities.
CALIBRATION_SHARE = 5

_STEP_SCHEMA = "change binary, ids array<bigint>, duals array<double>, loss double"


def _extract_ngram_features(
    items: np.ndarray, text_indices: np.ndarray, max_n: int
) -> list[np.ndarray]:
    """For each n up to ``max_n``, return each text's n-grams as bit-packed (text, feature) pairs."""
    pairs = []
    hashes = np.zeros(len(items), np.uint64)
    for lag in range(max_n):
        hashes = splitmix64(hashes + np.roll(items, lag))
        features = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        is_same_text = text_indices[lag:] == np.roll(text_indices, lag)[lag:]
        pairs.append(
            (text_indices << FEATURE_BITS | features)[lag:][is_same_text].astype(
                np.int32
            )
        )
    return pairs


def ngram_sets(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed features of each text in a batch.

    Features are the 1- and 2-grams of tokens (lowercase words and runs of symbols) and the 1- to
    3-grams of token shapes. A shape encodes the class of the first and last character and whether
    the token repeats the previous one. Shapes let the model recognise junk made of unseen words.
    """
    chars = CharacterBatch(texts)
    bounds = zip(find_runs(chars.kinds >= DIGIT), find_runs(chars.kinds == SIGN))
    starts, ends = (np.sort(np.concatenate(pair), kind="stable") for pair in bounds)
    tokens = SpanHasher(chars.codes)(starts, ends)
    text_indices = chars.owners[starts]
    is_repeat = (tokens == np.roll(tokens, 1)) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    shapes = (chars.kinds[starts] * 16 + chars.kinds[ends - 1] * 2 + is_repeat).astype(
        np.uint64
    )
    pairs = np.sort(
        np.concatenate(
            _extract_ngram_features(tokens, text_indices, 2)
            + _extract_ngram_features(shapes, text_indices, 3)
        )
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return to_list_array(
        pairs % N_FEATURES, np.bincount(pairs >> FEATURE_BITS, minlength=len(texts))
    )


def _compute_margins(
    feature_sets: pa.ListArray, ratios: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the margin of each L2-normalised feature vector. The last weight is the bias."""
    features = feature_sets.flatten().to_numpy()
    text_indices = feature_sets.value_parent_indices().to_numpy()
    values = ratios[features]
    norms = np.sqrt(np.bincount(text_indices, values**2, len(feature_sets)))
    dot_products = np.bincount(
        text_indices, values * weights[features], len(feature_sets)
    )
    return dot_products / np.where(norms > 0, norms, 1) + weights[-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios, SVM weights, and the Platt coefficients that map a margin to log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        margins = _compute_margins(ngram_sets(texts), self.ratios, self.weights)
        return pa.array(_sigmoid(self.slope * margins + self.intercept))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text is good, without a shuffle.

        The score depends only on the text, so identical texts get the same score. A null or empty
        text is scored by the bias alone.
        """
        probability_udf = make_text_udf(
            docs.sparkSession, self._probabilities, "double"
        )
        return with_struct_fields(
            docs, struct(probability_udf(sanitized_text()).alias("score"))
        )


def _collect_per_shard(
    examples: DataFrame, shard_fn: Callable[[pa.Table], pa.Table], schema: str
) -> pa.Table:
    """Collect one result row per shard. Shards never span partitions, so no shuffle is needed."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            table = pa.Table.from_batches(buffered_batches)
            for shard in table["shard"].unique().sort():
                yield from shard_fn(
                    table.filter(pc.equal(table["shard"], shard))
                ).to_batches()

    return examples.mapInArrow(process_partition, schema).toArrow()


def _count_features(shard: pa.Table) -> pa.Table:
    feature_sets = shard["features"].combine_chunks()
    labels = np.repeat(
        shard["label"].to_numpy(), feature_sets.value_lengths().to_numpy()
    )
    counts = np.bincount(
        labels * N_FEATURES + feature_sets.flatten().to_numpy(),
        minlength=2 * N_FEATURES,
    )
    return pa.table({"counts": [counts.astype(np.float32).tobytes()]})


def _sum_vectors(vectors: pa.ChunkedArray, length: int) -> np.ndarray:
    return sum(
        (np.frombuffer(v.as_buffer(), np.float32) for v in vectors), np.zeros(length)
    )


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    shard_counts = _collect_per_shard(examples, _count_features, "counts binary")
    neg_counts, pos_counts = _sum_vectors(
        shard_counts["counts"], 2 * N_FEATURES
    ).reshape(2, -1)
    # Smooth in proportion to the class totals so that unseen n-grams get a log ratio of 0.
    pos_fraction = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    return np.log(pos_counts / pos_fraction + 2) - np.log(
        neg_counts / (1 - pos_fraction) + 2
    )


def _run_dual_descent(
    shard: pa.Table, state: Broadcast, cost: float, sweeps: int = 2
) -> pa.Table:
    """Update one shard's dual variables, damping steps so all shards' updates can be summed."""
    ratios, weights, prev_duals = state.value
    shard = shard.sort_by("id")
    feature_sets = shard["features"].combine_chunks()
    ids = shard["id"].to_pylist()
    signs = 2.0 * shard["label"].to_numpy() - 1
    features = np.split(
        feature_sets.flatten().to_numpy(),
        np.cumsum(feature_sets.value_lengths().to_numpy())[:-1],
    )
    duals = [prev_duals.get(example_id, 0.0) for example_id in ids]
    local_weights = weights.copy()
    for _ in range(sweeps):
        for i, (active_features, sign) in enumerate(zip(features, signs)):
            values = ratios[active_features]
            values /= np.linalg.norm(values) or 1
            gradient = (
                sign * (local_weights[active_features] @ values + local_weights[-1]) - 1
            )
            dual = min(
                max(duals[i] - gradient / (NUM_SHARDS * (values @ values + 1)), 0.0),
                cost,
            )
            if dual != duals[i]:
                step, duals[i] = NUM_SHARDS * (dual - duals[i]) * sign, dual
                local_weights[active_features] += step * values
                local_weights[-1] += step
    weight_delta = ((local_weights - weights) / NUM_SHARDS).astype(np.float32).tobytes()
    loss = np.maximum(
        1 - signs * _compute_margins(feature_sets, ratios, weights), 0
    ).sum()
    return pa.table(
        {"change": [weight_delta], "ids": [ids], "duals": [duals], "loss": [loss]}
    )


def _fit_weights(
    examples: DataFrame,
    ratios: np.ndarray,
    cost: float,
    max_passes: int,
    tolerance: float,
) -> np.ndarray:
    weights, duals = np.zeros(N_FEATURES + 1), {}
    for _ in range(max_passes):
        state = examples.sparkSession.sparkContext.broadcast((ratios, weights, duals))
        updates = _collect_per_shard(
            examples, partial(_run_dual_descent, state=state, cost=cost), _STEP_SCHEMA
        )
        state.destroy()
        primal = weights @ weights / 2 + cost * updates["loss"].to_numpy().sum()
        if primal - (sum(duals.values()) - weights @ weights / 2) <= tolerance * primal:
            break
        weights = weights + _sum_vectors(updates["change"], len(weights))
        for ids, shard_duals in zip(
            updates["ids"].to_pylist(), updates["duals"].to_pylist()
        ):
            duals.update(zip(ids, shard_duals))
    return weights


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling. Pseudo-examples at margins -1 and 1 keep it finite, even with no data."""
    inputs = np.column_stack([np.r_[margins, -1, 1], np.ones(len(margins) + 2)])
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    targets = np.r_[
        np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)), 0.1, 0.9
    ]
    coefficients = np.zeros(2)
    for _ in range(25):
        predicted = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (predicted * (1 - predicted)) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (predicted - targets))
    return float(coefficients[0]), float(coefficients[1])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 20_000,
    cost: float = 1.0,
    max_passes: int = 8,
    tolerance: float = 0.05,
) -> QualityModel:
    """Fit a model on the full texts of up to ``max_examples`` rows from `sample_labelled_examples`.

    ``cost`` trades off the hinge loss against L2 regularisation. Training stops when the relative
    duality gap is within ``tolerance``, or after ``max_passes``. With no examples every text scores
    0.5, and with only one class every score is biased toward that class.
    """
    featurize_udf = make_text_udf(docs.sparkSession, ngram_sets, "array<int>")
    example_id = xxhash64("doc_id", "label")
    sample = (
        sample_labelled_examples(docs, labels, label, max_examples)
        .withColumns({"id": example_id, "shard": pmod(example_id, lit(NUM_SHARDS))})
        .repartition(NUM_SHARDS, "shard")
        .select(
            "id", "shard", "label", featurize_udf(sanitized_text()).alias("features")
        )
    )
    is_holdout = pmod("id", lit(CALIBRATION_SHARE)) == 0
    with cached(sample) as examples:
        ratios = _log_count_ratios(examples.filter(~is_holdout))
        weights = _fit_weights(
            examples.filter(~is_holdout), ratios, cost, max_passes, tolerance
        )

        def predict_margins(feature_sets: pa.Array) -> pa.Array:
            return pa.array(_compute_margins(feature_sets, ratios, weights))

        holdout = examples.filter(is_holdout).select(
            arrow_udf(predict_margins, "double")("features"), "label"
        )
        platt_coefficients = _fit_sigmoid(
            *(column.to_numpy() for column in holdout.toArrow().columns)
        )
    return QualityModel(ratios, weights, *platt_coefficients)
