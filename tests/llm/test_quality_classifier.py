"""Tests for the quality classifier's features, convergence and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import quality_classifier, queries
from starloom.llm.quality_classifier import N_FEATURES, fit_quality_model, ngram_sets
from starloom.llm.tables import LABELS
from starloom.sources.tables import InputFolder
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    make_documents,
    make_labels_df,
    edge_case_documents,
    prose,
)
from tests.support import listed


def junk(seed):
    variants = (
        prose(seed).replace(" ", " | "),
        prose(seed).upper(),
        f"word{seed} " * 80,
    )
    return variants[seed % 3]


@pytest.fixture(scope="module")
def model():
    labels = [int(seed % 4 > 0) for seed in range(200)]
    texts = [
        prose(seed) if is_good else junk(seed) for seed, is_good in enumerate(labels)
    ]
    return fit_quality_model(make_documents(texts), make_labels_df("quality", labels))


def test_features_are_binary_and_do_not_cross_document_boundaries():
    texts = ["a b a b a", "a b a b a b a b", "", "a", "a b!"]
    feature_sets = ngram_sets(pa.array(texts)).to_pylist()
    assert feature_sets == [
        ngram_sets(pa.array([text])).to_pylist()[0] for text in texts
    ]
    assert feature_sets[0] == feature_sets[1]
    assert list(map(len, feature_sets)) == [7, 7, 0, 2, 10]


def test_sharded_training_converges_to_hinge_loss_optimum(spark):
    rng = np.random.default_rng(0)
    feature_mask = rng.random((40, 6)) < 0.5
    labels = rng.choice([-1, 1], 40)
    feature_mask[:, 0], feature_mask[:, 1] = True, (labels > 0) ^ (rng.random(40) < 0.2)
    rows = [
        (
            i,
            i % quality_classifier.NUM_SHARDS,
            int(labels[i] > 0),
            np.flatnonzero(feature_mask[i]).tolist(),
        )
        for i in range(40)
    ]
    train_df = spark.createDataFrame(
        rows, "id bigint, shard int, label int, features array<int>"
    )
    ratios = np.ones(N_FEATURES)
    fitted_weights = quality_classifier._fit_weights(
        train_df.coalesce(1), ratios, 0.1, 60, 0.01
    )

    inputs = np.column_stack(
        [feature_mask / np.linalg.norm(feature_mask, axis=1)[:, None], np.ones(40)]
    )
    signed_inputs = inputs * labels[:, None]
    duals = np.zeros(40)
    for _ in range(5_000):
        duals = np.clip(
            duals + 0.01 * (1 - signed_inputs @ (signed_inputs.T @ duals)), 0, 0.1
        )

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.1 * np.maximum(1 - signed_inputs @ weights, 0).sum()
        )

    optimum = objective(signed_inputs.T @ duals)
    assert objective(fitted_weights[[*range(6), -1]]) == pytest.approx(
        optimum, rel=0.011
    )


def test_unseen_junk_scores_low_and_unseen_prose_scores_high(model):
    texts = [*map(junk, range(500, 515)), *map(prose, range(500, 515))]
    scores = [score for (score,) in listed(model.score(make_documents(texts)), "score")]
    assert max(scores[:15]) < 0.3 < 0.7 < min(scores[15:])


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    labels_df = InputFolder(spark, data_dir).read(LABELS).dropna(subset="quality")
    held_out_df = queries.quality_scores(spark, data_dir).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95


def test_handles_edge_case_rows():
    fitted_model = fit_quality_model(
        edge_case_documents(),
        make_labels_df("quality", [0, 0, 0, 0, 1, 0, 1, 0]),
        max_passes=2,
    )
    rows = fitted_model.score(edge_case_documents()).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[0].score == rows[1].score
    assert_preserves_extra_columns(rows)


def test_handles_no_labels_single_class_and_empty_input(model):
    docs_df = make_documents(map(prose, range(12)))
    assert fit_quality_model(docs_df, make_labels_df("quality", [])).score(
        docs_df
    ).first().score == pytest.approx(0.5)
    assert (
        fit_quality_model(docs_df, make_labels_df("quality", [1] * 10))
        .score(docs_df)
        .filter("score < 0.6")
        .isEmpty()
    )
    assert model.score(make_documents([])).isEmpty()
