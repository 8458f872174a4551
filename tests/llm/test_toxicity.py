"""Tests for toxicity features and held-out accuracy. The toxic texts are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.tables import LABELS
from starloom.llm.toxicity import fit_toxicity_model
from starloom.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    features_of,
    to_whole_word_terms,
)
from starloom.sources.tables import InputFolder
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    make_documents,
    make_labels_df,
    edge_case_documents,
    prose,
)
from tests.support import listed, get_physical_plan

SLURS = ["grobnak", "grobnakel", "zwurf", "zwurfig", "idiot"]


def make_toxic_text(seed, slurs=SLURS):
    rng = random.Random(seed)
    words = prose(seed, 60 + seed % 90).split()
    for _ in range(len(words) // 20):
        words.insert(rng.randrange(len(words)), rng.choice(slurs))
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    labels = [int(seed % 5 == 0) for seed in range(300)]
    texts = [
        make_toxic_text(seed) if is_toxic else prose(seed, 60 + seed % 90)
        for seed, is_toxic in enumerate(labels)
    ]
    return fit_toxicity_model(make_documents(texts), make_labels_df("toxic", labels))


def extract_feature_dicts(*texts):
    vectors = features_of(
        pa.array(texts), Lexicon(to_whole_word_terms("idiot"), np.array([0.7]))
    )
    return [dict(zip(FEATURES, vector)) for vector in vectors.to_pylist()]


def test_features_match_hand_computed_values():
    (features,) = extract_feature_dicts("YOU are an 1d!0t id!0t, sooo!")
    assert features == {
        **{f"lexicon_density_{threshold}": 1 / 6 for threshold in (0.45, 0.65)},
        **{f"lexicon_hits_{threshold}": 1 for threshold in (0.45, 0.65)},
        "lexicon_density_0.85": 0,
        "lexicon_hits_0.85": 0,
        "insult_density": 1 / 6,
        "second_person_density": 1 / 6,
        "addressed_density": 1 / 6,
        "second_person_proximity": 1 / 5,
        "capital_rate": 3 / 17,
        "punctuation_rate": 4 / 30,
        "exclamation_rate": 3 / 6,
        "stand_in_rate": 4 / 6,
        "stretched_letter_rate": 1 / 6,
    }


def test_features_do_not_cross_document_boundaries():
    texts = ["it is you", "idiot", "", "you"]
    assert extract_feature_dicts(*texts) == [
        extract_feature_dicts(text)[0] for text in texts
    ]
    assert set(extract_feature_dicts("")[0].values()) == {0}


def test_separates_unseen_inflected_and_obfuscated_toxic_texts_from_clean_texts(model):
    toxic_texts = [make_toxic_text(seed) for seed in range(1_000, 1_020)]
    toxic_texts += [make_toxic_text(1, ["grobnakish"]), make_toxic_text(2, ["GR0BN@K"])]
    clean_texts = [prose(seed, seed - 1_095) for seed in range(1_100, 1_200)]
    scored_df = model.score(make_documents(toxic_texts + clean_texts))
    assert [score >= 0.7 for (score,) in listed(scored_df, "score")] == [True] * 22 + [
        False
    ] * 100
    assert "Exchange" not in get_physical_plan(scored_df)


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    labels_df = InputFolder(spark, data_dir).read(LABELS).dropna(subset="toxic")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.93


def test_handles_edge_case_rows(model):
    rows = model.score(edge_case_documents()).collect()
    assert all(0 <= row.score < 0.7 for row in rows)
    assert rows[0].score == rows[1].score
    assert_preserves_extra_columns(rows)
    non_toxic_df = model.drop_toxic(
        edge_case_documents().withColumnRenamed("n_chars", "score"), 0.7
    )
    assert [row.score for row in non_toxic_df.collect()] == [
        row.n_chars for row in rows
    ]


def test_fits_model_on_edge_case_rows():
    fitted_model = fit_toxicity_model(
        edge_case_documents(), make_labels_df("toxic", [0, 1] * 4), n_trees=2
    )
    assert all(
        0 <= row.score <= 1
        for row in fitted_model.score(edge_case_documents()).collect()
    )


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([0, 0], 0.25)])
def test_falls_back_to_base_rate_when_a_class_is_missing(model, known, score):
    docs_df = make_documents(["a", "b"])
    assert (
        listed(
            fit_toxicity_model(docs_df, make_labels_df("toxic", known)).score(docs_df),
            "score",
        )
        == [(score,)] * 2
    )
    assert model.score(make_documents([])).isEmpty()
