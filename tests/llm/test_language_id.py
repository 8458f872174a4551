"""Tests for language profiles against a reference implementation, and for held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.characters import CharacterBatch
from starloom.llm.language_id import (
    sum_trigram_vectors,
    fit_language_profiles,
    generate_letter_vectors,
)
from starloom.llm.tables import DOCUMENTS
from starloom.sources.tables import InputFolder
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    make_documents,
    edge_case_documents,
    prose,
)
from tests.support import listed

LANGS = ["en", "de", "ru"] * 5
TRAINING_TEXTS = [prose(seed, lang=lang) for seed, lang in enumerate(LANGS)]


@pytest.fixture(scope="module")
def profiles():
    return fit_language_profiles(make_documents(TRAINING_TEXTS, lang=LANGS))


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    def build_rotated_vector(letter, rotations):
        packed = generate_letter_vectors(np.array([ord(letter)]), 256)
        return np.roll(
            1 - 2 * np.unpackbits(packed.view(np.uint8)).astype(int), 64 * rotations
        )

    def build_reference_profile(padded_text):
        trigrams = Counter(zip(padded_text, padded_text[1:], padded_text[2:]))
        trigram_vectors = (
            round(count**0.5)
            * build_rotated_vector(first, 2)
            * build_rotated_vector(second, 1)
            * build_rotated_vector(third, 0)
            for (first, second, third), count in trigrams.items()
        )
        return sum(trigram_vectors, np.zeros(256))

    long_text = " ".join(TRAINING_TEXTS).lower().replace(".", "")
    actual = sum_trigram_vectors(
        CharacterBatch(pa.array(["  Öl, öl 12 öl!", "", "a", long_text])),
        np.arange(4),
        256,
    )
    assert (
        actual
        == [
            build_reference_profile(text)
            for text in (" öl öl öl ", "", " a ", f" {long_text} ")
        ]
    ).all()


def test_identifies_short_unseen_texts_regardless_of_lang_label(profiles):
    texts = [prose(100 + seed, 8, lang) for seed, lang in enumerate(LANGS)]
    predictions_df = profiles.identify(make_documents(texts, lang=["xx"] * len(texts)))
    assert listed(predictions_df, "lang_pred") == [*zip(LANGS)]


def test_prediction_uses_full_text_not_just_prefix(profiles):
    text = f"{prose(0, 2_000, 'de')} {prose(0, 60_000)}"
    assert profiles.identify(make_documents([text])).first().lang_pred == "en"


def test_prototypes_are_independent_of_partitioning(profiles):
    refitted = fit_language_profiles(
        make_documents(TRAINING_TEXTS, lang=LANGS).repartition(4)
    )
    assert (refitted.prototypes == profiles.prototypes).all()


def test_ties_resolve_to_first_language_alphabetically():
    docs_df = make_documents(["same", "same"], lang=["b", "a"])
    predictions_df = fit_language_profiles(docs_df).identify(docs_df)
    assert listed(predictions_df, "lang_pred", "score") == [("a", 1)] * 2


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    labelled_df = (
        InputFolder(spark, data_dir).read(DOCUMENTS).dropna(subset=["text", "lang"])
    )
    held_out_df = (
        queries.predicted_languages(spark, data_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert (
        np.mean(
            [
                predicted == label
                for predicted, label in listed(held_out_df, "lang_pred", "lang")
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize("texts", [[None], ["", "12 + 3 = 😀", "\u0301", "Ⅷ"]])
def test_text_without_letters_is_undetermined(profiles, texts):
    predictions = listed(profiles.identify(make_documents(texts)), "lang_pred", "score")
    assert predictions == [("und", 0)] * len(texts)


def test_handles_edge_case_documents():
    rows = (
        fit_language_profiles(edge_case_documents())
        .identify(edge_case_documents())
        .collect()
    )
    assert [row.doc_id for row in rows if row.lang_pred not in ("de", "en")] == [
        1,
        2,
        3,
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert_preserves_extra_columns(rows)


def test_empty_training_set_predicts_undetermined(profiles):
    untrained = fit_language_profiles(make_documents([]))
    assert listed(
        untrained.identify(make_documents(["text"])), "lang_pred", "score"
    ) == [("und", 0)]
    assert profiles.identify(make_documents([])).isEmpty()
