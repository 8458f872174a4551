"""Tests for the quality rules: text counts, distribution distances and filtering of synthetic junk."""

import random
import unicodedata
from collections import Counter
from math import log2, sqrt

import duckdb
import pytest

from starloom.llm import queries
from starloom.llm.quality_rules import (
    LanguageReference,
    fit_references,
    apply_quality_rules,
)
from tests.llm.corpus import (
    STOP_WORDS,
    assert_preserves_extra_columns,
    make_documents,
    edge_case_documents,
    prose,
    statement,
)
from tests.support import assert_same_result, listed, get_physical_plan

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


@pytest.fixture(scope="module")
def references():
    langs = ["en", "de"] * 10
    texts = [prose(seed, 300, lang) for seed, lang in enumerate(langs)]
    return fit_references(
        make_documents([*texts, "spam " * 9_000], lang=[*langs, "en"]), n_words=6
    )


def jensen_shannon_distance(p, q):
    mixture = [(a + b) / 2 for a, b in zip(p, q)]
    return sqrt(
        sum(x * log2(x / m) for dist in (p, q) for x, m in zip(dist, mixture) if x) / 2
    )


def test_counts_match_reference_sql_without_python_udfs_or_shuffle(
    spark, duck, data_dir
):
    result_df = queries.quality_verdicts(spark, data_dir)
    assert_same_result(
        result_df.select(COUNT_COLUMNS),
        duck.sql(statement("text_counts")).to_arrow_table(),
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_counts_match_reference_sql_for_overlapping_repeats_and_unusual_whitespace():
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a\n", "b\t", "😀<\r\n", " \n", "\x0b", "c\u00a0"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(4, 9)], k=i % 90))
        for i in range(300)
    ]
    docs_df = make_documents([*texts, None, "a " * 8, "a " * 9])
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.toArrow())
        expected = conn.sql(statement("text_counts")).to_arrow_table()
    assert_same_result(apply_quality_rules(docs_df, []).select(COUNT_COLUMNS), expected)


def test_word_repeated_in_one_document_is_not_a_common_word(references):
    common_words = {reference.lang: set(reference.words) for reference in references}
    assert common_words == {lang: set(STOP_WORDS[lang]) for lang in ("de", "en")}


def test_short_and_repetitive_texts_contribute_to_common_words():
    texts = ["a b c d e f g h i j k l", "a b c x y z " * 100, "der die das"]
    de, en = fit_references(make_documents(texts, lang=["en", "en", "de"]), min_texts=1)
    assert de.words == pytest.approx(dict.fromkeys(["der", "die", "das"], 1 / 3))
    # The varied text has weight 12 (its word count); the repetitive one has weight (6 / 3)^2 = 4.
    expected = {"a": (1 + 4 / 6) / 16, "d": 1 / 16, "x": 4 / 6 / 16}
    assert {word: en.words[word] for word in expected} == pytest.approx(
        expected, rel=1e-3
    )


def test_distances_match_jensen_shannon_formula():
    text = "The cat and the dög, #12 € the"
    reference = LanguageReference(
        "en", [0.2, 0, 0.05, 0.05, 0.1, 0, 0.6], {"the": 0.1, "of": 0.2}
    )
    class_counts = Counter(
        "#" if char == "#" else unicodedata.category(char) for char in text
    )
    class_freqs = [
        class_counts[char_class] / len(text)
        for char_class in ("Zs", "#", "Lu", "Nd", "Po", "Sc", "Ll")
    ]
    row = apply_quality_rules(make_documents([text]), [reference]).first()
    assert row.class_distance == pytest.approx(
        jensen_shannon_distance(class_freqs, reference.classes)
    )
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance([2 / 8, 0, 6 / 8], [0.1, 0.2, 0.7])
    )


def test_distance_rules_reject_junk_but_keep_prose_and_short_texts(references):
    rare_words = [word for word in prose("rare", 400).split() if len(word) > 4]
    cases = {
        prose("new", 300): True,
        prose("neu", 25, "de"): True,
        " ".join(rare_words[:30]): True,
        " ".join(rare_words): False,
        prose("markup", 300).replace(" ", " <#> "): False,
        prose("shouting", 300).upper(): False,
    }
    result_df = apply_quality_rules(make_documents(cases), references)
    assert listed(result_df, "base_failed", "kept") == [
        (False, is_kept) for is_kept in cases.values()
    ]
    assert listed(result_df, "reference_lang")[:2] == [("en",), ("de",)]


def test_handles_edge_case_rows(references):
    rows = apply_quality_rules(edge_case_documents(), references).collect()
    assert [row.doc_id for row in rows if not row.kept] == [1, 2, 3, 5, 7]
    assert {(row.n_words, row.word_chars, row.word_distance) for row in rows[:3]} == {
        (0, 0, None)
    }
    assert_preserves_extra_columns(rows)
    fitted_references = fit_references(edge_case_documents(), min_texts=1)
    assert [reference.lang for reference in fitted_references] == ["de", "en", "und"]


def test_empty_input_yields_no_references_and_falls_back_to_count_rules():
    assert fit_references(make_documents([])) == []
    assert apply_quality_rules(make_documents([]), []).isEmpty()
    assert listed(
        apply_quality_rules(make_documents([prose(0).upper(), "short"]), []), "kept"
    ) == [(True,), (False,)]
