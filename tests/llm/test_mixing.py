"""Tests for per-source targets and the Pareto sampling that meets them."""

from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from starloom.llm import queries
from starloom.llm.mixing import MixConfig, mix, weights_by_name, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents,
    edge_case_documents,
)
from tests.support import collect_sorted


def make_corpus(words_by_source):
    """Build a corpus of ten-word documents with the given total word count per source."""
    sources = [
        source
        for source, word_count in words_by_source.items()
        for _ in range(word_count // 10)
    ]
    return make_documents(["word " * 10] * len(sources), source=sources)


def get_targets_by_source(plan_df):
    return dict(plan_df.select("source", "target").distinct().collect())


def assert_near_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        source_size, target = (
            sum(row["size"] for row in source_rows),
            source_rows[0].target,
        )
        assert source_rows[0].source_size == source_size
        max_doc_size = max(row["size"] for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= max_doc_size / 2
        assert {row.copies - target // max(source_size, 1) for row in source_rows} <= {
            0,
            1,
        }
    assert max(row.copies for row in rows) <= 3


def test_weights_are_assigned_in_code_point_order_with_nulls_last():
    plan_df = plan_mix(
        make_corpus({"a": 90, None: 90, "B": 90, "😀": 90, "\uff5e": 90}),
        queries.MIX_CONFIG,
    )
    assert get_targets_by_source(plan_df) == {
        "B": 50,
        "a": 100,
        "\uff5e": 150,
        "😀": 50,
        None: 100,
    }


def test_excess_from_capped_sources_is_redistributed_iteratively():
    # Source c hits its cap first. Its excess raises b from 400 to 780, above b's cap of 570.
    plan_df = plan_mix(make_corpus({"a": 1_000, "b": 190, "c": 10}), queries.MIX_CONFIG)
    assert get_targets_by_source(plan_df) == {"a": 600, "b": 570, "c": 30}
    assert_near_targets(plan_df.collect())


def test_source_without_weight_is_excluded_even_when_others_are_capped():
    plan_df = plan_mix(
        make_corpus({"a": 10, "b": 100}), MixConfig(weights_by_name({"a": 1}))
    )
    assert get_targets_by_source(plan_df) == {"a": 30, "b": 0}


def test_documents_are_sampled_by_inclusion_odds():
    def prefer_even_ids(_):
        return when(col("doc_id") % 2 == 0, 9).otherwise(1)

    config = MixConfig(weights_by_name({"a": 1}), prefer_even_ids, total_share=0.5)
    sampled_ids = [
        doc_id
        for (doc_id,) in collect_sorted(
            mix(make_corpus({"a": 40_000}), config), "doc_id"
        )
    ]
    assert len(sampled_ids) == len(set(sampled_ids)) == 2_000
    # Odds of 3 and 1/3 give an odds ratio of 9 and select half of all documents.
    assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) == pytest.approx(
        1_500, abs=60
    )


def test_sample_depends_on_seed_but_not_on_partitioning():
    docs_df = make_corpus({"a": 900, "b": 900})
    baseline = collect_sorted(mix(docs_df, queries.MIX_CONFIG))
    assert collect_sorted(mix(docs_df.repartition(5), queries.MIX_CONFIG)) == baseline
    assert collect_sorted(mix(docs_df, replace(queries.MIX_CONFIG, seed=1))) != baseline


def test_sample_corpus_sources_are_near_their_targets(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()
    assert_near_targets(rows)
    total_target = sum({row.source: row.target for row in rows}.values())
    assert total_target == pytest.approx(sum(row["size"] for row in rows))


def test_handles_edge_case_rows():
    plan_rows = plan_mix(edge_case_documents(), queries.MIX_CONFIG).collect()
    assert len(plan_rows) == len(EDGE_CASE_ROWS)
    assert [row.taken for row in plan_rows if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert_near_targets(plan_rows)
    assert_preserves_extra_columns(plan_rows, replaced=("size", "target", "copies"))
    mixed_rows = mix(edge_case_documents(), queries.MIX_CONFIG).collect()
    assert len(mixed_rows) == sum(row.copies for row in plan_rows)
    assert_preserves_extra_columns(mixed_rows)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_yields_empty_sample(texts):
    plan_df = plan_mix(make_documents(texts), queries.MIX_CONFIG)
    assert collect_sorted(plan_df, "target", "copies") == [(0, 0)] * len(texts)
