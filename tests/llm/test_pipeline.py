"""Tests for each stage of the corpus pipeline. The toxic texts are synthetic test data."""

import pytest

import corpus_pipeline
from starloom.llm.tables import DOCUMENTS, LABELS
from starloom.sources.scratch import materialize
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    make_documents,
    make_labels_df,
    edge_case_documents,
    prose,
)
from tests.support import collect_sorted

CLEAN_TEXTS = [prose(seed) for seed in range(60)]
TOXIC_TEXTS = [
    f"{prose(seed)} you stupid idiot, worthless moron" for seed in range(60, 80)
]
EXACT_DUPLICATES = [CLEAN_TEXTS[0], f" {CLEAN_TEXTS[1]}\n"]
NEAR_DUPLICATES = [f"{CLEAN_TEXTS[2]} more", f"more {CLEAN_TEXTS[2]}"]


def write_corpus(corpus_dir, docs_df, labels_df):
    docs_df.write.parquet(str(corpus_dir / f"{DOCUMENTS.name}.parquet"))
    labels_df.write.parquet(str(corpus_dir / f"{LABELS.name}.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    docs_df = make_documents(
        CLEAN_TEXTS + TOXIC_TEXTS + EXACT_DUPLICATES + NEAR_DUPLICATES,
        source=["a", "b", "c"] * 28,
    )
    labels_df = make_labels_df("toxic", [0] * 60 + [1] * 15)
    return write_corpus(tmp_path_factory.mktemp("corpus"), docs_df, labels_df)


def run_pipeline_stages(spark, docs_df, corpus_dir):
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        stage_outputs.append(docs_df)
    return stage_outputs


def ids(rows):
    return [doc_id for (doc_id,) in collect_sorted(rows, "doc_id")]


def test_stage_outputs_are_correct_and_match_end_to_end_run(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filtered_dfs, encoded_df = run_pipeline_stages(spark, docs_df, folder)
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = map(ids, filtered_dfs)
    assert non_toxic_ids == [*range(60), 80, 81, 82, 83]
    assert exact_dedup_ids == [0, *range(2, 60), 81, 82, 83]
    assert near_dedup_ids == [0, *range(2, 60), 81]
    assert collect_sorted(filtered_dfs[-1].groupBy("source").count()) == [
        ("a", 10),
        ("b", 20),
        ("c", 30),
    ]
    assert ids(encoded_df.filter("round_trip AND n_tokens > 0")) == mixed_ids
    assert collect_sorted(corpus_pipeline.run(spark, folder)) == collect_sorted(
        encoded_df
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_edge_case_rows(spark, folder, stage):
    rows = stage(spark, edge_case_documents().coalesce(2), folder).collect()
    assert None in [row.doc_id for row in rows]
    assert_preserves_extra_columns(rows)


def test_empty_corpus_yields_empty_result(spark, tmp_path):
    empty_corpus_dir = write_corpus(
        tmp_path, make_documents([]), make_labels_df("toxic", [])
    )
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
