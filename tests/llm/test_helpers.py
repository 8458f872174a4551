"""Tests for the helpers shared by the corpus operators."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from starloom.llm.characters import SpanHasher
from starloom.llm.expressions import literal_map, map_get
from starloom.llm.sieve import split_by_bloom_filter
from starloom.llm.tables import DOCUMENTS, LABELS
from starloom.llm.training import is_held_out, sample_labelled_examples
from starloom.llm.workers import iter_chunks, make_text_udf, sanitized_text
from tests.llm.corpus import make_documents, make_labels_df
from tests.support import make_df, listed, get_physical_plan, collect_sorted


def test_literal_map_finds_all_keys_and_returns_null_for_missing_keys():
    entries = {f"é{i}": i for i in range(500)} | {"": -1}
    keys_df = make_df("key string", zip([*entries, "absent", None]))
    result_df = keys_df.select(map_get(literal_map(entries, "int"), col("key")))
    assert listed(result_df) == [*zip([*entries.values(), None, None])]


def test_bloom_filter_split_preserves_rows_without_false_negatives_or_text_shuffle(
    spark,
):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS doc_id", "string(id) AS text")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("doc_id IS NULL OR doc_id % 10 = 0"), "doc_id"
    )
    assert candidates_df.count() + unmatched_df.count() == 20_000
    assert unmatched_df.filter("doc_id IS NULL OR doc_id % 10 = 0").isEmpty()
    assert candidates_df.count() < 2_020
    assert (
        "Exchange"
        not in get_physical_plan(candidates_df).partition("BroadcastExchange")[0]
    )


def test_chunks_respect_size_and_row_limits_and_isolate_oversized_text():
    texts = pa.array(["a", "b", "c", "d", "long text", "", "e"])
    assert [(c.start, c.stop) for c in iter_chunks(texts, 5, 3)] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 7),
    ]


def test_invalid_utf8_reaches_udf_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    identity_udf = make_text_udf(
        spark, lambda texts: pa.array(texts.to_pylist()), "string"
    )
    assert listed(invalid_df.select(identity_udf(sanitized_text()))) == [("a\ufffd",)]


def test_equal_spans_have_equal_hashes_at_any_offset():
    hasher = SpanHasher(np.array([1, 2, 0, 1, 2, 2, 1], np.uint8))
    first, second, swapped, longer = hasher(
        np.array([0, 3, 5, 0]), np.array([2, 5, 7, 3])
    )
    assert first == second
    assert len({first, swapped, longer}) == 3


def test_holdout_split_uses_crc32_of_doc_id():
    ids = [-5, 0, 1, 2, 3, 2**62, None]
    flags_df = make_df("doc_id bigint", zip(ids)).select(is_held_out(3, 1))
    assert listed(flags_df) == [
        (n is not None and zlib.crc32(b"%d" % n) % 3 == 1,) for n in ids
    ]


def test_sample_excludes_invalid_and_conflicting_labels():
    docs_df = make_df(DOCUMENTS, [(n, "b") for n in (None, 1, 2, 3, 4)] + [(1, "a")])
    labels_df = make_df(
        LABELS, [(None, 1), (1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (9, 1)]
    )
    assert listed(sample_labelled_examples(docs_df, labels_df, "quality", 10)) == [
        (1, "a", 1)
    ]


def test_sample_is_bounded_and_independent_of_partitioning():
    docs_df = make_documents(["text"] * 50)
    labels_df = make_labels_df("toxic", [0, 1] * 25)
    sample = collect_sorted(sample_labelled_examples(docs_df, labels_df, "toxic", 7))
    assert len(sample) == 7
    assert (
        collect_sorted(
            sample_labelled_examples(
                docs_df.repartition(3), labels_df.coalesce(1), "toxic", 7
            )
        )
        == sample
    )
