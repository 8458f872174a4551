"""Tests that check the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from starloom.llm import queries
from starloom.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_similar_pairs,
    assign_similarity_clusters,
)
from starloom.llm.minhash import Banding
from tests.llm.corpus import (
    LONG_TEXT,
    assert_preserves_extra_columns,
    make_documents,
    edge_case_documents,
    prose,
    statement,
)
from tests.support import assert_same_result, collect_sorted


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_numbered_text(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


# A large cluster of near-duplicates, a transitive chain with dissimilar endpoints, texts that
# only share a passage, and unrelated texts.
TEXTS = [
    *(
        apply_random_edits(prose("crowd", 200), seed, 1 + seed % 4)
        for seed in range(60)
    ),
    *(make_numbered_text(start, start + 100) for start in range(0, 100, 9)),
    *(f"{prose('passage', 80)} {prose(seed, 15)}" for seed in range(15)),
    *(prose(seed) for seed in range(100, 110)),
]


@pytest.fixture(scope="module")
def all_links():
    ngrams = [set(zip(*(text.lower().split()[i:] for i in range(5)))) for text in TEXTS]
    pairs = combinations(enumerate(ngrams), 2)
    scored_pairs = (
        (i, j, len(left & right) / len(left | right)) for (i, left), (j, right) in pairs
    )
    return [link for link in scored_pairs if link[2] >= 0.8]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_banding_meets_target_recall_with_minimum_bands(threshold):
    banding = Banding.for_recall(threshold, 0.9999, 128)
    assert banding.bands * banding.rows <= 128
    assert Banding(banding.bands - 1, banding.rows).recall(threshold) < 0.9999
    assert banding.recall(threshold) >= 0.9999


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.01, 0.9999, 128)


@pytest.mark.parametrize("block_texts", [512, 7])
def test_pairs_match_brute_force_regardless_of_block_size(all_links, block_texts):
    pairs_df, _ = find_similar_pairs(
        make_documents(TEXTS), JaccardJoinConfig(block_texts=block_texts)
    )
    assert collect_sorted(pairs_df) == all_links


def test_clusters_and_link_counts_match_brute_force(all_links):
    cluster_ids = list(range(len(TEXTS)))
    for left, right, _ in all_links:
        min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
        cluster_ids = [
            min_id if cluster_id == max_id else cluster_id for cluster_id in cluster_ids
        ]
    expected = [
        (
            doc_id,
            cluster_id,
            cluster_ids.count(cluster_id),
            sum(doc_id in link[:2] for link in all_links),
        )
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    assert (
        collect_sorted(
            assign_similarity_clusters(
                make_documents(TEXTS), JaccardJoinConfig(block_texts=16)
            )
        )
        == expected
    )
    assert collect_sorted(drop_near_duplicates(make_documents(TEXTS)), "doc_id") == [
        *zip(sorted(set(cluster_ids)))
    ]


def test_threshold_is_inclusive_and_exact_duplicates_are_members_not_pairs():
    texts = [
        make_numbered_text(0, 14),
        make_numbered_text(0, 12),
        make_numbered_text(0, 11),
        make_numbered_text(0, 14).upper() + "\n",
    ]
    pairs_df, members_df = find_similar_pairs(make_documents(texts))
    assert collect_sorted(pairs_df) == [(0, 1, 0.8), (1, 2, 0.875)]
    assert collect_sorted(members_df) == [(0, 0), (1, 1), (2, 2), (3, 0)]


def test_long_texts_are_compared_without_truncation():
    half_overlap_text = LONG_TEXT[: len(LONG_TEXT) // 2] + prose("other half", 75_000)
    clusters_df = assign_similarity_clusters(
        make_documents(
            [LONG_TEXT, apply_random_edits(LONG_TEXT, 0, 100), half_overlap_text]
        )
    )
    assert collect_sorted(clusters_df) == [(0, 0, 2, 1), (1, 0, 2, 1), (2, 2, 1, 0)]


def test_query_link_counts_match_reference_sql(spark, duck, data_dir):
    expected = duck.sql(statement("ngram_links")).to_arrow_table()
    assert_same_result(
        queries.near_copies(spark, data_dir).select("doc_id", "n_links"), expected
    )


def test_handles_edge_case_documents():
    assert collect_sorted(assign_similarity_clusters(edge_case_documents())) == [
        *[(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2)],
        *[(4, 4, 1, 0), (4, 4, 2, 1), (4, 4, 2, 1)],
        *[(doc_id, doc_id, 1, 0) for doc_id in (5, 6, 7, None, None)],
    ]
    deduplicated_df = drop_near_duplicates(edge_case_documents())
    assert collect_sorted(deduplicated_df, "doc_id") == [
        *zip([1, 4, 4, 5, 6, 7, None, None])
    ]
    assert_preserves_extra_columns(deduplicated_df.collect())


def test_empty_input_returns_no_rows():
    assert assign_similarity_clusters(make_documents([])).isEmpty()
