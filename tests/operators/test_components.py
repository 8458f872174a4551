"""Tests for connected components, checked against a set-merging reference implementation."""

import random
from itertools import pairwise

from starloom.operators import components
from tests.support import make_df


def compute_expected_roots(edges):
    node_sets = []
    for edge in edges:
        overlapping = [nodes for nodes in node_sets if nodes & set(edge)]
        node_sets = [nodes for nodes in node_sets if nodes not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return {
        node: min(nodes) for nodes in node_sets for node in nodes if node != min(nodes)
    }


def test_chain_star_and_random_edges_converge_in_few_iterations(monkeypatch):
    rng = random.Random(7)
    chain_edges = list(pairwise(rng.sample(range(1_000, 1_300), 300)))
    star_edges = [(2_999, leaf) for leaf in range(2_000, 2_200)]
    random_edges = [
        (rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(120)
    ]
    edges = chain_edges + star_edges + random_edges * 2 + [(5_000, 5_000)]

    large_star_calls = []
    original_large_star = components._large_star
    monkeypatch.setattr(
        components,
        "_large_star",
        lambda df: large_star_calls.append(df) or original_large_star(df),
    )
    actual = components.connected_components(
        make_df("a bigint, b bigint", edges)
    ).collect()

    assert sorted(map(tuple, actual)) == sorted(compute_expected_roots(edges).items())
    assert len(large_star_calls) <= 10


def test_empty_edge_list_yields_no_components():
    assert components.connected_components(make_df("a bigint, b bigint", [])).isEmpty()
