"""Tests for ranks, quartiles and outlier capping, checked against in-memory reference results."""

from decimal import Decimal
from statistics import quantiles

from hypothesis import example, given, settings
from hypothesis import strategies as st

from starloom.operators.order_statistics import (
    QUARTILES,
    cap_outliers,
    exact_quantiles,
    rank_descending,
)
from tests.support import make_df, collect_sorted

# Positive and negative amounts of any magnitude, with many ties and many values in the same bucket.
CENTS = (
    st.integers(-3, 3) | st.integers(10**9, 10**9 + 5) | st.integers(-(10**17), 10**17)
)
AMOUNTS = st.lists(
    CENTS.map(lambda cents: Decimal(cents) / 100), min_size=2, max_size=60
)


def make_amounts_df(values):
    return make_df("x decimal(18,2)", zip([*values, None]))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(AMOUNTS)
@example([Decimal(n) for n in range(5)])
def test_quartiles_are_interpolated_exactly(values):
    q1, _, q3 = quantiles(values, method="inclusive")
    assert exact_quantiles(make_amounts_df(values), "x", QUARTILES) == [q1, q3]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(AMOUNTS)
def test_rank_is_one_plus_count_of_greater_values(values):
    ranks = dict(rank_descending(make_amounts_df(values), "x", "rank").collect())
    assert ranks == {None: None} | {
        x: 1 + sum(other > x for other in values) for x in values
    }


def test_caps_outliers_and_preserves_nulls():
    capped_df = cap_outliers(make_amounts_df([1, 2, 3, 4, 5, 100]), "x", "capped")
    assert collect_sorted(capped_df)[-3:] == [(5, False), (8.5, True), (None, False)]


def test_does_not_cap_with_too_few_values():
    assert collect_sorted(cap_outliers(make_amounts_df([7]), "x", "capped")) == [
        (7, False),
        (None, False),
    ]
    assert collect_sorted(cap_outliers(make_amounts_df([]), "x", "capped")) == [
        (None, False)
    ]
