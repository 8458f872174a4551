"""Tests for customer lifetime summaries, identity resolution and customer master upserts."""

import pytest

from starloom.plans.commerce import customers, tables
from starloom.sources.manifest import Manifest
from starloom.sources.merge_table import MergeTable
from tests.commerce.rows import customer
from tests.support import (
    SimulatedFailure,
    make_df,
    count_rows_written_since,
    fail_on_call,
    list_parquet_files,
    collect_sorted,
)


def test_streaks_span_year_boundary_and_ties_share_rank():
    purchases = [
        (1, day, 10) for day in ("2022-11-30", "2022-12-01", "2022-12-09", "2023-01-31")
    ]
    purchases += [(1, "2023-03-01"), (2, "2023-01-01", 40)]
    purchases += [(3, "2023-01-01", -1), (9, "2023-01-01", 99)]
    summary_df = customers.lifetime_summary(
        make_df(tables.CUSTOMERS, map(customer, [1, 1, 2, 3, 4])),
        make_df(
            "customer_id bigint, order_date date, net_revenue decimal(18,2)", purchases
        ),
    )
    assert collect_sorted(summary_df) == [
        (1, 5, "2022-11-30", "2023-03-01", 40, 3, 1),
        (2, 1, "2023-01-01", "2023-01-01", 40, 1, 1),
        (3, 1, "2023-01-01", "2023-01-01", -1, 1, 3),
        (4, 0, None, None, None, 0, None),
    ]


def test_identity_resolution_links_historical_emails_and_ignores_invalid_ones():
    # Synthetic email addresses.
    history = [
        (5, "a@x.example"),
        (3, " A@X.example"),
        (3, "b@x.example"),
        (4, "b@x.example"),
    ]
    history += [(1, "none"), (2, "none"), (2, None), (6, None)]
    history += [(7, "c@x.example"), (7, "C@x.example")]
    exports_df = make_df(
        tables.CUSTOMERS,
        [customer(customer_id, email=email) for customer_id, email in history],
    )
    assert collect_sorted(customers.resolve_identities(exports_df)) == [
        *[(1, 1, 1), (2, 2, 1)],
        *[(3, 3, 3), (4, 3, 3), (5, 3, 3)],
        *[(6, 6, 1), (7, 7, 1)],
    ]


def test_surrogate_keys_are_stable_across_late_replayed_and_failed_batches(
    warehouse, monkeypatch
):
    master = MergeTable(warehouse, tables.CUSTOMER_MASTER)
    batches = [
        [customer(7, "2024-02-01", city="Old"), customer(8, city="Same")],
        [customer(7, "2024-03-01"), customer(1, city="New"), customer(1, city="New")],
        [customer(7, "2024-01-01", city="Late"), customer(2)],
    ]
    assigned_keys = {}

    def upsert_and_check_keys(batch_index):
        customers.upsert_customer_exports(
            warehouse, make_df(tables.CUSTOMERS, batches[batch_index])
        )
        current_keys = dict(
            master.read().select("customer_id", "customer_key").collect()
        )
        assert assigned_keys.items() <= current_keys.items()
        assigned_keys.update(current_keys)

    upsert_and_check_keys(0)
    fail_on_call(monkeypatch, Manifest, "commit")
    with pytest.raises(SimulatedFailure):
        upsert_and_check_keys(1)
    for batch_index in (2, 1, 0):
        upsert_and_check_keys(batch_index)

    assert sorted(assigned_keys.values()) == [1, 2, 3, 4]
    columns = ("customer_id", "city", "month(exported_at)", "month(first_exported_at)")
    assert collect_sorted(master.read().selectExpr(*columns)) == [
        (1, "New", 1, 1),
        (2, None, 1, 1),
        (7, None, 3, 1),
        (8, "Same", 1, 1),
    ]


def test_upsert_writes_only_batch_rows(warehouse):
    customers.upsert_customer_exports(
        warehouse, make_df(tables.CUSTOMERS, map(customer, range(2_000)))
    )
    files_before = list_parquet_files(warehouse, tables.CUSTOMER_MASTER)
    updates = [
        customer(customer_id, "2024-02-01", city="New")
        for customer_id in range(0, 2_500, 25)
    ]
    customers.upsert_customer_exports(warehouse, make_df(tables.CUSTOMERS, updates))
    assert (
        count_rows_written_since(files_before, warehouse, tables.CUSTOMER_MASTER) == 100
    )
    assert MergeTable(warehouse, tables.CUSTOMER_MASTER).read().count() == 2_020
