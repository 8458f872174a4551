"""Tests that a merge writes only the affected keys and loses no data when interrupted."""

from pathlib import Path

import pytest

from starloom.operators.dedup import last_per_key
from starloom.sources import merge_table
from starloom.sources.manifest import Manifest
from starloom.sources.merge_table import MergeTable
from starloom.sources.tables import Table
from tests.support import (
    SimulatedFailure,
    make_df,
    count_rows_written_since,
    fail_on_call,
    list_parquet_files,
    collect_sorted,
)

STOCK_TABLE = Table(
    "layer",
    "stock",
    "",
    "id INT, version INT, shelf INT",
    lookup_keys=("id",),
    merge_key=("id",),
)
INITIAL_ROWS = [(1, 1, 1), (2, 1, 1), (3, 1, 2)]


@pytest.fixture
def stock(warehouse):
    table = MergeTable(warehouse, STOCK_TABLE)
    assert table.read().isEmpty()
    table.merge(make_df(STOCK_TABLE, INITIAL_ROWS))
    return table


def remove(stored, gone):
    return stored.join(gone, "id", "anti")


def test_merge_does_not_rewrite_existing_files(spark, warehouse, stock):
    files_before = list_parquet_files(warehouse, STOCK_TABLE)
    stock.merge(make_df(STOCK_TABLE, [(2, 2, 1), (4, 1, 3)]))
    stock.merge(make_df(STOCK_TABLE, []))
    assert count_rows_written_since(files_before, warehouse, STOCK_TABLE) == 2
    expected = [(1, 1, 1), (2, 2, 1), (3, 1, 2), (4, 1, 3)]
    assert collect_sorted(stock.read()) == expected
    assert collect_sorted(spark.table(warehouse.catalog_name(STOCK_TABLE))) == expected


def test_merge_resolves_key_conflicts_with_custom_function(stock):
    def keep_latest_version(stored, updates_df):
        return last_per_key(stored.unionByName(updates_df), ["id"], "version")

    stock.merge(
        make_df(STOCK_TABLE, [(1, 0, 1), (2, 5, 1), (2, 4, 1)]), keep_latest_version
    )
    assert collect_sorted(stock.read()) == [(1, 1, 1), (2, 5, 1), (3, 1, 2)]


def test_merge_can_delete_and_reinsert_key(stock):
    stock.merge(make_df(STOCK_TABLE, [(3, 1, 2)]), remove)
    assert collect_sorted(stock.read()) == INITIAL_ROWS[:2]
    stock.merge(make_df(STOCK_TABLE, [(3, 7, 7)]))
    assert collect_sorted(stock.read()) == [*INITIAL_ROWS[:2], (3, 7, 7)]


def test_small_deltas_are_compacted_without_rewriting_base(
    warehouse, stock, monkeypatch
):
    monkeypatch.setattr(merge_table, "MAX_DELTAS", 2)
    base_files = list_parquet_files(warehouse, STOCK_TABLE)
    stock.merge(make_df(STOCK_TABLE, [(1, 2, 1)]))
    stock.merge(make_df(STOCK_TABLE, [(3, 1, 2)]), remove)
    stock.merge(make_df(STOCK_TABLE, [(1, 3, 1)]))
    assert collect_sorted(stock.read()) == [(1, 3, 1), (2, 1, 1)]
    input_files = {
        Path(file.removeprefix("file://")) for file in stock.read().inputFiles()
    }
    assert base_files < input_files
    assert len({file.parent for file in input_files}) == 2


def test_deltas_larger_than_base_are_compacted_into_reused_directories(
    warehouse, stock
):
    for version in range(2, 6):
        stock.merge(make_df(STOCK_TABLE, [(1, version, 1), (2, version, 1)]))
    assert collect_sorted(stock.read_all_versions()) == [
        (1, 5, 1),
        (2, 5, 1),
        (3, 1, 2),
    ]
    assert (
        len({file.parent for file in list_parquet_files(warehouse, STOCK_TABLE)}) == 4
    )


def test_insert_only_deltas_are_compacted_only_above_max_deltas(
    warehouse, stock, monkeypatch
):
    monkeypatch.setattr(merge_table, "MAX_DELTAS", 2)
    files_before = list_parquet_files(warehouse, STOCK_TABLE)
    for first_id in (4, 6):
        stock.merge(
            make_df(STOCK_TABLE, [(first_id, 1, 1), (first_id + 1, 1, 1)]), added=2
        )
    assert count_rows_written_since(files_before, warehouse, STOCK_TABLE) == 4
    stock.merge(make_df(STOCK_TABLE, [(8, 1, 1)]), added=1)
    assert len({Path(file).parent for file in stock.read().inputFiles()}) == 1
    assert collect_sorted(stock.read(), "id") == [*zip(range(1, 9))]


@pytest.mark.parametrize("change", [MergeTable.merge, MergeTable.reload])
def test_write_that_fails_before_commit_never_becomes_visible(
    stock, monkeypatch, change
):
    fail_on_call(monkeypatch, Manifest, "commit")
    with pytest.raises(SimulatedFailure):
        change(stock, make_df(STOCK_TABLE, [(2, 2, 1)]))
    assert collect_sorted(stock.read()) == INITIAL_ROWS
    stock.merge(make_df(STOCK_TABLE, [(3, 2, 2)]))
    assert collect_sorted(stock.read()) == [*INITIAL_ROWS[:2], (3, 2, 2)]


def test_interrupted_merge_is_not_replayed_after_reload(stock, monkeypatch):
    fail_on_call(monkeypatch, Manifest, "commit", after=True)
    with pytest.raises(SimulatedFailure):
        stock.merge(make_df(STOCK_TABLE, [(2, 2, 1)]))
    assert collect_sorted(stock.read()) == [(1, 1, 1), (2, 2, 1), (3, 1, 2)]
    stock.reload(make_df(STOCK_TABLE, [(9, 1, 1)]))
    assert collect_sorted(stock.read()) == [(9, 1, 1)]


def test_truncated_manifest_falls_back_to_previous_version(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path / "state"))
    for value in ("first", "second", "third"):
        manifest.commit(value)
    (tmp_path / "state.1").write_text((tmp_path / "state.1").read_text()[:-3])
    assert manifest.read() == "second"
    manifest.commit("fourth")
    assert manifest.read() == "fourth"
