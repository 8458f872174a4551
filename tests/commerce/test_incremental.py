"""Tests for idempotent, out-of-order batch loads of order headers and lines into a star schema."""

import pytest

from starloom import cli
from starloom.plans.commerce import incremental, jobs, star
from starloom.plans.commerce.incremental import MERGED_FACTS, CurrentStar, load_batch
from starloom.plans.commerce.tables import FACT_ORDERS, FACT_SALES, ORDER_ITEMS, ORDERS
from starloom.sources.merge_table import MergeTable
from starloom.sources.warehouse import IncompleteTableError
from tests.commerce.rows import SMALL_SHOP, make_order_line, order
from tests.support import (
    SimulatedFailure,
    make_df,
    count_rows_written_since,
    fail_on_call,
    list_parquet_files,
    collect_sorted,
)


def test_late_arriving_headers_and_lines_join_with_stable_keys_after_retry(
    warehouse, monkeypatch
):
    def read_sales_keys():
        return collect_sorted(
            CurrentStar(warehouse).read(FACT_SALES), "sales_key", "order_date_key"
        )

    incremental.initialize_star(star.Shop(SMALL_SHOP), warehouse)
    load_batch(
        warehouse,
        "early",
        items=make_df(ORDER_ITEMS, [make_order_line(20), make_order_line(20)]),
    )
    assert read_sales_keys() == [(1, None), (2, None)]

    late_batch = make_df(ORDERS, [order(20), order(20)]), make_df(
        ORDER_ITEMS, [make_order_line(20, quantity=3)]
    )
    fail_on_call(monkeypatch, MergeTable, "merge", call=2)
    with pytest.raises(SimulatedFailure):
        load_batch(warehouse, "late", *late_batch)
    with pytest.raises(IncompleteTableError, match="late"):
        read_sales_keys()
    load_batch(warehouse, "late", *late_batch)
    assert read_sales_keys() == [(1, 20230301), (2, 20230301), (3, 20230301)]
    orders_df = CurrentStar(warehouse).read(FACT_ORDERS)
    assert collect_sorted(
        orders_df, "order_fact_key", "num_line_items", "net_revenue"
    ) == [(1, 3, 50)]


def test_batch_writes_only_its_own_rows_and_full_rebuild_discards_them(
    warehouse, tmp_path
):
    def read_revenue():
        orders_df = CurrentStar(warehouse).read(FACT_ORDERS)
        return collect_sorted(orders_df.filter("order_id = 11"), "net_revenue")

    def run_batch(batch_name):
        warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
        cli.main(
            ["batch", batch_name, "--items", str(tmp_path / "items"), *warehouse_args]
        )

    jobs.store_star(star.Shop(SMALL_SHOP), warehouse)
    make_df(ORDER_ITEMS, [make_order_line(11)]).write.parquet(str(tmp_path / "items"))
    run_batch("monday")
    files_before = list_parquet_files(warehouse, MERGED_FACTS[FACT_SALES])
    run_batch("monday")
    run_batch("tuesday")
    assert (
        count_rows_written_since(files_before, warehouse, MERGED_FACTS[FACT_SALES]) == 1
    )
    assert read_revenue() == [(170,)]
    jobs.store_star(star.Shop(SMALL_SHOP), warehouse)
    assert read_revenue() == [(150,)]
