"""Tests for exchange rates and ad hoc reports read from a warehouse populated by a job run."""

import pytest

from starloom import cli
from starloom.plans.commerce import jobs, queries, tables
from starloom.sources.warehouse import Warehouse
from tests.commerce.rows import SMALL_SHOP
from tests.support import InMemorySource, collect_sorted

# Synthetic API responses: one valid, one truncated.
RATE_RESPONSES = [
    (1, "2025-01-02", '{"base": "USD", "rates": {"GBP": 0.8}}'),
    (2, "2025-01-03", '{"b'),
]


@pytest.fixture(scope="module")
def loaded(spark):
    warehouse = Warehouse.temporary(spark)
    source = InMemorySource(SMALL_SHOP.rows | {tables.RATE_PAYLOADS: RATE_RESPONSES})
    jobs.build_job(live_rates=True).run(source, warehouse, stop_after="model")
    return warehouse


def test_cleaning_uses_live_rates_and_falls_back_to_exported_rates(loaded):
    rates_df = loaded.read(tables.CLEAN_CURRENCIES)
    assert collect_sorted(rates_df, "currency_code", "raw_rate") == [
        ("EUR", 0.9),
        ("GBP", 0.8),
    ]


def test_cli_passes_parameters_to_report(loaded, capsys):
    cli.main(
        ["report", "top_products", "--warehouse", loaded.root, "--param", "limit=1"]
    )
    output = capsys.readouterr().out
    assert "P1" in output and "P2" not in output
