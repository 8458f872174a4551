"""Tests for job stage orchestration, star schema validation and the CLI."""

import json
from dataclasses import replace
from datetime import date

import pytest

from starloom import cli
from starloom.plans.commerce import jobs as commerce_jobs
from starloom.plans.commerce import tables as commerce_tables
from starloom.plans.commerce.reports import revenue_by_category
from starloom.plans.commerce.rules import Policy
from starloom.plans.publishing import audit_tables, publish, store
from starloom.sources.tables import Table
from starloom.sources.text_files import CsvFolder
from starloom.sources.warehouse import IncompleteTableError, Warehouse
from tests.commerce.rows import SMALL_SHOP
from tests.support import (
    InMemorySource,
    SimulatedFailure,
    make_df,
    listed,
    collect_sorted,
)
from tests.weather.rows import make_response_body

DIM_TABLE = Table(
    "star", "dim", "", "key INT NOT NULL, code STRING NOT NULL", "key", ("code",)
)
FACT_TABLE = Table(
    "star",
    "fact",
    "",
    "id INT NOT NULL, a INT, b INT",
    "id",
    references={"a": DIM_TABLE, "b": DIM_TABLE},
    checks={"id positive": "id > 0"},
)
EMPTY_SOURCE = InMemorySource({})


def test_changed_settings_rerun_dependent_stages(warehouse):
    noop_stages = [
        replace(stage, run=lambda *_: None)
        for stage in commerce_jobs.build_job().stages
    ]
    default_job = replace(commerce_jobs.build_job(), stages=noop_stages)
    backdated_job = replace(
        commerce_jobs.build_job(Policy(as_of=date(2020, 1, 1))), stages=noop_stages
    )
    default_job.run(EMPTY_SOURCE, warehouse, stop_after="model")
    assert backdated_job.run(None, warehouse, stop_after="model") == ["clean", "model"]
    assert backdated_job.run(None, warehouse) == ["report"]


def test_reloading_only_dimension_invalidates_dependent_fact(warehouse):
    dfs_by_table = {
        DIM_TABLE: make_df(DIM_TABLE, [(1, "x")]),
        FACT_TABLE: make_df(FACT_TABLE, [(1, 1)]),
    }
    publish(warehouse, dfs_by_table, [DIM_TABLE, FACT_TABLE])
    store(
        warehouse,
        {DIM_TABLE: make_df(DIM_TABLE, [(1, "new"), (2, "x")])},
        [DIM_TABLE, FACT_TABLE],
    )
    with pytest.raises(IncompleteTableError):
        warehouse.read(FACT_TABLE)


def test_audit_counts_row_with_two_orphaned_foreign_keys_once(warehouse):
    dim_rows = [(1, "x"), (3, "y")]
    fact_rows = [(1, 2, 2), (1, 1, None), (5, None, 4)]
    warehouse.replace_all(
        {
            DIM_TABLE: make_df(DIM_TABLE, dim_rows),
            FACT_TABLE: make_df(FACT_TABLE, fact_rows),
        }
    )
    audit_df = audit_tables(warehouse, [DIM_TABLE, FACT_TABLE])
    assert listed(audit_df) == [("dim", 2, 2, 3, 0), ("fact", 3, 2, 5, 2)]


def make_cli_args(warehouse):
    return ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]


def test_cli_builds_weather_warehouse_from_saved_responses(tmp_path, warehouse, capsys):
    files = {
        "weather_payloads/all.json": f"[{make_response_body(temperature_2m_max=[36, 30])}]",
        "country_payloads/AA.json": json.dumps(
            [{"cca2": "AA", "name": {"common": "Alia"}}]
        ),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)
    input_args = ["--input", str(tmp_path), "--input-format", "responses"]

    cli.main(
        ["weather", *make_cli_args(warehouse), *input_args, "--to", "clean-weather"]
    )
    with pytest.raises(IncompleteTableError):
        cli.main(["weather", *make_cli_args(warehouse), "--only", "model"])
    cli.main(["weather", *make_cli_args(warehouse), "--to", "model"])
    assert "Finished clean-countries, model in" in capsys.readouterr().out

    statement = """SELECT full_date FROM fact_weather_observations JOIN dim_date USING (sk_date)
        WHERE temp_max > :limit"""
    cli.main(
        [
            "sql",
            "weather",
            statement,
            "--warehouse",
            warehouse.root,
            "--param",
            "limit=35",
        ]
    )
    stdout = capsys.readouterr().out
    assert "2023-07-01" in stdout
    assert "2023-07-02" not in stdout


def test_cli_runs_commerce_stages_individually_from_csv_exports(
    spark, tmp_path, warehouse
):
    exports = CsvFolder(spark, str(tmp_path / "exports"))
    for table in commerce_tables.EXPORTS:
        exports.write(table, SMALL_SHOP.read(table))
    input_args = ["--input", exports.root, "--input-format", "csv"]

    cli.main(["commerce", *make_cli_args(warehouse), *input_args, "--only", "ingest"])
    cli.main(
        [
            "commerce",
            *make_cli_args(warehouse),
            "--only",
            "clean",
            "--first-day",
            "2023-01-01",
        ]
    )

    for table in commerce_tables.EXPORTS:
        assert collect_sorted(warehouse.read(table)) == collect_sorted(
            SMALL_SHOP.read(table)
        )
    rejects_df = warehouse.read(
        commerce_tables.REJECTS_TABLE_BY_EXPORT[commerce_tables.ORDERS]
    )
    assert collect_sorted(rejects_df, "order_id") == [(10,), (14,)]


def test_job_interrupted_while_writing_star_schema_resumes_without_inputs(
    warehouse, monkeypatch
):
    original_register = Warehouse.register

    def fail_on_fact_orders(self, table, schema=None):
        if table is commerce_tables.FACT_ORDERS:
            raise SimulatedFailure
        original_register(self, table, schema)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Warehouse, "register", fail_on_fact_orders)
        commerce_jobs.build_job().run(SMALL_SHOP, warehouse)
    assert not any(map(warehouse.is_complete, commerce_tables.STAR_TABLES))

    assert commerce_jobs.build_job().run(None, warehouse) == ["model", "report"]
    categories_df = warehouse.read_in_order(
        commerce_jobs.REPORT_TABLES[revenue_by_category]
    )
    assert listed(categories_df) == [
        ("Toys", 2, 5, 240, 90, 36.7),
        (None, 1, 1, 10, 5, 50),
    ]


def test_cli_lists_named_query_and_writes_its_output(spark, data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "hottest_cities" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "hottest_cities",
            "--input",
            data_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_ingest_loads_live_rates_when_enabled(warehouse):
    commerce_jobs.build_job(live_rates=True).run(
        SMALL_SHOP, warehouse, stop_after="ingest"
    )
    assert listed(warehouse.read(commerce_tables.CURRENT_RATES), "currency_code") == [
        ("EUR",)
    ]
