"""Tests that streaming results match batch results despite late data, duplicates and restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starloom.plans.commerce.tables import ORDER_ITEMS, ORDERS, PRODUCTS
from starloom.plans.weather.tables import WEATHER_PAYLOADS, WEATHER_RAW
from starloom.sources import layout
from starloom.sources.manifest import Manifest
from starloom.sources.merge_table import MergeTable
from starloom.sources.tables import InputFolder
from starloom.sources.warehouse import Warehouse
from starloom.streaming import commerce, queries, runner, weather
from tests.commerce.rows import make_order_line, order
from tests.support import (
    make_df,
    count_rows_written_since,
    fail_on_call,
    list_parquet_files,
    collect_sorted,
)
from tests.weather.rows import (
    FETCHED_AT,
    make_weather_row,
    make_response_body,
    make_july_rows,
    responses,
)


@pytest.fixture
def deliver(spark, tmp_path, configure):
    """Return a function that writes rows to a new file and returns a stream of all files so far."""
    configure("spark.sql.shuffle.partitions", "2")
    input_dir = str(tmp_path / "inbox")

    def append_and_read_stream(table, rows):
        if rows:
            make_df(table, rows).coalesce(1).write.mode("append").parquet(input_dir)
        return runner.read_file_stream(spark, input_dir, table)

    return append_and_read_stream


def test_ingestion_recovers_from_failure_between_its_two_writes(
    spark, tmp_path, warehouse, monkeypatch
):
    inputs = InputFolder(spark, str(tmp_path))
    bodies = [
        make_response_body(temperature_2m_max=[36, 99]),
        "{",
        make_response_body(),
        None,
        make_response_body(),
    ]
    payloads_df = make_df(WEATHER_PAYLOADS, responses(*bodies))
    payloads_df.coalesce(1).write.parquet(inputs.location(WEATHER_PAYLOADS))

    fail_on_call(monkeypatch, Warehouse, "replace_partition", call=3, after=True)
    with pytest.raises(StreamingQueryException):
        queries.stream_weather_ingest(spark, inputs.root, warehouse)
    observations_df = queries.stream_weather_ingest(spark, inputs.root, warehouse)

    assert collect_sorted(observations_df, "payload_id", "day_index") == [
        (1, 0),
        (3, 0),
        (3, 1),
        (5, 0),
        (5, 1),
    ]
    rejects_df = spark.table(warehouse.catalog_name(weather.STREAMED_REJECTS))
    assert collect_sorted(rejects_df, "payload_id", "reason") == [
        (2, "malformed"),
        (4, "no_body"),
    ]
    assert (
        warehouse.read(weather.STREAMED_DAYS).select("batch_id").distinct().count() == 3
    )


def test_revised_observation_replaces_original_in_monthly_aggregate(
    warehouse, deliver, monkeypatch
):
    def run_stream(rows):
        weather.track_city_months(
            deliver(WEATHER_RAW, rows), warehouse
        ).awaitTermination()
        city_months_df = MergeTable(warehouse, weather.CITY_MONTHS).read()
        return collect_sorted(
            city_months_df.drop("city_name", "country_code", "month_key")
        )

    stale_row = make_weather_row("2023-07-31", 1, temp_min=-9, precipitation=50)
    initial_rows = [
        make_weather_row("2023-07-01", 36, temp_min=-1, precipitation=2),
        make_weather_row("2023-07-31", None),
    ]
    assert run_stream(initial_rows) == [("2023-07-01", 2, 17.5, 2, 1, 1)]

    revised_rows = [
        make_weather_row("2023-07-01", 30, temp_mean=20.01),
        make_weather_row("2023-07-01", 99),
        make_weather_row("2022-01-09"),
    ]
    fail_on_call(monkeypatch, Manifest, "commit", after=True)
    with pytest.raises(StreamingQueryException):
        run_stream([stale_row, *revised_rows, *initial_rows])
    assert run_stream([]) == [
        ("2022-01-01", 1, None, 0, 0, 0),
        ("2023-07-01", 2, 20.01, 0, 0, 0),
    ]


def test_late_observations_merge_split_and_retract_heat_waves(warehouse, deliver):
    def run_stream(rows):
        weather.track_heat_waves(
            deliver(WEATHER_RAW, rows), warehouse
        ).awaitTermination()
        heat_waves_df = weather.read_current_heat_waves(warehouse)
        return collect_sorted(
            heat_waves_df, "city_name", "start_date", "consecutive_days"
        )

    other_city_wave = ("Bel", "2023-07-01", 3)
    initial_rows = make_july_rows([36, 36, ..., 36, 36, 36]) + make_july_rows(
        [40, 40, 40], city="Bel"
    )
    assert run_stream(initial_rows) == [("Ava", "2023-07-04", 3), other_city_wave]
    assert run_stream([make_weather_row("2023-07-03", 36)]) == [
        ("Ava", "2023-07-01", 6),
        other_city_wave,
    ]
    assert run_stream([make_weather_row("2023-06-30", 36)]) == [
        ("Ava", "2023-06-30", 7),
        other_city_wave,
    ]
    split_waves = [("Ava", "2023-06-30", 3), ("Ava", "2023-07-04", 3), other_city_wave]
    assert run_stream([make_weather_row("2023-07-03", None)]) == split_waves
    assert (
        run_stream(make_july_rows([35] * 6) + make_july_rows([0] * 3, city="Bel")) == []
    )


def test_order_is_counted_once_despite_duplicates_and_batch_replay(
    warehouse, deliver, monkeypatch
):
    items_df = make_df(
        ORDER_ITEMS,
        [
            make_order_line(1),
            make_order_line(1),
            make_order_line(2),
            make_order_line(4),
        ],
    )

    def run_stream(rows):
        commerce.track_daily_revenue(
            deliver(ORDERS, rows), items_df, warehouse
        ).awaitTermination()
        daily_revenue_df = MergeTable(warehouse, commerce.DAILY_REVENUE).read()
        return collect_sorted(
            daily_revenue_df, "order_date", "orders", "net_revenue", "total_shipping"
        )

    first_order = order(1, shipping_cost=3)
    assert run_stream([first_order, first_order, order(4, status="Returned")]) == [
        ("2023-03-01", 1, 20, 3)
    ]

    fail_on_call(monkeypatch, MergeTable, "merge", after=True)
    with pytest.raises(StreamingQueryException):
        run_stream(
            [
                first_order,
                order(2),
                order(3, ordered="2021-01-01"),
                order(5, ordered="1970-01-01"),
            ]
        )
    expected = [("2021-01-01", 1, None, None), ("2023-03-01", 2, 30, 3)]
    assert run_stream([]) == expected
    assert run_stream([first_order, order(2)]) == expected


def test_new_file_with_old_modification_time_is_ingested(tmp_path, warehouse, deliver):
    weather.ingest_responses(
        deliver(WEATHER_PAYLOADS, responses(make_response_body())), warehouse
    ).awaitTermination()
    files_before = set((tmp_path / "inbox").iterdir())
    stream_df = deliver(WEATHER_PAYLOADS, responses(make_response_body(), first_id=2))
    for file in set((tmp_path / "inbox").iterdir()) - files_before:
        os.utime(file, (1e9, 1e9))
    weather.ingest_responses(stream_df, warehouse).awaitTermination()
    assert warehouse.read(weather.STREAMED_DAYS).count() == 4


def test_starting_stream_preserves_session_config(spark, warehouse, deliver):
    stream_df = deliver(WEATHER_RAW, make_july_rows([20]))
    conf_before = spark.conf.getAll
    weather.track_heat_waves(stream_df, warehouse).awaitTermination()
    assert spark.conf.getAll == conf_before


INPUT_BY_STREAM = {
    queries.stream_weather_ingest: (
        WEATHER_PAYLOADS,
        lambda n: (n, FETCHED_AT, make_response_body()),
    ),
    queries.stream_city_month_climate: (
        WEATHER_RAW,
        lambda n: make_weather_row(f"2023-07-0{n}", 30 + n),
    ),
    queries.stream_heat_waves: (
        WEATHER_RAW,
        lambda n: make_weather_row(f"2023-07-0{n}", 40),
    ),
    queries.stream_daily_revenue: (ORDERS, order),
}


def test_replay_rejects_modified_single_file_input(spark, tmp_path, warehouse):
    inputs = InputFolder(spark, str(tmp_path))
    pq.write_table(
        make_df(WEATHER_RAW, make_july_rows([20])).toArrow(),
        inputs.location(WEATHER_RAW),
    )
    runner.replay_as_stream(inputs, warehouse, WEATHER_RAW, 3)
    pq.write_table(
        make_df(WEATHER_RAW, make_july_rows([20, 21])).toArrow(),
        inputs.location(WEATHER_RAW),
    )
    with pytest.raises(runner.InputFileChangedError):
        runner.replay_as_stream(inputs, warehouse, WEATHER_RAW, 3)


def test_late_observations_rewrite_hot_spells_only_for_affected_cities(
    warehouse, deliver
):
    def run_stream(date, city_ids):
        stream_df = deliver(
            WEATHER_RAW,
            [make_weather_row(date, 40, city=f"City {n}") for n in city_ids],
        )
        weather.track_heat_waves(stream_df, warehouse).awaitTermination()

    run_stream("2023-07-01", range(1_000))
    files_before = list_parquet_files(warehouse, weather.HOT_SPELLS)
    run_stream("2023-07-02", range(0, 1_000, 10))
    assert count_rows_written_since(files_before, warehouse, weather.HOT_SPELLS) == 100


def test_order_batch_reads_only_matching_revenue_key_ranges(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_RANGE", 100)
    revenue_ranges = layout.KeyRanges.store(spark.range(1_000), "id")
    required_partitions = ("key_range=0/", "key_range=9/")
    for file in revenue_ranges.stored.inputFiles():
        if not any(partition in file for partition in required_partitions):
            # Truncate the file so that the read fails if this partition is not pruned.
            os.truncate(file.removeprefix("file://"), 0)
    pruned_df = revenue_ranges.near(make_df("id bigint", [(5,), (950,)]))
    assert collect_sorted(pruned_df) == [*zip([*range(100), *range(900, 1_000)])]
