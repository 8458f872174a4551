"""JDBC round-trip tests against an in-memory Derby database."""

import pytest
from pyspark.sql import DataFrameWriter

from starloom.plans.weather import jobs
from starloom.plans.weather.tables import WEATHER_RAW
from starloom.sources.database import URL_CONF_KEY, Database, DatabaseTables
from tests.support import make_df, collect_sorted
from tests.weather.rows import make_july_rows

SCHEMA = "id bigint, note string, day date, amount decimal(18,2)"
ROWS = [
    (-5, " Chèque 😀 ", "2024-02-29", -0.01),
    (1, "", None, None),
    (2**40, None, None, 12.5),
]


@pytest.fixture(scope="module")
def database():
    return Database.in_process()


def test_replace_overwrites_rows_and_preserves_values(spark, database):
    database.replace("notes", make_df(SCHEMA, [(9, "x" * 70_000)]))
    assert collect_sorted(database.read(spark, "notes", "id"), "note") == [
        ("x" * 70_000,)
    ]
    database.replace("notes", make_df(SCHEMA, ROWS))
    assert collect_sorted(database.read(spark, "notes", "id")) == ROWS


def test_empty_table_preserves_column_types(spark, database):
    database.replace("nothing", make_df(SCHEMA, []))
    stored_df = database.read(spark, "nothing", "id")
    assert (stored_df.dtypes, stored_df.count()) == (make_df(SCHEMA, []).dtypes, 0)


def test_task_retry_does_not_leave_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    written_tables = []

    def duplicate_first_write(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        written_tables.append(table)
        if len(written_tables) == 1:
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.replace("retried", make_df(SCHEMA, ROWS))
    assert collect_sorted(database.read(spark, "retried", "id")) == ROWS


def test_reads_database_url_from_session_config(spark, configure):
    # Dummy URL and password; no connection is opened.
    configure(URL_CONF_KEY, "jdbc:postgresql://db.example/shop?password=made-up")
    database = Database.of_session(spark)
    assert database.url.startswith("jdbc:postgresql://db.example/")
    assert "password" not in repr(database)


def test_stage_reads_staging_table_from_database(spark, database, warehouse):
    database.replace(
        WEATHER_RAW.name,
        make_df(WEATHER_RAW, make_july_rows([36, 99])).drop("payload_id"),
    )
    clean_df = jobs.clean_weather(DatabaseTables(spark, database), warehouse)
    assert collect_sorted(clean_df, "city_name", "temp_max", "is_hot_day") == [
        ("Ava", 36, True)
    ]
