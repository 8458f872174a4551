"""Tests that duplicate JSON keys parse the same in any session, using synthetic documents."""

import pytest

from starloom.plans.commerce import queries as commerce
from starloom.plans.commerce.tables import CURRENCIES, RATE_PAYLOADS
from starloom.plans.weather import queries as weather
from starloom.plans.weather import tables
from tests.support import make_df, collect_sorted
from tests.weather.rows import make_country_row, make_response_body, responses

INPUTS = {
    tables.CITY_LIST: [("Ava", "AA")],
    tables.WEATHER_PAYLOADS: responses('{"x": 1, "x": 2, ' + make_response_body()[1:]),
    tables.COUNTRY_PAYLOADS: responses(
        '[{"cca2": "ZZ", "cca2": "AA"}, {"cca2": "BB"}]'
    ),
    tables.COUNTRIES_RAW: [make_country_row(languages='{"al": "Old", "al": "Alian"}')],
    RATE_PAYLOADS: responses(
        '{"base": "USD", "rates": {"EUR": 1, "GBP": 2, "EUR": 3}}'
    ),
    CURRENCIES: [],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("repeated_keys")
    for table, rows in INPUTS.items():
        make_df(table, rows).write.parquet(str(root / f"{table.name}.parquet"))
    return str(root)


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (weather.weather_ingest, "date", ["2023-07-01", "2023-07-02"]),
        (weather.payload_quarantine, "reason", []),
        (weather.country_ingest, "cca2", ["AA", "BB"]),
        (weather.country_quarantine, "reason", []),
        (weather.countries_clean, "languages_str", ["Alian"]),
        (commerce.currency_rates, "rate_per_usd", [2, 3]),
    ],
)
def test_duplicate_json_key_keeps_last_value_with_default_config(
    spark, folder, query, column, expected
):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    assert collect_sorted(query(spark, folder), column) == [*zip(expected)]
