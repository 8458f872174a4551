"""Tests for validating, flattening and staging API responses. Invalid payloads are synthetic."""

import json
import os

from starloom.plans.weather import jobs, payloads, tables
from starloom.plans.weather.response_files import ResponseFiles
from tests.support import InMemorySource, make_df, listed, collect_sorted
from tests.weather.rows import make_response_body, responses


def validate_responses(*bodies):
    return payloads.validate_weather_payloads(
        make_df(tables.WEATHER_PAYLOADS, responses(*bodies))
    )


def test_validation_assigns_first_matching_reject_reason():
    cases = {
        None: "no_body",
        make_response_body()[:-5]: "malformed",
        make_response_body() + " trailing": "malformed",
        "<html></html>": "malformed",
        "[]": "malformed",
        "null": "malformed",
        make_response_body(top={"daily": [], "city_name": None}): "malformed",
        make_response_body(dates="2023-07-01"): "malformed",
        make_response_body(weathercode="[1, 2]"): "malformed",
        make_response_body(top={"city_name": 7}): "untagged",
        make_response_body(top={"country_code": 12}): "untagged",
        make_response_body(["n/a"], top={"country_code": "AAA"}): "untagged",
        make_response_body(["2023-02-30"], weathercode=[]): "bad_date",
        make_response_body([None]): "bad_date",
        make_response_body([20230701]): "bad_date",
        make_response_body(weathercode=["a,b"]): "short_series",
        make_response_body(["2023-07-01"], weathercode=[]): "short_series",
        make_response_body(weathercode=[1, 2.5]): "bad_value",
        make_response_body(temperature_2m_max=[1, "2"]): "bad_value",
        make_response_body(temperature_2m_min=[9999.995, 1]): "bad_value",
        make_response_body(precipitation_sum=[True, 1]): "bad_value",
        make_response_body([], top={"latitude": "1.5"}): "bad_value",
        make_response_body(top={"longitude": 1e5}): "bad_value",
        make_response_body(
            weathercode=[3.0, None, "surplus"], precipitation_sum=None, humidity="?"
        ): None,
        make_response_body(None, weathercode=["surplus"]): None,
        make_response_body(
            top={"daily": None, "city_name": "", "country_code": "É😀"}
        ): None,
    }
    assert (
        dict(
            zip(
                cases,
                (reason for (reason,) in listed(validate_responses(*cases), "reason")),
            )
        )
        == cases
    )


def test_explode_days_aligns_arrays_by_index_and_rounds_as_decimals():
    body = make_response_body(
        ["2023-07-02", "2023-07-02"],
        top={"latitude": -1.00005, "city_name": ' São "P"\n'},
        temperature_2m_max=[1.005, None, 99],
        weathercode=[61, 4],
    )
    daily_df = payloads.explode_days(
        validate_responses(make_response_body([]), body, "{")
    )
    columns = (
        "payload_id",
        "day_index",
        "city_name",
        "latitude",
        "date",
        "temp_max",
        "temp_min",
    )
    assert listed(daily_df, *columns, "weathercode") == [
        (2, 0, ' São "P"\n', -1.0001, "2023-07-02", 1.01, None, 61),
        (2, 1, ' São "P"\n', -1.0001, "2023-07-02", None, None, 4),
    ]


def test_invalid_country_does_not_affect_other_records_in_payload():
    invalid_fields = [
        {"name": "Alia"},
        {"name": {"common": 1}},
        {"population": "many"},
        {"population": 1.5},
        {"area": 1e13},
        {"capital": "Ava"},
        {"timezones": [1]},
        {"latlng": ["1"]},
        {"languages": ["Alian"]},
        {"currencies": {"ALD": "dollar"}},
        {"currencies": {"ALD": {"name": 1}}},
    ]
    countries = [None, {"cca2": 12}, {"cca2": "AA", "name": None, "extra": [1]}]
    countries += [{"cca2": "BB"} | fields for fields in invalid_fields]
    payload_rows = responses(json.dumps(countries), "[]", '{"status": 404}', None)
    validated_df = payloads.validate_country_payloads(
        make_df(tables.COUNTRY_PAYLOADS, payload_rows)
    )
    assert listed(validated_df, "payload_id", "element_index", "reason") == [
        (1, 0, "not_an_object"),
        (1, 1, "bad_code"),
        (1, 2, None),
        *((1, 3 + i, "bad_field") for i in range(len(invalid_fields))),
        (3, None, "malformed"),
        (4, None, "no_body"),
    ]


def test_staged_country_preserves_raw_json(warehouse):
    country = {
        "cca2": "NA",
        "area": 1.005,
        "capital": ["A", "B"],
        "latlng": [1.5, 2],
        "flag": "x",
    }
    payload_rows = responses(json.dumps([country, {"cca2": "BB", "capital": []}, {}]))
    staged_df = jobs.ingest_countries(
        InMemorySource({tables.COUNTRY_PAYLOADS: payload_rows}), warehouse
    )
    assert collect_sorted(
        staged_df, "id", "cca2", "area_km2", "capital", "languages", "latlng"
    ) == [
        (1, "NA", 1.01, "A", "{}", "[1.5,2]"),
        (2, "BB", None, None, "{}", "[]"),
    ]
    assert json.loads(staged_df.filter("id = 1").first().raw_json) == country
    rejected_df = warehouse.read(tables.REJECTED_COUNTRY_PAYLOADS)
    assert listed(rejected_df, "element_index", "body", "reason") == [
        (2, "{}", "bad_code")
    ]


def test_ingestion_is_idempotent_and_preserves_rejected_payloads(warehouse):
    truncated_body = '{\n "city_name": "\\u00c9'
    source = InMemorySource(
        {
            tables.WEATHER_PAYLOADS: responses(
                make_response_body(), truncated_body, make_response_body()
            )[::-1]
        }
    )
    for _ in range(2):
        staged_df = jobs.ingest_weather(source, warehouse)
        assert collect_sorted(
            staged_df.dropna(subset="ingested_at"), "id", "payload_id", "day_index"
        ) == [
            (1, 1, 0),
            (2, 1, 1),
            (3, 3, 0),
            (4, 3, 1),
        ]
        rejected_df = warehouse.read(tables.REJECTED_WEATHER_PAYLOADS)
        assert listed(rejected_df, "payload_id", "body", "reason") == [
            (2, truncated_body, "malformed")
        ]


def test_load_cities_sets_invalid_coordinates_to_null(warehouse):
    cities = [
        ("A", "NA", "NaN", 1.00005),
        ("B", "BB", 1e5, "-Infinity"),
        ("B", "BB", -2.5),
    ]
    staged_df = jobs.load_cities(InMemorySource({tables.CITY_LIST: cities}), warehouse)
    assert collect_sorted(staged_df) == [
        ("A", "NA", None, 1.0001),
        ("B", "BB", -2.5, None),
        ("B", "BB", None, None),
    ]


def test_response_files_are_ordered_by_modification_time(spark, tmp_path):
    payload_dir = tmp_path / tables.WEATHER_PAYLOADS.name
    payload_dir.mkdir()
    files = {
        "z.json": '[\n{"n": 1},\n{"n": 2}]',
        "y.json": '{"n": 3}',
        "x.json": '[{"n": 4',
    }
    for mtime, (name, text) in enumerate(files.items(), start=1):
        (payload_dir / name).write_text(text)
        os.utime(payload_dir / name, (mtime, mtime))
    payloads_df = ResponseFiles(spark, str(tmp_path)).read(tables.WEATHER_PAYLOADS)
    assert collect_sorted(payloads_df, "payload_id", "body") == [
        (1, '{"n": 1}'),
        (2, '{"n": 2}'),
        (3, '{"n": 3}'),
        (4, '{"n": 4'),
    ]
