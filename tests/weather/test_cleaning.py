"""Tests for weather and country cleaning rules, focusing on boundary values."""

from starloom.plans.weather import cleaning, jobs, tables
from starloom.sources.text_files import CsvFolder
from tests.support import (
    InMemorySource,
    make_df,
    listed,
    get_physical_plan,
    collect_sorted,
)
from tests.weather.rows import make_country_row, make_weather_row

WEATHER_ROWS = [
    make_weather_row("2023-01-01", 60, temp_min=-80, weathercode=0),
    make_weather_row("2023-01-02", 60.01, temp_min=0, weathercode=1),
    make_weather_row("2023-01-03", 0, temp_min=-80.01),
    make_weather_row(
        "2023-01-04", None, temp_min=1, precipitation=4.99, weathercode=61
    ),
    make_weather_row(
        "2023-01-05",
        35,
        country="AU",
        temp_min=0,
        temp_mean=99,
        precipitation=5,
        weathercode=4,
    ),
    make_weather_row(
        "2023-07-15", 35.01, country="BR", temp_min=-0.01, precipitation=20
    ),
    make_weather_row(
        "2023-09-01", 0.06, country="au", temp_min=0.01, precipitation=-1, weathercode=3
    ),
]


def test_drops_out_of_range_rows_and_fills_nulls():
    clean_df = cleaning.clean_days(make_df(tables.WEATHER_RAW, WEATHER_ROWS))
    assert listed(clean_df, "date", "temp_mean", "temp_range", "precipitation") == [
        ("2023-01-01", -10, 140, 0),
        ("2023-01-04", None, None, 4.99),
        ("2023-01-05", 99, 35, 5),
        ("2023-07-15", 17.5, 35.02, 20),
        ("2023-09-01", 0.04, 0.05, -1),
    ]


def test_derives_label_and_flag_columns():
    clean_df = cleaning.clean_days(make_df(tables.WEATHER_RAW, WEATHER_ROWS))
    label_columns = ("weather_desc", "season", "precip_category")
    assert listed(
        clean_df, *label_columns, "is_rainy", "is_hot_day", "is_freezing_day"
    ) == [
        ("Clear sky", "Winter", "None", False, True, True),
        ("Slight rain", "Winter", "Light", True, False, False),
        ("Code 4", "Summer", "Moderate", True, False, False),
        ("Unknown", "Winter", "Heavy", True, True, True),
        ("Overcast", "Autumn", "Light", False, False, False),
    ]


def test_clean_weather_writes_row_counts_and_matching_csv_copy(spark, warehouse):
    clean_df = jobs.clean_weather(
        InMemorySource({tables.WEATHER_RAW: WEATHER_ROWS}), warehouse
    )
    csv_df = CsvFolder(spark, f"{warehouse.root}/{tables.CLEAN}").read(
        tables.WEATHER_CLEAN
    )
    assert collect_sorted(csv_df) == collect_sorted(clean_df)
    assert listed(warehouse.read(jobs.CLEANING_COUNTS)) == [(7, 2, 5)]
    assert "Exchange" not in get_physical_plan(cleaning.clean_days(clean_df))


def test_deduplication_keeps_latest_valid_record():
    versions = [
        make_weather_row("2023-07-01", 10),
        make_weather_row("2023-07-01", 20),
        make_weather_row("2023-07-01", 999.9),
    ]
    assert listed(
        cleaning.build_observations(make_df(tables.WEATHER_RAW, versions)), "temp_max"
    ) == [(20,)]


def cleaned(field, values, *columns):
    staged_df = make_df(
        tables.COUNTRIES_RAW, [make_country_row(**{field: value}) for value in values]
    )
    return listed(cleaning.clean_countries(staged_df), *columns)


def test_languages_and_currencies_are_sorted_by_key():
    language_values = [
        '{"hin": "Hindi", "eng": "English", "zu": 7}',
        "{bad",
        '["English"]',
        None,
    ]
    assert cleaned("languages", language_values, "languages_str", "language_count") == [
        (", English, Hindi", 3),
        *[("", 0)] * 3,
    ]
    currency_values = ['{"USD": {"name": "Dollar"}, "ABC": {}, "ZZZ": null}']
    assert cleaned(
        "currencies", currency_values, "currency_codes", "currency_names"
    ) == [("ABC, USD, ZZZ", ", Dollar, ")]


def test_truthy_non_array_value_counts_as_one_timezone():
    expected_counts = {'["a", null]': 2, '{"a": 1}': 1, '"UTC"': 1, "true": 1, "0.5": 1}
    expected_counts |= dict.fromkeys(
        ["[]", "{ }", '""', "false", "0", "0.0", "0e0", "null", "[", None], 0
    )
    assert cleaned("timezones", expected_counts, "timezone_count") == [
        *zip(expected_counts.values())
    ]


def test_derives_population_density_and_size_tiers():
    sizes = [(10**6, 0), (999_999, 10**4), (10**8, 0.01), (1, 8), (None, None)]
    staged_df = make_df(
        tables.COUNTRIES_RAW,
        [make_country_row(population=p, area_km2=a) for p, a in sizes],
    )
    clean_df = cleaning.clean_countries(staged_df)
    assert listed(clean_df, "pop_density", "population_tier", "area_tier") == [
        (None, "Medium (1-10M)", "Tiny (<10k km2)"),
        (100.0, "Small (<1M)", "Small (10-100k km2)"),
        (None, "Very Large (>100M)", "Tiny (<10k km2)"),
        (0.13, "Small (<1M)", "Tiny (<10k km2)"),
        (None, "Unknown", "Unknown"),
    ]


def test_empty_staging_table_produces_zero_counts(warehouse):
    assert jobs.clean_weather(InMemorySource({}), warehouse).isEmpty()
    assert listed(warehouse.read(jobs.CLEANING_COUNTS)) == [(0, 0, 0)]
