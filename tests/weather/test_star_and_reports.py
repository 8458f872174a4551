"""Tests for the weather star schema and its reports, using a small dataset."""

import pytest
from starloom.plans.weather import cleaning, jobs, reports, tables
from starloom.sources.warehouse import Warehouse
from tests.support import InMemorySource, make_df, listed, collect_sorted
from tests.weather.rows import make_country_row, make_weather_row, make_july_rows

STAGING_SOURCE = InMemorySource(
    {
        tables.COUNTRIES_RAW: [
            make_country_row("AA", "Old name", region="Old region"),
            make_country_row("AA", "Alia"),
            make_country_row("AA", None, region="Nameless"),
            make_country_row("BB", "Alia"),
            make_country_row("CC", "Celia", region="South"),
            make_country_row("DD", None),
        ],
        tables.WEATHER_RAW: [
            *make_july_rows(
                [36, 37, 38, 30, 36, 37, ..., 39, 35],
                latitude=1,
                longitude=1,
                weathercode=0,
            ),
            make_weather_row("2023-07-01", 36, latitude=-5, longitude=6, weathercode=4),
            make_weather_row("2023-07-02", 37, latitude=9),
            *make_july_rows([40], country="BB", precipitation=3, weathercode=61),
            *make_july_rows([None, None], city="Blank", country="CC"),
            *make_july_rows([50], city="Nowhere", country="DD"),
            make_weather_row("2024-01-01", 99, city="Implausible"),
        ],
    }
)


@pytest.fixture(scope="module")
def stored(spark):
    warehouse = Warehouse.temporary(spark)
    jobs.build_star_from_raw(STAGING_SOURCE, warehouse)
    jobs.store_reports(STAGING_SOURCE, warehouse)
    return warehouse


@pytest.fixture(scope="module")
def climate():
    return reports.Climate.of_staging(STAGING_SOURCE)


def test_dim_city_uses_latest_complete_coordinates(stored):
    dim_city_df = stored.read(tables.DIM_CITY)
    assert collect_sorted(
        dim_city_df, *tables.CITY_KEY, "latitude", "longitude", "hemisphere"
    ) == [
        ("Ava", "AA", -5, 6, "S"),
        ("Ava", "BB", None, None, "N"),
        ("Blank", "CC", None, None, "N"),
    ]


def test_observations_without_country_name_are_written_to_rejects(stored):
    rejected_df = stored.read(tables.REJECTED_OBSERVATIONS)
    assert listed(rejected_df, "city_name", "reason") == [
        ("Nowhere", "unknown_country")
    ]


@pytest.mark.parametrize("table", jobs.REPORTS, ids=lambda table: table.name)
def test_star_schema_and_staging_produce_same_report(stored, climate, table):
    assert listed(stored.read_in_order(table)) == listed(jobs.REPORTS[table](climate))


def test_hottest_cities_groups_by_name_and_sorts_null_means_first(climate):
    assert listed(reports.hottest_cities(climate)) == [
        ("Blank", "Celia", "South", None, None),
        ("Ava", "Alia", None, round((288 + 40) / 9, 2), 40),
    ]


def test_cool_or_missing_day_ends_heat_wave_but_not_legacy_span(climate):
    assert listed(reports.heat_waves(climate)) == [
        ("Ava", "AA", "2023-07-01", "2023-07-03", 3)
    ]
    assert listed(reports.hot_day_spans(climate)) == [
        ("Ava", "2023-07-01", "2023-07-08", 7)
    ]


def test_findings_break_ties_by_name_and_omit_all_null_metrics(climate):
    assert listed(reports.findings(climate), "insight", "country_code", "value") == [
        ("hottest", "BB", 40),
        ("hottest_day", "BB", 40),
        ("most_freezing_days", "AA", 0),
        ("most_rainy_days", "BB", 1),
        ("wettest", "BB", 3),
    ]


def test_longest_spells_breaks_ties_by_earliest_start_date():
    raw_df = make_df(
        tables.WEATHER_RAW, make_july_rows([36, 36, ..., 36, 36, 20], precipitation=-1)
    )
    assert collect_sorted(
        reports.longest_spells(cleaning.build_observations(raw_df))
    ) == [
        ("Ava", "AA", "dry", "2023-07-04", "2023-07-06", 3, 2),
        ("Ava", "AA", "hot", "2023-07-01", "2023-07-02", 2, 2),
    ]
