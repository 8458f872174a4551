"""Test climate reports against hand-computed results, covering ties, nulls and duplicate names."""

from functools import partial

import pytest

from starloom.plans.weather import reports, tables
from tests.support import InMemorySource, listed
from tests.weather.rows import make_country_row, make_weather_row


def make_reading(
    date,
    temp_max,
    temp_min,
    precipitation=None,
    windspeed_max=None,
    weathercode=None,
    **location
):
    measures = {
        "temp_min": temp_min,
        "precipitation": precipitation,
        "windspeed_max": windspeed_max,
        "weathercode": weathercode,
    }
    return make_weather_row(date, temp_max, **measures, **location)


# AA and BB are both named Alia, and each has a city named Ava. July is winter in AU.
STAGING_SOURCE = InMemorySource(
    {
        tables.COUNTRIES_RAW: [
            make_country_row("AA"),
            make_country_row("BB"),
            make_country_row("AU", "South"),
        ],
        tables.WEATHER_RAW: [
            make_reading("2023-01-01", 50, 50, 50),
            make_reading("2023-01-01", 4, -2, 1.25, 10, 61),
            make_reading("2023-07-01", 30, 20, None, 20, 0),
            make_reading("2024-01-01", 2, -6, 2, 15, 61, country="BB"),
            make_reading("2023-07-01", 30, 4, 0, 15, 4, city="Bel", country="AU"),
            make_reading("2023-07-02", None, None, city="Cor"),
        ],
    }
)


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            reports.coldest_cities,
            [
                ("Ava", "Alia", 4, -6),
                ("Bel", "South", 4, 4),
                ("Cor", "Alia", None, None),
            ],
        ),
        (partial(reports.coldest_cities, limit=1), [("Ava", "Alia", 4, -6)]),
        (
            reports.precipitation_by_city,
            [
                ("Ava", "Alia", 3.3, 2, 66.7),
                ("Bel", "South", 0, 0, 0),
                ("Cor", "Alia", 0, 0, 0),
            ],
        ),
        (
            reports.windiest_cities,
            [
                ("Cor", "Alia", None, None),
                ("Ava", "Alia", 15, 20),
                ("Bel", "South", 15, 15),
            ],
        ),
        (reports.monthly_climate, [(1, "January", -0.5, 1.63), (7, "July", 21, 0)]),
        (
            reports.seasonal_summary,
            [("Summer", 25, 0, 20, 0, 2), ("Winter", 5.33, 1.08, 13.33, 2, 3)],
        ),
        (reports.condition_distribution, [("Rain", 2, 66.7), ("Clear", 1, 33.3)]),
        (
            partial(reports.hottest_days, limit=2),
            [
                ("2023-07-01", "Ava", "Alia", 30, "Clear sky"),
                ("2023-07-01", "Bel", "South", 30, None),
            ],
        ),
        (
            partial(reports.hottest_days, limit=1),
            [("2023-07-01", "Ava", "Alia", 30, "Clear sky")],
        ),
        (
            reports.quarterly_climate,
            [
                ("Ava", "2023Q1", 1, 1.25),
                ("Ava", "2023Q3", 25, 0),
                ("Ava", "2024Q1", -2, 2),
                ("Bel", "2023Q3", 17, 0),
                ("Cor", "2023Q3", None, 0),
            ],
        ),
    ],
)
def test_report_matches_hand_computed_results(report, expected):
    assert listed(report(reports.Climate.of_staging(STAGING_SOURCE))) == expected
