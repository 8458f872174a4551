"""Factories for synthetic weather rows and API responses."""

import json
from itertools import count

FETCHED_AT = "2025-01-01 00:00:00"

_id_counter = count(1)


def make_weather_row(date, temp_max=20, city="Ava", country="AA", **fields):
    """Build a staged daily observation. IDs increase, so later rows count as loaded later."""
    base_fields = {
        "city_name": city,
        "country_code": country,
        "date": date,
        "temp_max": temp_max,
    }
    return {"id": next(_id_counter), **base_fields, **fields}


def make_july_rows(max_temps, **fields):
    """Build staged daily observations starting on 2023-07-01. Use ``...`` to skip a day."""
    return [
        make_weather_row(f"2023-07-{day:02}", temp, **fields)
        for day, temp in enumerate(max_temps, 1)
        if temp is not ...
    ]


def make_country_row(code="AA", name="Alia", **fields):
    return {"id": next(_id_counter), "cca2": code, "common_name": name, **fields}


def make_response_body(dates=("2023-07-01", "2023-07-02"), top=None, **daily_series):
    """Build the JSON body of a weather API response; ``top`` overrides its top-level fields."""
    location_fields = {"city_name": "Ava", "country_code": "AA"}
    return json.dumps(
        location_fields | {"daily": {"time": dates, **daily_series}} | (top or {})
    )


def responses(*bodies, first_id=1):
    return [
        {
            "payload_id": payload_id,
            "requested_code": "AA",
            "fetched_at": FETCHED_AT,
            "body": body,
        }
        for payload_id, body in enumerate(bodies, first_id)
    ]
