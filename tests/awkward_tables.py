"""A synthetic dataset in which nearly every row is an edge case.

Values are sampled from short lists of boundary values, ties, near-duplicates and nulls, and ids
span the full 64-bit range. Only the guarantees in the table definitions hold: required columns are
non-null, ids are unique, and repeated orders and exports are exact duplicates.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.plans.commerce import tables as commerce
from starloom.plans.weather import tables as weather
from starloom.plans.weather.payloads import DAILY_SERIES_FIELDS

LABELS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "Z",
    "é",
    "😀",
    "～",
    "NA",
    "Unknown",
    'x,"y"\\\n',
]
CITIES = ["", "Ava", "ava", "Éa, 😀"]
CODES = ["AU", "NA", "AA", "aa", "BB"]
DIRTY_CODES = [*CODES, None, "", " au", "ABC", "ABCD"]
CURRENCIES = [
    None,
    "",
    "USD",
    " usd",
    "EUR",
    "eur ",
    "GBP",
    "JPY",
    "CHF",
    "SEK",
    "EURO",
]
STATUSES = [
    None,
    "",
    "Cancelled",
    "Returned",
    "cancelled",
    "Processing",
    *["Delivered"] * 5,
]
METHODS = [
    None,
    "",
    "Cash",
    "cash",
    "Crypto Wallet",
    "Bank Credit",
    "BNPL",
    "Wire Transfer é",
]
EMAILS = [None, "", "none", "a@b", "x@shop.example\n", " P1@Shop.Example"]
EMAILS += [f"p{n}@shop.example" for n in range(40)]
DAYS = [date(2022, 12, 26) + timedelta(days=n) for n in range(14)]
DAYS += [date(2023, 12, 31), date(2024, 2, 29), date(1969, 12, 31)]
DATE_STRINGS = [
    None,
    "",
    "2023-1-05",
    " 2023-01-05",
    "2023-02-29",
    "2020-12-31",
    "2027-01-01",
]
DATE_STRINGS += ["2021-01-01", "2026-12-31", "2023-02-01", *map(str, DAYS)]
BIRTH_DATES = [
    None,
    date(1904, 1, 1),
    date(1904, 1, 2),
    date(2025, 1, 1),
    date(2025, 1, 2),
]
BIRTH_DATES += [
    date(2025 - age, 1, day) for age in (18, 25, 35, 45, 55, 65) for day in (1, 2)
]
TEMPERATURES = [
    None,
    -9999.99,
    -80.01,
    -80,
    -0.01,
    0,
    0.06,
    35,
    60,
    60.01,
    9999.99,
    *[35.01] * 8,
]
PRECIPITATION_VALUES = [None, -0.01, 0, 0.01, 4.99, 5, 20, 999999.99]
WEATHER_CODES = [None, -1, 0, 3, 4, 61, 99, 32767]
PRICES = [None, -5, 0, 0.01, 0.05, 3.35, 10, 10, 12.5, 99999999.99]
JSON_FIELDS = [
    None,
    "",
    "{",
    "null",
    "0",
    "7",
    '""',
    "[]",
    '["a", 1]',
    "{}",
    '{"b": "B", "aa": 1}',
]
JSON_FIELDS += ['{"USD": {"name": "Dollar"}, "AB": {}, "É": {"name": 2}}']


class _RandomDataGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        """Return distinct ids in random order, sampled from small, negative and very large values."""
        pool = [*range(-count, count), *(2**62 + n for n in range(count)), -(2**63)]
        return self.sample(pool, count)

    def row(self, **choices: list) -> dict:
        return {column: self.choice(values) for column, values in choices.items()}

    def rows(self, count: int, key: str | None = None, **choices: list) -> list[dict]:
        return [
            self.row(**choices) | ({key: row_id} if key else {})
            for row_id in self.ids(count)
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.sample(rows, len(rows) // 4) + rows[:1] * (len(rows) // 2)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def responses(self, documents: list) -> list[dict]:
        """Build payload rows for the documents, plus null, empty, truncated and malformed bodies."""
        bodies = [
            json.dumps(document, indent=self.choice([None, 1]))
            for document in documents
        ]
        bodies += [None, "", "null", "[]", "{}", bodies[0][:-1], bodies[0] + "x"]
        timestamps = [datetime(2025, 1, 1, hour, 59, tzinfo=UTC) for hour in (0, 23)]
        rows = self.rows(
            len(bodies), "payload_id", fetched_at=timestamps, requested_code=CODES
        )
        return [row | {"body": body} for row, body in zip(rows, bodies)]


def _generate_weather_document(rng: _RandomDataGenerator) -> dict:
    def maybe_invalid(valid_values: list, invalid_values: list) -> list:
        return invalid_values if rng.random() < 0.03 else valid_values

    num_days = rng.randrange(6)
    values_by_column = {
        "precipitation": [*PRECIPITATION_VALUES, 1e-7],
        "weathercode": [*WEATHER_CODES, 2.0],
    }
    daily = {
        "time": rng.choices(maybe_invalid([*map(str, DAYS)], DATE_STRINGS), k=num_days)
    }
    for column, series in DAILY_SERIES_FIELDS.items():
        valid_values = values_by_column.get(column, [*TEMPERATURES, 1.005, -2.675])
        length = max(num_days + rng.choice(maybe_invalid([0, 0, 1], [-1])), 0)
        daily[series] = rng.choices(
            maybe_invalid(valid_values, ["1", True, [1], 2.5, 1e7]), k=length
        )
    daily[rng.choice([*DAILY_SERIES_FIELDS.values(), "time", *"extra"])] = rng.choice(
        maybe_invalid([None], ["[]"])
    )
    return rng.row(
        city_name=maybe_invalid(CITIES, [None, 1]),
        country_code=maybe_invalid(CODES, DIRTY_CODES),
        latitude=maybe_invalid([None, -0.00005, 12], ["1", 1e5]),
        daily=maybe_invalid([daily], [None, []]),
    )


def _generate_weather_tables(rng: _RandomDataGenerator) -> dict:
    city_choices = {"city_name": CITIES, "country_code": [*CODES, "ZZZ"]}
    coordinates = [
        None,
        float("nan"),
        float("inf"),
        -1.00005,
        99999.99994,
        99999.99995,
        1e-9,
    ]

    def generate_country_document() -> dict:
        return rng.row(
            cca2=[*CODES, None, "ABC"],
            name=[
                None,
                {},
                {"common": "Alia"},
                {"common": ""},
                {"common": "É"},
                "Alia",
            ],
            region=LABELS,
            population=[None, 0, 5, 10**18, -1, "many"],
            area=[None, 0, 1.005, 7, 2.5, 1e13],
            capital=[None, [], ["A", "B"]],
            currencies=[None, {}, {"USD": {"symbol": "$"}}],
        )

    return {
        weather.CITY_LIST: rng.rows(
            40, **city_choices, latitude=coordinates, longitude=coordinates
        ),
        weather.WEATHER_PAYLOADS: rng.responses(
            [_generate_weather_document(rng) for _ in range(300)]
        ),
        weather.COUNTRY_PAYLOADS: rng.responses(
            [
                [generate_country_document(), None, generate_country_document()][
                    : n % 4
                ]
                for n in range(40)
            ]
        ),
        weather.WEATHER_RAW: rng.rows(
            1_200,
            "id",
            **city_choices,
            **dict.fromkeys(
                ["temp_max", "temp_min", "temp_mean", "windspeed_max"], TEMPERATURES
            ),
            **dict.fromkeys(["latitude", "longitude"], [None, None, -0.0001, 0, 90]),
            date=DAYS,
            precipitation=PRECIPITATION_VALUES,
            weathercode=WEATHER_CODES,
        )
        + [{"id": 2**61, "city_name": "Blank", "country_code": "AA", "date": DAYS[0]}],
        weather.COUNTRIES_RAW: rng.rows(
            60,
            "id",
            **dict.fromkeys(["languages", "currencies", "timezones"], JSON_FIELDS),
            cca2=CODES[:-1],
            cca3=DIRTY_CODES,
            common_name=[None, "", "Alia"],
            region=[None, "", "North"],
            population=[None, -1, 0, 999_999, 10**6, 10**8, 10**18],
            area_km2=[None, -8, 0, 0.01, 10**4, 10**6],
        ),
    }


def _generate_commerce_tables(rng: _RandomDataGenerator) -> dict:
    name_choices = dict.fromkeys(
        ["first_name", "last_name"], [*LABELS, "\t\N{EM SPACE}x", "é" * 61]
    )
    customers = [
        rng.row(
            **name_choices,
            email=EMAILS,
            birth_date=BIRTH_DATES,
            loyalty_tier=LABELS,
            country_code=CODES,
        )
        | {
            "customer_id": customer_id,
            "exported_at": datetime(2024, 1, 1, 0, 0, 0, microsecond, UTC),
        }
        for customer_id in rng.ids(40)
        for microsecond in range(rng.randint(1, 2))
    ]
    products = rng.rows(
        80,
        "product_id",
        **dict.fromkeys(["category", "subcategory", "brand"], LABELS[:5]),
        product_name=["a", "😀", "～", "x" * 201],
        sku=[*LABELS, *[None] * 20],
        unit_price=PRICES,
        cost_price=[None, -1, 0, 0.01, 2, 10],
    )
    orders = rng.rows(
        300,
        "order_id",
        customer_id=[
            None,
            10**6,
            *(customer["customer_id"] for customer in customers[5:]),
        ],
        order_date=DATE_STRINGS,
        ship_date=DATE_STRINGS,
        status=STATUSES,
        payment_method=METHODS,
        currency_code=CURRENCIES,
        shipping_cost=[None, -1, 0, 0.01, 999999.99],
    )
    order_items = rng.rows(
        500,
        order_id=[10**6, *(order["order_id"] for order in orders)],
        product_id=[None, 10**6, *(product["product_id"] for product in products)],
        quantity=[-3, 0, 1, 1, 3, 101],
        unit_price=PRICES,
        discount_pct=[None, -10, 0, 10, 33.33, 100, 999.99],
    )
    rates = [None, -1, 0, 0.5, 0.9, 1, 1.000001, 3, 999999.999999]
    live_rate_choices = dict.fromkeys(
        ["usd", "USD", "EUR", "EURO"], [*rates, "1", 4e-7, 1.0000005, 1e12]
    )
    return {
        commerce.COUNTRIES: rng.rows(
            30,
            "row_id",
            **dict.fromkeys(
                ["country_name", "region", "currency_code"], [*LABELS, "éA  b-cD"]
            ),
            country_code=DIRTY_CODES[1:],
        ),
        commerce.CURRENCIES: rng.rows(
            300,
            "row_id",
            currency_code=CURRENCIES,
            rate_per_usd=rates,
            rate_date=DATE_STRINGS,
        ),
        commerce.RATE_PAYLOADS: rng.responses(
            [
                rng.row(
                    base=["USD", "USD", "usd"], rates=[rng.row(**live_rate_choices)]
                )
                for _ in range(8)
            ]
        ),
        commerce.CUSTOMERS: rng.with_copies(customers),
        commerce.PRODUCTS: products,
        commerce.ORDERS: rng.with_copies(orders),
        commerce.ORDER_ITEMS: rng.with_copies(order_items),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all twelve input tables to ``output_dir`` as Parquet files."""
    rng = _RandomDataGenerator(seed)
    for table, rows in (
        _generate_weather_tables(rng) | _generate_commerce_tables(rng)
    ).items():
        schema = to_arrow_schema(table.schema)
        decimal_columns = [
            field.name for field in schema if pa.types.is_decimal(field.type)
        ]
        typed_rows = [
            row
            | {
                name: Decimal(str(row[name]))
                for name in decimal_columns
                if row.get(name) is not None
            }
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(typed_rows, schema),
            output_dir / f"{table.name}.parquet",
        )
