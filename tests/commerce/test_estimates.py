"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from starloom.plans.commerce import estimates, queries, tables
from tests.commerce.rows import make_order_line, make_product
from tests.support import make_df, collect_sorted


def test_approx_active_customers_is_within_five_percent_on_sample_data(
    spark, duck, data_dir
):
    exact_counts = duck.sql(
        """SELECT period, count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM (
            SELECT *, unnest([order_date[:7], order_date[:4], 'all']) AS period FROM shop_orders
            WHERE status NOT IN ('Cancelled', 'Returned') AND order_date BETWEEN '2021' AND '2027'
                AND try_cast(order_date AS DATE)::VARCHAR = order_date
        )
        GROUP BY ALL ORDER BY ALL"""
    ).fetchall()
    assert collect_sorted(queries.approx_active_customers(spark, data_dir)) == [
        (period, orders, pytest.approx(buyers, rel=0.05, abs=2))
        for period, orders, buyers in exact_counts
    ]


def test_monthly_sketches_estimate_buyers_for_any_month_range(spark):
    # Each month has 100,000 buyers, half of whom also bought in the previous month.
    orders_df = spark.range(400_000).selectExpr(
        "id - id DIV 100000 * 50000 AS customer_id",
        "add_months(DATE '2023-11-15', int(id DIV 100000)) AS order_date",
    )
    anonymous_df = make_df(
        "customer_id bigint, order_date date", [(None, "2025-01-01")]
    )
    sketches_df = estimates.build_monthly_buyer_sketches(orders_df.union(anonymous_df))

    def estimate_range(start_month, end_month):
        return tuple(
            estimates.estimate_buyers_between(
                sketches_df, start_month, end_month
            ).first()
        )

    assert estimate_range("2023-12", "2024-02") == (
        300_000,
        pytest.approx(200_000, rel=0.03),
    )
    assert estimate_range("2025-01", "2025-12") == (1, 0)
    assert estimate_range("2030-01", "2030-12") == (0, 0)


def assert_valid_iqr_fences(fences, prices_by_category):
    assert {row.category for row in fences} == prices_by_category.keys()
    for row in fences:
        prices = sorted(prices_by_category[row.category])
        assert row.line_count == len(prices)
        for fraction, quartile in ((0.25, row.q1), (0.75, row.q3)):
            assert quartile in prices
            assert bisect_left(prices, quartile) <= (fraction + 0.005) * len(prices) + 1
            assert (
                bisect_right(prices, quartile) >= (fraction - 0.005) * len(prices) - 1
            )
        margin = Decimal("1.5") * (row.q3 - row.q1)
        assert (row.low_fence, row.high_fence) == (row.q1 - margin, row.q3 + margin)
        assert row.outliers == sum(
            not row.low_fence <= p <= row.high_fence for p in prices
        )


def test_price_fences_on_sample_data(spark, duck, data_dir):
    prices = duck.sql("""SELECT category, list(i.unit_price) FROM shop_order_items i
        JOIN shop_products USING (product_id) WHERE i.unit_price > 0 GROUP BY ALL""")
    fences = queries.approx_price_fences(spark, data_dir).collect()
    assert_valid_iqr_fences(fences, dict(prices.fetchall()))


def test_price_fences_for_small_null_and_blank_categories():
    prices = {None: ["0.07"] * 8 + ["99999999.99"], "": ["1.15"]}
    items = [
        make_order_line(1, n, price=p)
        for n, category_prices in enumerate(prices.values())
        for p in category_prices
    ]
    items += [
        make_order_line(1, 0, price=0),
        make_order_line(1, 0, price=None),
        make_order_line(1, None),
        make_order_line(1, 9),
    ]
    products_df = make_df(
        tables.PRODUCTS, [make_product(n, category=c) for n, c in enumerate(prices)]
    )
    fences_df = estimates.estimate_price_fences(
        make_df(tables.ORDER_ITEMS, items), products_df
    )
    assert_valid_iqr_fences(
        fences_df.collect(), {c: [*map(Decimal, p)] for c, p in prices.items()}
    )
