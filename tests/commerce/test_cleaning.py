"""Boundary-case tests for the cleaning rules applied to source exports."""

from datetime import date

from starloom.plans.commerce import rules
from tests.support import make_df, listed


def test_policy_sets_calendar_range_and_as_of_date():
    policy = rules.Policy(date(1999, 1, 1), date(1999, 12, 31), as_of=date(2000, 1, 1))
    dates_df = make_df(
        "text string, born date", [("1999-05-05", "1980-01-01"), ("2023-03-01", None)]
    )
    result_df = dates_df.select(policy.calendar_date("text"), policy.age("born"))
    assert listed(result_df) == [("1999-05-05", 20), (None, None)]


def test_payment_type_uses_first_matching_keyword():
    expected = {
        "Crypto Wallet": "Digital Wallet",
        "Bank CREDIT": "Card",
        "wire transfer": "Bank Transfer",
        "cryptocoin": "Crypto",
        "Pay Later": "BNPL",
        "": "Other",
    }
    methods_df = make_df("method string", zip(expected))
    assert (
        dict(methods_df.select("method", rules.payment_type("method")).collect())
        == expected
    )


def test_shipping_band_upper_bounds_are_inclusive():
    days_df = make_df("days smallint", zip([-1, 2, 3, 5, 6, 10, 11]))
    labels = listed(days_df.select(rules.SHIPPING_BANDS.label("days")))
    assert [
        label.split()[0] for (label,) in labels
    ] == "1-2 1-2 3-5 3-5 6-10 6-10 11+".split()
