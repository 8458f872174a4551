"""Row builders for synthetic retail data, and a small dataset that can be verified by hand."""

from starloom.plans.commerce import tables
from tests.support import InMemorySource


def customer(customer_id, exported="2024-01-01", **fields):
    email = f"c{customer_id}@shop.example"
    return {
        "customer_id": customer_id,
        "exported_at": exported,
        "email": email,
        **fields,
    }


def make_product(product_id, price=10, cost=5, **fields):
    prices = {"unit_price": price, "cost_price": cost}
    return {
        "product_id": product_id,
        "product_name": f"P{product_id}",
        **prices,
        **fields,
    }


def order(order_id, customer_id=1, ordered="2023-03-01", status="Delivered", **fields):
    header = {"order_id": order_id, "customer_id": customer_id}
    return {**header, "order_date": ordered, "status": status, **fields}


def make_order_line(order_id, product_id=1, quantity=1, price=10, discount=None):
    return order_id, product_id, quantity, price, discount


_FIRST_ORDER = order(
    10, 1, "2022-03-01", ship_date="2022-03-03", shipping_cost=5, payment_method="Cash"
)

SMALL_SHOP = InMemorySource(
    {
        tables.COUNTRIES: [
            (1, "AA", "Alia"),
            (2, "AA", "Later", "North"),
            (3, "BB", "Belia"),
        ],
        tables.CURRENCIES: [(1, "EUR", 0.9, "2023-01-01")],
        tables.CUSTOMERS: [
            customer(1, "2023-01-01", loyalty_tier="Bronze", country_code="BB"),
            customer(
                1, loyalty_tier="Gold", country_code="AA", birth_date="1990-06-01"
            ),
            customer(2, loyalty_tier="Gold", country_code="aa"),
            customer(3, loyalty_tier="Bronze", country_code="BB"),
        ],
        tables.PRODUCTS: [
            make_product(1, 50, 30, category="Toys"),
            make_product(2, 10, 5),
        ],
        tables.ORDERS: [
            _FIRST_ORDER,
            _FIRST_ORDER,
            order(
                11,
                1,
                ship_date="2023-03-07",
                shipping_cost=7,
                payment_method="Credit Card",
            ),
            order(
                12,
                2,
                "2023-04-01",
                "Cancelled",
                ship_date="2023-04-02",
                shipping_cost=3,
            ),
            order(
                13,
                1,
                "2023-05-01",
                "Processing",
                shipping_cost=4,
                payment_method="Cash",
            ),
            order(14, 99, "2099-12-31", None),
        ],
        tables.ORDER_ITEMS: [
            make_order_line(10, 1, 2, 50, 10),
            make_order_line(10, 2),
            make_order_line(11, 1, 3, 50),
            make_order_line(12, 2),
            make_order_line(77, 99),
        ],
    }
)
