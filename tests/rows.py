"""Small hand-built shop tables for the tests.

Everything here is made up for the tests, which need orders without totals, two
orders that will tie, a product without category, one with untracked stock, one
sold out, and a customer without orders.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoprules.specs import APP_USERS, CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def uid(n: int) -> str:
    """A made-up account id for account number ``n``."""
    return f"00000000-0000-4000-8000-{n:012d}"


def frame(spark, spec, rows):
    return spark.createDataFrame(rows, spec.schema)


def sample_shop(spark):
    customers = frame(spark, CUSTOMERS, [
        (1, None, "Customer One", "one@example.test", "0100", "Northtown", T0),
        (2, None, "Customer Two", "two@example.test", "0200", "Northtown", T0),
        (3, None, "Customer Three", "three@example.test", None, "Southport", T0),
        (4, None, "Customer Four", "four@example.test", None, None, T0),
        (5, None, "Customer Five", "five@example.test", "0500", "Eastfield", T0),
    ])
    products = frame(spark, PRODUCTS, [
        (1, "Kettle", "kitchen", Decimal("40.00"), 12, T0),
        (2, "Desk lamp", None, Decimal("25.50"), None, T0),
        (3, "Rug", "home", Decimal("120.00"), 3, T0),
        (4, "Mug", "kitchen", Decimal("8.00"), 200, T0),
        (5, "Poster", "home", Decimal("15.00"), 0, T0),
    ])
    orders = frame(spark, ORDERS, [
        (1, 1, 1, None, 3, None, T0, "pending"),  # 120.00, as order 3
        (2, 1, 2, None, 2, None, T0, "pending"),  # 51.00
        (3, 2, 3, None, 1, None, T0, "pending"),  # 120.00
        (4, 3, 4, None, 10, None, T0, "pending"),  # 80.00
        (5, 5, 4, None, 1, None, T0, "pending"),  # 8.00
        (6, 2, 5, None, 4, None, T0, "pending"),  # 60.00
    ])
    users = frame(spark, APP_USERS, [
        (uid(1), "one@example.test", "user", T0),
        (uid(2), "TWO@example.test", "admin", T0),
        (uid(3), "three@example.test", "readonly", T0),
    ])
    payments = frame(spark, PAYMENTS, [
        (10, 1, "Card", Decimal("2500.00"), T0),
        (11, 1, "Card", Decimal("10.00"), T0),
        (12, 3, "Mobile", Decimal("4500.00"), T0),
        (13, None, "Card", Decimal("1.00"), T0),
        (14, 99, "Card", Decimal("1.00"), T0),
    ])
    return {"app_users": users, "customers": customers, "products": products, "orders": orders,
            "payments": payments}
