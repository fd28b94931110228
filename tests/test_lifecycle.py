"""Placing orders and replaying order changes, on hand-built rows."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from rows import T0, frame, uid

from shoprules.operators.lifecycle import apply_updates, place_orders
from shoprules.operators.stock import mark_paid
from shoprules.plans.finance import payment_balance
from shoprules.plans.inventory import OrdersRefused, place_requested_orders
from shoprules.sources.tables import table_path, write_table
from shoprules.specs import APP_USERS, CUSTOMERS, ORDER_REQUESTS, ORDER_UPDATES, ORDERS, PAYMENTS, PRODUCTS


def _shop(spark):
    users = frame(spark, APP_USERS, [(uid(1), "u1@example.test", "user", T0), (uid(2), "a@example.test", "admin", T0)])
    customers = frame(spark, CUSTOMERS, [(1, uid(1), "C", "c@example.test", None, None, T0)])
    products = frame(spark, PRODUCTS, [
        (1, "Ten in stock", None, Decimal("2.50"), 10, T0),
        (2, "Untracked", None, Decimal("1.00"), None, T0),
        (3, "Too dear", None, Decimal("9999999999.99"), 5, T0),
    ])
    return users, customers, products


def _requests(spark, rows):
    """Rows of (request_id, acting_user_id, customer_id, product_id, user_id, quantity)."""
    return frame(spark, ORDER_REQUESTS, [(*r, Decimal("0.01"), T0) for r in rows])


def test_reasons_in_order_and_stock_only_for_accepted(spark):
    users, customers, products = _shop(spark)
    reqs = _requests(spark, [
        (1, uid(1), 1, 1, None, 6),      # accepted, owner defaults to the actor
        (2, uid(1), 1, 1, uid(2), 1),    # a user ordering for someone else: policy
        (3, None, 1, 1, None, 1),        # nobody acting: policy
        (4, uid(1), 1, 1, None, 5),      # more than the 4 left: stock
        (5, uid(1), 9, 1, None, 1),      # unknown customer: constraint
        (6, uid(1), 1, 1, None, 0),      # quantity below 1: constraint
        (7, uid(2), 1, 3, None, 2),      # total beyond decimal(12,2): constraint
        (8, uid(2), 1, 1, uid(1), 4),    # an admin ordering for a user: accepted, takes the rest
        (9, uid(1), 1, 2, None, 500),    # untracked stock: accepted
        (10, uid(9), 1, 1, uid(9), 1),   # owner is not an account: constraint
    ])
    got = {r["request_id"]: (r["order_id"], r["accepted"], r["reason"], r["user_id"], r["total_amount"],
                             r["stock_after"])
           for r in place_orders(reqs, users, customers, products, after=100, pieces=4).collect()}
    assert got == {
        1: (101, True, None, uid(1), Decimal("15.00"), 4),
        2: (102, False, "policy", uid(2), Decimal("2.50"), 4),
        3: (103, False, "policy", None, Decimal("2.50"), 4),
        4: (104, False, "stock", uid(1), Decimal("12.50"), 4),
        5: (105, False, "constraint", uid(1), Decimal("2.50"), 4),
        6: (106, False, "constraint", uid(1), Decimal("0.00"), 4),
        7: (107, False, "constraint", uid(2), None, 5),
        8: (108, True, None, uid(1), Decimal("10.00"), 0),
        9: (109, True, None, uid(1), Decimal("500.00"), None),
        10: (110, False, "constraint", uid(9), Decimal("2.50"), 0),
    }


def _updates(spark, rows):
    """Rows of (update_id, order_id, acting_user_id, quantity, status, user_id)."""
    return frame(spark, ORDER_UPDATES, [(*r, T0) for r in rows])


def test_updates_see_earlier_updates_of_the_same_order(spark):
    users, _, _ = _shop(spark)
    orders = frame(spark, ORDERS, [
        (1, 1, 1, uid(1), 3, None, T0, "pending"),
        (2, 1, 1, None, 2, None, T0, "PAID"),
    ])
    ups = _updates(spark, [
        (1, 1, uid(1), None, "shipped", None),     # owner changes status: applied
        (2, 1, uid(1), 0, None, None),             # quantity 0: refused
        (3, 1, uid(1), None, None, uid(2)),        # hands the order to someone else: refused
        (4, 1, uid(2), None, None, uid(2)),        # admin reassigns: applied
        (5, 1, uid(1), None, "cancelled", None),   # no longer the owner: skipped
        (6, 1, uid(2), None, "cancelled", None),   # admin cancels: applied, 3 back to stock
        (7, 1, uid(2), None, "cancelled", None),   # already cancelled: applied, nothing back
        (8, 2, uid(2), 4, None, None),             # stored status invalid: refused
        (9, 2, uid(2), 4, "paid", None),           # admin fixes status: applied, owner becomes admin
        (10, 77, uid(2), 1, None, None),           # no such order
    ])
    got = {r["update_id"]: (r["outcome"], r["status"], r["quantity"], r["user_id"], r["restored"])
           for r in apply_updates(ups, orders, users).collect()}
    assert got == {
        1: ("applied", "shipped", 3, uid(1), None),
        2: ("refused", None, None, None, None),
        3: ("refused", None, None, None, None),
        4: ("applied", "shipped", 3, uid(2), None),
        5: ("skipped", None, None, None, None),
        6: ("applied", "cancelled", 3, uid(2), 3),
        7: ("applied", "cancelled", 3, uid(2), None),
        8: ("refused", None, None, None, None),
        9: ("applied", "paid", 4, uid(2), None),
        10: ("no_order", None, None, None, None),
    }


def test_order_paid_twice_is_one_paid_row(spark):
    orders = frame(spark, ORDERS, [(1, 1, 1, None, 1, None, T0, "cancelled"), (2, 1, 1, None, 1, None, T0, None)])
    payments = frame(spark, PAYMENTS, [(1, 1, None, Decimal("1.00"), T0), (2, 1, None, Decimal("-1.00"), None),
                                       (3, None, None, Decimal("5.00"), T0), (4, 9, None, Decimal("5.00"), T0)])
    got = {r["order_id"]: r["status"] for r in mark_paid(orders, payments).collect()}
    assert got == {1: "paid", 2: None}


def test_replay_in_pieces_of_a_hot_order_matches_one_pass(spark):
    users, _, _ = _shop(spark)
    extra = frame(spark, APP_USERS, [(uid(3), "u3@example.test", "user", T0), (uid(4), "u4@example.test", "readonly", T0)])
    users = users.unionByName(extra)
    orders = frame(spark, ORDERS, [
        (1, 1, 1, uid(1), 3, None, T0, "pending"),
        (2, 1, 1, None, 2, None, T0, "PAID"),
        (3, 1, 1, uid(3), 1, None, T0, None),
    ])
    rng = random.Random(11)
    actors = [uid(1), uid(2), uid(3), uid(4), uid(9), None]
    rows = []
    for i in range(1, 400):
        order = 1 if rng.random() < 0.6 else rng.choice([2, 3, 4])  # order 1 is hot; order 4 does not exist
        rows.append((i * 2, order, rng.choice(actors), rng.choice([None, None, 0, 1, 4]),
                     rng.choice([None, None, "paid", "cancelled", "shipped", "on hold"]),
                     rng.choice([None, None, None, uid(1), uid(3)])))
    ups = _updates(spark, rows)

    def outcomes(pieces):
        return sorted(tuple(r) for r in apply_updates(ups, orders, users, pieces=pieces).collect())

    one_pass = outcomes(1)
    assert outcomes(60) == one_pass
    assert outcomes(None) == one_pass


def test_payment_balance_states(spark, tmp_path):
    orders = frame(spark, ORDERS, [
        (1, 1, 1, None, 1, Decimal("10.00"), T0, None),
        (1, 1, 1, None, 1, Decimal("10.00"), T0, None),   # a re-delivered copy
        (2, 1, 1, None, 1, Decimal("10.00"), T0, None),
        (3, 1, 1, None, 1, Decimal("10.00"), T0, None),
        (4, 1, 1, None, 1, None, T0, None),
        (5, 1, 1, None, 1, Decimal("10.00"), T0, None),
    ])
    payments = frame(spark, PAYMENTS, [
        (1, 1, None, Decimal("5.00"), T0), (2, 1, None, Decimal("5.00"), T0), (2, 1, None, Decimal("5.00"), T0),
        (3, 2, None, Decimal("5.00"), T0),
        (4, 3, None, Decimal("15.00"), T0), (5, 3, None, Decimal("-2.00"), T0),
        (6, 4, None, Decimal("1.00"), T0), (7, None, None, Decimal("9.00"), T0),
    ])
    folder = str(tmp_path)
    write_table(orders, table_path(folder, "orders"), ORDERS)
    write_table(payments, table_path(folder, "payments"), PAYMENTS)
    write_table(frame(spark, PRODUCTS, []), table_path(folder, "products"), PRODUCTS)
    got = {r["order_id"]: (r["paid_amount"], r["payment_count"], r["balance"], r["state"])
           for r in payment_balance(spark, folder).collect()}
    assert got == {
        1: (Decimal("10.00"), 2, Decimal("0.00"), "paid"),
        2: (Decimal("5.00"), 1, Decimal("5.00"), "part_paid"),
        3: (Decimal("13.00"), 2, Decimal("-3.00"), "over_paid"),
        4: (Decimal("1.00"), 1, None, "no_total"),
        5: (Decimal("0.00"), 0, Decimal("10.00"), "unpaid"),
    }


def test_raise_mode_refuses_the_whole_batch(spark, small_dir):
    with pytest.raises(OrdersRefused):
        place_requested_orders(spark, small_dir, on_error="raise")
