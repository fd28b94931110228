"""Linking customers and orders to accounts by normalised email."""

from __future__ import annotations

from rows import T0, frame, uid

from shoprules.operators.identity import default_owner, link_customers, link_new_customers, propagate_owner
from shoprules.specs import APP_USERS, CUSTOMERS, ORDERS


def _users(spark):
    return frame(spark, APP_USERS, [
        (uid(5), "Same@Example.test", "user", T0),
        (uid(3), "same@example.test", "user", T0),  # differs only in case: the smaller id wins
        (uid(7), "tab@example.test", "user", T0),
    ])


def test_spaces_link_tabs_do_not(spark):
    customers = frame(spark, CUSTOMERS, [
        (1, None, "A", "  SAME@example.test ", None, None, T0),
        (2, None, "B", "tab@example.test\t", None, None, T0),
        (3, uid(9), "C", "same@example.test", None, None, T0),  # already owned: kept
        (4, None, "D", "nobody@example.test", None, None, T0),
    ])
    got = {r["customer_id"]: r["user_id"] for r in link_customers(customers, _users(spark)).collect()}
    assert got == {1: uid(3), 2: None, 3: uid(9), 4: None}


def test_new_customers_take_the_match_over_a_supplied_owner(spark):
    rows = spark.createDataFrame([(1, uid(9), "same@example.test"), (2, uid(9), "nobody@example.test"),
                                  (3, None, None)], "signup_id long, user_id string, email string")
    got = {r["signup_id"]: r["user_id"] for r in link_new_customers(rows, _users(spark)).collect()}
    assert got == {1: uid(3), 2: uid(9), 3: None}


def test_orders_take_their_customers_owner_only_when_unowned(spark):
    customers = frame(spark, CUSTOMERS, [(1, uid(1), "A", "a@example.test", None, None, T0)])
    orders = frame(spark, ORDERS, [(1, 1, 1, None, 1, None, T0, None), (2, 1, 1, uid(2), 1, None, T0, None),
                                   (3, None, 1, None, 1, None, T0, None), (4, 5, 1, None, 1, None, T0, None)])
    got = {r["order_id"]: r["user_id"] for r in propagate_owner(orders, customers).collect()}
    assert got == {1: uid(1), 2: uid(2), 3: None, 4: None}
    defaulted = {r["order_id"]: r["user_id"] for r in default_owner(orders, uid(8)).collect()}
    assert defaulted == {1: uid(8), 2: uid(2), 3: uid(8), 4: uid(8)}


def test_owner_backfill_is_idempotent(spark):
    customers = frame(spark, CUSTOMERS, [
        (1, None, "A", " SAME@example.test", None, None, T0),
        (2, None, "B", "nobody@example.test", None, None, T0),
    ])
    orders = frame(spark, ORDERS, [(1, 1, 1, None, 1, None, T0, None), (2, 2, 1, None, 1, None, T0, None)])
    linked = link_customers(customers, _users(spark))
    owned = propagate_owner(orders, linked)
    again_linked = link_customers(linked, _users(spark))
    again_owned = propagate_owner(owned, again_linked)
    assert sorted(linked.collect()) == sorted(again_linked.collect())
    assert sorted(owned.collect()) == sorted(again_owned.collect())
    assert {r["order_id"]: r["user_id"] for r in owned.collect()} == {1: uid(3), 2: None}
