"""Defaults, keys, conflict skipping, updates and cascading deletes."""

from __future__ import annotations

import random
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from rows import T0, frame, sample_shop, uid

from shoprules.operators.changes import (BatchRejected, accept_without_conflicts, apply_defaults, assign_serial, cascade,
                                         delete_cascade, insert, update_where)
from shoprules.specs import APP_USERS, CUSTOMERS, ORDERS, PRODUCTS

AS_OF = dt.datetime(2024, 1, 1)


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, "x", None)], "arrival long, product_name string, stock_quantity int")
    filled = apply_defaults(rows, PRODUCTS, AS_OF).first()
    assert filled["stock_quantity"] is None  # an explicit NULL stays NULL
    assert filled["created_at"] == AS_OF and filled["price"] is None
    omitted = apply_defaults(rows.drop("stock_quantity"), PRODUCTS, AS_OF).first()
    assert omitted["stock_quantity"] == 0


@pytest.mark.parametrize("width", [2, 1 << 20])
def test_serial_keys_continue_after_last_and_follow_arrival(spark, width):
    rows = spark.createDataFrame([(r, k) for r, k in [(5, None), (9, 77), (2, None), (40, None), (11, None)]],
                                 "arrival long, k long")
    every = {r["arrival"]: r["k"] for r in assign_serial(rows, "k", 100, "arrival", width).collect()}
    assert every == {2: 101, 5: 102, 9: 103, 11: 104, 40: 105}
    missing = {r["arrival"]: r["k"] for r in assign_serial(rows, "k", 100, "arrival", width, only_missing=True).collect()}
    assert missing == {2: 101, 5: 102, 9: 77, 11: 103, 40: 104}


def test_insert_fails_whole_batch_on_one_bad_row(spark):
    products = sample_shop(spark)["products"]
    good = spark.createDataFrame([(1, "New", None, Decimal("0.00"))],
                                 "arrival long, product_name string, category string, price decimal(12,2)")
    change = insert(products, good, PRODUCTS, as_of=AS_OF, order_by="arrival", after=5)
    new = change.changed.first()
    assert (new["product_id"], new["stock_quantity"], new["created_at"]) == (6, 0, AS_OF)
    assert change.table.count() == 6
    bad = spark.createDataFrame([(1, "New", None, Decimal("1.00")), (2, "x" * 101, None, Decimal("1.00"))],
                                "arrival long, product_name string, category string, price decimal(12,2)")
    with pytest.raises(BatchRejected):
        insert(products, bad, PRODUCTS, as_of=AS_OF, order_by="arrival", after=5)
    negative = good.withColumn("price", F.lit(Decimal("-0.01")).cast("decimal(12,2)"))
    with pytest.raises(BatchRejected):
        insert(products, negative, PRODUCTS, as_of=AS_OF, order_by="arrival", after=5)
    with pytest.raises(BatchRejected):  # serial keys continuing from too low an id clash with stored ones
        insert(products, good, PRODUCTS, as_of=AS_OF, order_by="arrival", after=3)


def test_conflicts_on_two_keys_keep_first_and_third(spark):
    existing = spark.createDataFrame([(100, "taken")], "id long, email string")
    batch = spark.createDataFrame([(1, 1, "x"), (2, 2, "x"), (3, 2, "y"), (4, 100, "z"), (5, 5, "taken"),
                                   (6, 6, None), (7, 7, None)], "arrival long, id long, email string")
    accepted = {r["arrival"] for r in accept_without_conflicts(existing, batch, ["id", "email"], "arrival").collect()}
    assert accepted == {1, 3, 6, 7}


def test_conflict_chain_needs_several_rounds(spark):
    existing = spark.createDataFrame([], "id long, email string")
    # Each row clashes with the one before it, alternately on id and on email.
    batch = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "b"), (4, 2, "c"), (5, 3, "c")],
                                  "arrival long, id long, email string")
    accepted = {r["arrival"] for r in accept_without_conflicts(existing, batch, ["id", "email"], "arrival").collect()}
    assert accepted == {1, 3, 5}


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_conflict_chain(spark, shuffled):
    """A thousand rows, each clashing with the next alternately on id and email, in order and in a random order."""
    places = list(range(1000))
    if shuffled:
        random.Random(4).shuffle(places)
    batch = [(arrival, (k + 1) // 2, f"mail {k // 2}" if k % 7 else None) for arrival, k in enumerate(places)]
    taken, want = set(), set()
    for arrival, key, email in batch:
        own = {key, email} - {None}
        if not own & taken:
            taken |= own
            want.add(arrival)
    existing = spark.createDataFrame([], "id long, email string")
    rows = spark.createDataFrame(batch, "arrival long, id long, email string")
    assert {r["arrival"] for r in accept_without_conflicts(existing, rows, ["id", "email"], "arrival").collect()} == want


def test_update_where_leaves_null_condition_rows(spark):
    customers = sample_shop(spark)["customers"]
    moved = update_where(customers, F.col("city") == "Northtown", {"city": F.lit("Northtown East")})
    got = {r["customer_id"]: r["city"] for r in moved.collect()}
    assert got == {1: "Northtown East", 2: "Northtown East", 3: "Southport", 4: None, 5: "Eastfield"}


def _db_with_owners(spark):
    db = sample_shop(spark)
    db["customers"] = frame(spark, CUSTOMERS, [
        (1, uid(1), "A", "a@example.test", None, None, T0),
        (2, uid(2), "B", "b@example.test", None, None, T0),
        (3, None, "C", "c@example.test", None, None, T0),
    ])
    db["orders"] = frame(spark, ORDERS, [
        (1, 1, 1, uid(2), 1, None, T0, "paid"),  # customer of user 1, owned by user 2
        (2, 3, 2, uid(1), 1, None, T0, "paid"),  # owned by user 1 directly
        (3, 3, 3, None, 1, None, T0, "paid"),
        (4, 2, 1, uid(2), 1, None, T0, "paid"),
    ])
    return db


def _removed(change):
    return {(r["table_name"], r["row_key"]) for r in change.changed.collect()}


def test_deleting_an_account_follows_both_owner_paths(spark):
    db = _db_with_owners(spark)
    keys = spark.createDataFrame([(uid(1),)], "key_text string")
    change = delete_cascade(db, "app_users", keys)
    assert _removed(change) == {("app_users", uid(1)), ("customers", "1"), ("orders", "1"), ("orders", "2"),
                                ("payments", "10"), ("payments", "11")}
    left = {r["order_id"] for r in change.table["orders"].collect()}
    assert left == {3, 4}
    orphans = change.table["payments"].join(change.table["orders"], "order_id", "left_anti").filter(
        F.col("order_id").isNotNull())
    assert {r["payment_id"] for r in orphans.collect()} == {14}  # already an orphan before the delete


def test_keys_are_matched_as_text(spark):
    db = _db_with_owners(spark)
    keys = spark.createDataFrame([(" 3",), ("03",), ("3",), ("999",)], "key_text string")
    change = delete_cascade(db, "products", keys)
    assert _removed(change) == {("products", "3"), ("orders", "3"), ("payments", "12")}


def test_deleting_orders_does_not_search_them_by_customer_product_or_owner(spark):
    db = _db_with_owners(spark)
    seeds = {"orders": spark.createDataFrame([("1", 7), ("1", 5), ("999", 1)], "key_text string, tag long")}
    removed = cascade(db, seeds, {"orders": db["orders"].union(db["orders"])})
    assert {t: sorted(tuple(r) for r in rows.collect()) for t, rows in removed.items()} == {
        "app_users": [], "customers": [], "products": [], "orders": [(1, 5)], "payments": [(10, 5), (11, 5)]}
    assert "LeftOuter" not in removed["payments"]._jdf.queryExecution().optimizedPlan().toString()


def test_new_accounts_skip_known_ids_and_fail_on_a_taken_email(spark):
    from shoprules.plans.loading import insert_accounts_skipping_ids

    start = frame(spark, APP_USERS, [(uid(1), "a@example.test", "user", T0),
                                     (uid(2), "a@example.test", "user", T0)])  # an old clash, not ours to judge
    schema = "id string, email string, role string, created_at timestamp_ntz, arrival long"
    batch = spark.createDataFrame([(uid(1), "x@example.test", "user", T0, 1), (uid(3), "B@example.test", "user", T0, 2),
                                   (uid(3), "c@example.test", "user", T0, 3), (uid(4), "b@example.test", "admin", T0, 4)],
                                  schema)
    kept = {r["id"]: r["email"] for r in insert_accounts_skipping_ids(start, batch).collect()}
    assert kept == {uid(3): "B@example.test", uid(4): "b@example.test"}
    taken = spark.createDataFrame([(uid(5), "a@example.test", "user", T0, 1)], schema)
    with pytest.raises(BatchRejected):
        insert_accounts_skipping_ids(start, taken)
