"""Property tests: admission and conflict skipping follow row-at-a-time models; cascades leave no orphans."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rows import T0, frame, uid
from test_stock import _admitted, model

from shoprules.operators.changes import accept_without_conflicts, delete_cascade
from shoprules.specs import APP_USERS, CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

requests = st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(-1, 9))), max_size=40)
stocks = st.dictionaries(st.integers(1, 3), st.one_of(st.none(), st.integers(-2, 15)), min_size=1)


@SLOW
@given(requests, stocks, st.sampled_from([1, 2, 7, 40]))
def test_admission_matches_model(spark, reqs, stock, pieces):
    rows = [(i + 1, p, q) for i, (p, q) in enumerate(reqs)]
    got = _admitted(spark, rows, stock, pieces)
    assert got == model(rows, stock)
    # Stock is conserved: what is left equals the start minus what was accepted.
    for p, s in stock.items():
        if s is None:
            continue
        taken = sum(q for r, pp, q in rows if pp == p and r in got and got[r][1])
        left = [got[r][2] for r, pp, _ in sorted(rows) if pp == p and r in got]
        assert (left[-1] if left else s) == s - taken


links = st.lists(st.tuples(st.integers(1, 5), st.integers(1, 4), st.integers(0, 4)), min_size=1, max_size=25)


@SLOW
@given(links, st.sampled_from(["app_users", "customers", "products", "orders"]), st.sets(st.integers(0, 6)))
def test_cascades_leave_no_orphans(spark, order_links, table, picked):
    users = frame(spark, APP_USERS, [(uid(n), f"u{n}@example.test", "user", T0) for n in range(1, 5)])
    customers = frame(spark, CUSTOMERS, [(c, uid(c % 4 + 1), f"C{c}", f"c{c}@example.test", None, None, T0)
                                         for c in range(1, 6)])
    products = frame(spark, PRODUCTS, [(p, f"P{p}", None, Decimal("1.00"), 1, T0) for p in range(1, 5)])
    orders = frame(spark, ORDERS, [(i + 1, c, p, uid(o) if o else None, 1, None, T0, None)
                                   for i, (c, p, o) in enumerate(order_links)])
    payments = frame(spark, PAYMENTS, [(10 * i + k, i + 1, None, Decimal("1.00"), T0)
                                       for i in range(len(order_links)) for k in range(2)])
    db = {"app_users": users, "customers": customers, "products": products, "orders": orders, "payments": payments}
    keys = {"app_users": [uid(n) for n in picked], "customers": [str(n) for n in picked],
            "products": [str(n) for n in picked], "orders": [str(n) for n in picked]}[table]
    change = delete_cascade(db, table, spark.createDataFrame([(k,) for k in keys], "key_text string"))
    after = change.table
    orphans = (after["orders"].join(after["customers"], "customer_id", "left_anti").count()
               + after["orders"].join(after["products"], "product_id", "left_anti").count()
               + after["orders"].filter(F.col("user_id").isNotNull())
               .join(after["app_users"].select(F.col("id").alias("user_id")), "user_id", "left_anti").count()
               + after["customers"].filter(F.col("user_id").isNotNull())
               .join(after["app_users"].select(F.col("id").alias("user_id")), "user_id", "left_anti").count()
               + after["payments"].join(after["orders"], "order_id", "left_anti").count())
    assert orphans == 0
    removed = change.changed.count()
    before = sum(df.count() for df in db.values())
    assert before - sum(df.count() for df in after.values()) == removed


def _greedy(existing, batch):
    """Row-at-a-time model: accept a row unless a key clashes with an existing or accepted row."""
    taken = [set(v for v in col if v is not None) for col in zip(*existing)] if existing else [set(), set()]
    accepted = set()
    for arrival, a, b in sorted(batch):
        if (a is not None and a in taken[0]) or (b is not None and b in taken[1]):
            continue
        accepted.add(arrival)
        if a is not None:
            taken[0].add(a)
        if b is not None:
            taken[1].add(b)
    return accepted


keys = st.one_of(st.none(), st.integers(0, 6))


@SLOW
@given(st.lists(st.tuples(keys, keys), max_size=4), st.lists(st.tuples(keys, keys), min_size=1, max_size=18))
def test_conflict_skipping_matches_model(spark, existing, rows):
    batch = [(i + 1, a, b) for i, (a, b) in enumerate(rows)]
    ex = spark.createDataFrame(existing, "id long, email long")
    df = spark.createDataFrame(batch, "arrival long, id long, email long")
    got = {r["arrival"] for r in accept_without_conflicts(ex, df, ["id", "email"], "arrival").collect()}
    assert got == _greedy(existing, batch)
