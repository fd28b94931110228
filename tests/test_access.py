"""Row policies for a given account."""

from __future__ import annotations

import pytest
from rows import T0, frame, sample_shop, uid

from shoprules.operators.access import (DOCUMENTED, SCRIPTED, PolicyViolation, Principal, access_audit,
                                        insert_allowed, resolve, scope, visible)
from shoprules.plans import access, ownership, reporting
from shoprules.sources.tables import read_orders
from shoprules.specs import ORDER_REQUESTS, ORDERS


def _orders(spark):
    return frame(spark, ORDERS, [
        (1, 1, 1, uid(1), 1, None, T0, "paid"),
        (2, 1, 1, uid(2), 1, None, T0, "paid"),
        (3, 1, 1, None, 1, None, T0, "paid"),
    ])


def _ids(df):
    return sorted(r["order_id"] for r in df.collect())


def test_roles_come_from_the_stored_account(spark):
    users = sample_shop(spark)["app_users"]
    assert resolve(users, uid(2)) == Principal(uid(2), "admin")
    assert resolve(users, uid(9)) == Principal(uid(9), None)
    assert resolve(users, None) == Principal(None, None)


def test_scripted_reads(spark):
    orders = _orders(spark)
    assert _ids(visible(orders, "orders", Principal(uid(1), "user"))) == [1]
    assert _ids(visible(orders, "orders", Principal(uid(2), "admin"))) == [1, 2, 3]
    assert _ids(visible(orders, "orders", Principal(uid(9), None))) == []
    assert _ids(visible(orders, "orders", Principal(None, None))) == []
    assert visible(sample_shop(spark)["products"], "products", Principal(uid(2), "admin")).count() == 0


def test_readonly_differs_between_policy_sets(spark):
    orders = _orders(spark)
    ro = Principal(uid(1), "readonly")
    assert _ids(visible(orders, "orders", ro, SCRIPTED, "update")) == [1]
    assert _ids(visible(orders, "orders", ro, DOCUMENTED, "update")) == []
    assert _ids(visible(orders, "orders", ro, DOCUMENTED, "select")) == [1, 2, 3]


@pytest.mark.parametrize("role,table,command,expected", [
    ("user", "orders", "delete", "none"), ("user", "products", "select", "none"),
    ("admin", "products", "insert", "all"), ("readonly", "customers", "insert", "none"),
])
def test_documented_matrix(role, table, command, expected):
    assert scope(DOCUMENTED, role, table, command) == expected


def test_audit_counts_every_account_table_and_command(spark):
    db = sample_shop(spark)
    orders = _orders(spark)
    rows = access_audit(db["app_users"], db["customers"], orders, db["products"]).collect()
    assert len(rows) == 3 * 2 * 3 * 3
    got = {(r["user_id"], r["policy_set"], r["table_name"], r["command"]): r["allowed_rows"] for r in rows}
    assert got[(uid(1), "scripted", "orders", "delete")] == 1
    assert got[(uid(1), "documented", "orders", "delete")] == 0
    assert got[(uid(2), "scripted", "orders", "select")] == 3
    assert got[(uid(2), "scripted", "products", "select")] == 0
    assert got[(uid(3), "documented", "products", "select")] == 5


def test_insert_check_reports_or_raises(spark):
    users = sample_shop(spark)["app_users"]
    requests = frame(spark, ORDER_REQUESTS, [
        (1, uid(1), 1, 1, None, 1, None, T0),     # own order: allowed
        (2, uid(1), 1, 1, uid(3), 1, None, T0),   # for someone else: denied
        (3, uid(2), 1, 1, uid(3), 1, None, T0),   # admin: allowed
        (4, None, 1, 1, uid(1), 1, None, T0),     # nobody acting: denied
        (5, uid(9), 1, 1, None, 1, None, T0),     # not an account: denied
    ])
    got = {r["request_id"]: r["allowed"] for r in insert_allowed(requests, users).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False}
    with pytest.raises(PolicyViolation):
        insert_allowed(requests, users, on_error="raise")
    assert insert_allowed(requests.filter("request_id IN (1, 3)"), users, on_error="raise").count() == 2


def test_without_a_user_nothing_protected_is_read(spark, small_dir):
    """``None`` is nobody, not a request to pick an account."""
    for job in (access.owned_rows, access.admin_or_owned_rows, access.documented_visible_rows,
                reporting.user_order_summary, reporting.orders_with_owner):
        assert job(spark, small_dir, None).count() == 0
    counts = {r["table_name"]: r["visible_rows"] for r in access.visible_row_counts(spark, small_dir, None).collect()}
    assert counts["customers"] == counts["orders"] == counts["products"] == 0
    owners = ownership.default_order_owners(spark, small_dir, None)
    assert owners.filter("user_id IS NULL").count() == read_orders(spark, small_dir).filter("user_id IS NULL").count() > 0
