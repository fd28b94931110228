"""Constraint checks on odd rows."""

from __future__ import annotations

from decimal import Decimal

from rows import T0, frame, uid

from shoprules.operators.constraints import (check_enums, check_foreign_keys, check_not_null, check_ranges,
                                             check_types, check_unique, integrity_audit)
from shoprules.specs import APP_USERS, CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS


def _rules(df):
    return {(r["table_name"], r["row_key"], r["rule"]) for r in df.collect()}


def _db(spark):
    users = frame(spark, APP_USERS, [
        (uid(1), "a@example.test", "user", T0),
        (uid(2), "A@example.test", "Admin", T0),  # differs only in case: no clash
        ("NOT-A-UUID", "c@example.test", "readonly", None),
        (uid(4), "a@example.test", None, T0),
    ])
    customers = frame(spark, CUSTOMERS, [
        (1, uid(1), "x" * 100 + "   ", "p@example.test", "1" * 21, "Town", T0),
        (2, uid(9), "y" * 101, "q@example.test", None, None, T0),
        (3, None, None, "", None, None, T0),
    ])
    products = frame(spark, PRODUCTS, [
        (1, "Free", None, Decimal("0.00"), 0, T0),
        (2, "Debt", None, Decimal("-0.01"), -1, T0),
        (3, "Untracked", None, Decimal("1.00"), None, T0),
    ])
    orders = frame(spark, ORDERS, [
        (1, 1, 1, uid(1), 1, None, T0, "paid"),
        (1, 1, 1, uid(1), 1, None, T0, "paid"),
        (2, 1, 9, uid(1), 0, None, T0, "PAID"),
        (3, None, 2, None, 2, None, T0, None),
    ])
    payments = frame(spark, PAYMENTS, [(1, 1, "x" * 51, Decimal("1.00"), T0), (2, 7, None, Decimal("1.00"), T0)])
    return {"app_users": users, "customers": customers, "products": products, "orders": orders,
            "payments": payments}


def test_not_null_counts_empty_text_as_present(spark):
    db = _db(spark)
    got = _rules(check_not_null(db["customers"], CUSTOMERS)) | _rules(check_not_null(db["orders"], ORDERS))
    assert got == {("customers", "3", "not_null:full_name"), ("orders", "3", "not_null:customer_id")}


def test_ranges_pass_zero_and_null(spark):
    assert _rules(check_ranges(_db(spark)["products"], PRODUCTS)) == {
        ("products", "2", "range:price"), ("products", "2", "range:stock_quantity")}
    assert _rules(check_ranges(_db(spark)["orders"], ORDERS)) == {("orders", "2", "range:quantity")}


def test_enums_compare_exactly(spark):
    db = _db(spark)
    assert _rules(check_enums(db["app_users"], APP_USERS)) == {("app_users", uid(2), "enum:role")}
    assert _rules(check_enums(db["orders"], ORDERS)) == {("orders", "2", "enum:status")}


def test_unique_is_case_sensitive_and_counts_copies_once(spark):
    db = _db(spark)
    assert _rules(check_unique(db["app_users"], APP_USERS)) == {
        ("app_users", uid(1), "unique:email"), ("app_users", uid(4), "unique:email")}
    assert _rules(check_unique(db["orders"], ORDERS)) == {("orders", "1", "unique:order_id")}


def test_types_ignore_trailing_spaces_and_check_uuids(spark):
    db = _db(spark)
    got = _rules(check_types(db["customers"], CUSTOMERS)) | _rules(check_types(db["app_users"], APP_USERS))
    assert got == {("customers", "1", "type:phone"), ("customers", "2", "type:full_name"),
                   ("app_users", "NOT-A-UUID", "type:id")}


def test_foreign_keys_and_full_audit(spark):
    db = _db(spark)
    fk = _rules(check_foreign_keys(db))
    assert fk == {("customers", "2", "foreign_key:user_id"), ("orders", "2", "foreign_key:product_id"),
                  ("payments", "2", "foreign_key:order_id")}
    audit = _rules(integrity_audit(db))
    assert fk <= audit and ("payments", "1", "type:payment_method") in audit
    assert ("app_users", uid(4), "not_null:role") in audit
