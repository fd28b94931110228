"""Merging equal products, loading without violations, and customer changes against a plain model."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from compare import data_root
from rows import T0, frame

from shoprules.plans import cleaning, quality, registrations
from shoprules.sources.tables import TargetExists, read_named
from shoprules.specs import ORDERS, PRODUCTS


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request):
    return os.path.join(data_root(), request.param)


def test_equal_products_merge_into_the_first(spark):
    products = frame(spark, PRODUCTS, [
        (4, "Mug", "home", Decimal("9.00"), 5, T0), (2, "Mug", "kitchen", Decimal("8.00"), None, T0),
        (7, "Mug", None, Decimal("8.00"), 1, T0), (3, "mug", None, Decimal("8.00"), 2, T0),
        (5, "Rug", None, Decimal("1.00"), None, T0), (6, "Rug", None, Decimal("2.00"), None, T0)])
    orders = frame(spark, ORDERS, [(n, 1, p, None, 1, Decimal("3.00"), T0, "paid") for n, p in enumerate([4, 2, 3, None, 99, 6])])
    left, moved, removed = cleaning.merge_products(products, orders)
    assert {(r.product_id, r.category, r.stock_quantity) for r in left.collect()} == {
        (2, "kitchen", 6), (3, None, 2), (5, None, None)}
    assert [r.product_id for r in moved.orderBy("order_id").collect()] == [2, 2, 3, None, 99, 5]
    assert {tuple(r) for r in removed.collect()} == {(4, 2), (7, 2), (6, 5)}


def test_merging_again_finds_nothing(spark, tables_dir, tmp_path):
    cleaning.merge_duplicate_products(spark, tables_dir, str(tmp_path / "once"))
    assert cleaning.merge_duplicate_products(spark, str(tmp_path / "once"), str(tmp_path / "twice")).isEmpty()


def test_loaded_shop_has_no_violations(spark, tables_dir, tmp_path):
    out = str(tmp_path / "shop")
    refused = cleaning.load_valid_shop(spark, tables_dir, out)
    assert quality.integrity_audit(spark, out).isEmpty()
    assert read_named(spark, out, "products").groupBy("product_name").count().filter("count > 1").isEmpty()
    loaded = sum(read_named(spark, out, t).count() for t in cleaning.DISTINCT_COLUMNS)
    raw = sum(read_named(spark, tables_dir, t).count() for t in cleaning.DISTINCT_COLUMNS)
    assert loaded + refused.filter("table_name NOT IN ('orders', 'payments')").count() == raw
    with pytest.raises(TargetExists):
        cleaning.load_valid_shop(spark, tables_dir, out)


def test_failed_load_leaves_no_tables(spark, tables_dir, tmp_path, monkeypatch):
    write = cleaning.write_table

    def fail_at_orders(df, path, spec):
        if spec.name == "orders":
            raise OSError("disk full")
        write(df, path, spec)

    monkeypatch.setattr(cleaning, "write_table", fail_at_orders)
    with pytest.raises(OSError, match="disk full"):
        cleaning.load_valid_shop(spark, tables_dir, str(tmp_path / "shop"))
    assert os.listdir(tmp_path) == []


def _one_at_a_time(requests, customers, roles, policy_set):
    owners, out = dict(customers), {}
    for r in sorted(requests, key=lambda r: r.request_id):
        role = roles.get(r.acting_user_id)
        if policy_set == "documented" and role == "readonly":
            role = None
        update = r.customer_id in owners
        owner = r.user_id
        if update and owner is None:
            owner = owners[r.customer_id]
        if update and role != "admin" and (role is None or owners[r.customer_id] != r.acting_user_id):
            outcome = "skipped"
        elif role is None or r.user_id is not None and r.user_id not in roles or role != "admin" and owner != r.acting_user_id:
            outcome = "refused"
        else:
            outcome = "applied"
            if update:
                owners[r.customer_id] = owner
        out[r.request_id, policy_set] = ("update" if update else "insert", outcome, owner if outcome == "applied" else None)
    return out, owners


def test_customer_changes_as_if_made_one_at_a_time(spark, tables_dir, tmp_path):
    requests = read_named(spark, tables_dir, "order_requests").collect()
    customers = {r.customer_id: r.user_id for r in read_named(spark, tables_dir, "customers").collect()}
    roles = {r.id: r.role for r in read_named(spark, tables_dir, "app_users").collect()}
    found = registrations.apply_customer_changes(spark, tables_dir, out_dir=str(tmp_path / "out")).collect()
    got = {(r.request_id, r.policy_set): (r.command, r.outcome, r.user_id) for r in found}
    assert len(got) == len(found)
    for policy_set in ("scripted", "documented"):
        expected, owners = _one_at_a_time(requests, customers, roles, policy_set)
        assert {k: v for k, v in got.items() if k[1] == policy_set} == expected
        stored = {r.customer_id: r.user_id for r in read_named(spark, str(tmp_path / "out" / policy_set), "customers").collect()}
        assert {k: stored[k] for k in owners} == owners
        assert len(stored) - len(owners) == sum(v[:2] == ("insert", "applied") for v in expected.values())
