"""All waiting feeds in turn, against a model that handles one row at a time."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from compare import _rows, spark_rows
from rows import T0, frame, sample_shop, uid

from shoprules.plans import feeds
from shoprules.plans.history import order_versions
from shoprules.sources.tables import path_exists, shared_work_dir, table_path
from shoprules.specs import SPECS, STATUSES

COLUMNS = ["order_id", "customer_id", "product_id", "user_id", "quantity", "total_amount", "status"]


def _email(text):
    return text.strip(" ").lower()


def _short(text, most):
    return text is None or len(text.rstrip(" ")) <= most


class Shop:
    """Stored tables as dictionaries by key, changed one row at a time."""

    def __init__(self, folder: str):
        self.folder = folder
        self.users, self.customers, self.products, self.orders, self.payments = (
            {r[SPECS[t].key]: r for r in self.rows(t)} for t in ("app_users", "customers", "products", "orders", "payments"))

    def rows(self, name: str) -> list[dict]:
        return sorted(pq.read_table(table_path(self.folder, name)).to_pylist(), key=lambda r: r[SPECS[name].key])

    def is_admin(self, user) -> bool:
        return user in self.users and self.users[user]["role"] == "admin"

    def total(self, product, quantity):
        return self.products[product]["price"] * quantity if product in self.products else None

    def load_customers(self) -> None:
        by_email: dict = {}
        for user in sorted(self.users):
            by_email.setdefault(_email(self.users[user]["email"]), user)
        last, emails = max(self.customers), {c["email"] for c in self.customers.values()}
        for s in self.rows("customer_signups"):
            key = s["customer_id"]
            if key is None:
                last += 1
                key = last
            owner = by_email.get(_email(s["email"]), s["user_id"]) if s["email"] is not None else s["user_id"]
            valid = (s["full_name"] is not None and s["email"] is not None and _short(s["full_name"], 100)
                     and _short(s["email"], 100) and _short(s["phone"], 20) and _short(s["city"], 50)
                     and (owner is None or owner in self.users))
            if valid and key not in self.customers and s["email"] not in emails:
                self.customers[key] = {"customer_id": key, "user_id": owner}
                emails.add(s["email"])

    def place(self) -> None:
        order_id = max(self.orders)
        for r in self.rows("order_requests"):
            order_id += 1
            actor, owner = r["acting_user_id"], r["user_id"] or r["acting_user_id"]
            if not self.is_admin(actor) and (actor is None or owner != actor):
                continue
            product, quantity = self.products.get(r["product_id"]), r["quantity"]
            if (product is None or r["customer_id"] not in self.customers or owner not in self.users
                    or quantity is None or quantity < 1 or abs(product["price"] * quantity) > Decimal("9999999999.99")):
                continue
            if product["stock_quantity"] is not None:
                if product["stock_quantity"] < quantity:
                    continue
                product["stock_quantity"] -= quantity
            self.orders[order_id] = {"order_id": order_id, "customer_id": r["customer_id"], "product_id": r["product_id"],
                                     "user_id": owner, "quantity": quantity, "status": "pending",
                                     "total_amount": self.total(r["product_id"], quantity)}

    def pay(self) -> None:
        self.payments = {k: p for k, p in self.payments.items() if p["order_id"] is None or p["order_id"] in self.orders}
        for p in self.payments.values():
            if p["order_id"] is not None:
                self.orders[p["order_id"]]["status"] = "paid"

    def change(self) -> None:
        for u in self.rows("order_updates"):
            order, actor = self.orders.get(u["order_id"]), u["acting_user_id"]
            admin = self.is_admin(actor)
            if order is None or not admin and (actor is None or order["user_id"] != actor):
                continue
            new = {c: order[c] if u[c] is None else u[c] for c in ("quantity", "status", "user_id")}
            if (new["quantity"] is None or new["quantity"] < 1 or new["status"] not in (None, *STATUSES)
                    or not admin and new["user_id"] != actor):
                continue
            order.update(new, user_id=new["user_id"] or actor, total_amount=self.total(order["product_id"], new["quantity"]))

    def delete(self) -> None:
        tables = {"app_users": self.users, "customers": self.customers, "orders": self.orders}
        gone: dict = {t: set() for t in tables}
        for r in self.rows("delete_requests"):
            rows = {str(k): v for k, v in tables.get(r["target_table"], {}).items()} if r["target_key"] else {}
            row, actor = rows.get((r["target_key"] or "").strip(" ")), r["acting_user_id"]
            if row is not None and (r["target_table"] == "app_users" or self.is_admin(actor)
                                    or actor is not None and row["user_id"] == actor):
                gone[r["target_table"]].add(row[SPECS[r["target_table"]].key])
        gone["customers"] |= {k for k, c in self.customers.items() if c["user_id"] in gone["app_users"]}
        self.orders = {k: o for k, o in self.orders.items() if k not in gone["orders"]
                       and o["customer_id"] not in gone["customers"] and o["user_id"] not in gone["app_users"]}


def test_feeds_build_on_each_other(spark, small_dir):
    shop = Shop(small_dir)
    for step in (shop.load_customers, shop.place, shop.pay, shop.change, shop.delete):
        step()
    out = f"{shared_work_dir(spark)}/feeds"
    orders = feeds.run_waiting_feeds(spark, small_dir, out_dir=out)
    assert orders.columns == COLUMNS
    assert spark_rows(orders)[1] == _rows(shop.orders.values(), COLUMNS)
    refused = {r["feed"] for r in spark.read.parquet(f"{out}/refused_rows.parquet").select("feed").distinct().collect()}
    assert refused == {"customer_signups", "order_requests", "payments", "order_updates", "delete_requests"}
    left = spark.read.parquet(f"{out}/payments.parquet").filter("order_id IS NOT NULL")
    assert left.join(orders, "order_id", "left_anti").isEmpty()


def test_a_failing_step_leaves_nothing(spark, small_dir, monkeypatch):
    def fail(*args, **options):
        raise RuntimeError("stopped for the test")
    monkeypatch.setattr(feeds, "carry_out_delete_requests", fail)
    out = f"{shared_work_dir(spark)}/failed-feeds"
    before = set(os.listdir(shared_work_dir(spark)))
    with pytest.raises(RuntimeError, match="stopped for the test"):
        feeds.run_waiting_feeds(spark, small_dir, out_dir=out)
    assert not path_exists(spark, out)
    assert not [f for f in set(os.listdir(shared_work_dir(spark))) - before if "feed" in f]


def test_only_changed_orders_are_met_with_their_product(spark):
    db = sample_shop(spark)
    updates = frame(spark, SPECS["order_updates"], [(1, 1, uid(1), 2, None, None, T0)])
    plan = order_versions(updates, db["orders"], db["products"], db["app_users"])._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    priced = next(i for i, line in enumerate(joins) if "(product_id" in line)
    assert "(order_id" in joins[priced + 1] and joins[priced + 1].index("Join ") > joins[priced].index("Join ")
