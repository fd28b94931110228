"""Reports and pricing on the sample shop and on odd rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from rows import T0, frame, sample_shop

from shoprules.operators import reports
from shoprules.operators.pricing import backfill_totals, price_orders
from shoprules.specs import CUSTOMERS, ORDERS, PRODUCTS


def _filled(spark):
    db = sample_shop(spark)
    return db, backfill_totals(db["orders"], db["products"])


def test_revenue_is_null_before_backfill_and_summed_after(spark):
    db, filled = _filled(spark)
    assert reports.total_revenue(db["orders"]).first()["total_revenue"] is None
    assert reports.total_revenue(filled).first()["total_revenue"] == Decimal("439.00")


def test_order_details_and_counts(spark):
    db, filled = _filled(spark)
    details = reports.order_details(filled, db["customers"], db["products"])
    assert details.count() == 6
    assert details.columns == ["order_id", "full_name", "product_name", "quantity", "total_amount", "order_date"]
    counts = reports.orders_per_customer(db["customers"], filled).collect()
    assert {r["full_name"]: r["total_orders"] for r in counts} == {
        "Customer One": 2, "Customer Two": 2, "Customer Three": 1, "Customer Four": 0, "Customer Five": 1}


def test_latest_and_highest(spark):
    _, filled = _filled(spark)
    assert [r["order_id"] for r in reports.latest_orders(filled).collect()] == [6]
    # Orders 1 and 3 tie at 120.00; the lower id wins.
    assert [r["order_id"] for r in reports.highest_orders(filled).collect()] == [1]
    assert [r["order_id"] for r in reports.orders_sorted(filled).collect()] == [1, 2, 3, 4, 5, 6]


def test_sales_summary(spark):
    db, filled = _filled(spark)
    got = {r["category"]: (r["total_sales"], r["total_orders"])
           for r in reports.sales_summary(filled, db["products"]).collect()}
    assert got == {"kitchen": (Decimal("208.00"), 3), "home": (Decimal("180.00"), 2), None: (Decimal("51.00"), 1)}


def test_null_customer_counts_in_revenue_not_details(spark):
    db = sample_shop(spark)
    extra = frame(spark, ORDERS, [(60, None, 1, None, 1, Decimal("7.00"), T0, "paid")])
    orders = db["orders"].unionByName(extra)
    assert reports.total_revenue(orders).first()["total_revenue"] == Decimal("7.00")
    ids = {r["order_id"] for r in reports.order_details(orders, db["customers"], db["products"]).collect()}
    assert 60 not in ids


def test_namesakes_merge_by_name_and_split_by_id(spark):
    db = sample_shop(spark)
    twin = frame(spark, CUSTOMERS, [(6, None, "Customer One", "other@example.test", None, None, T0)])
    customers = db["customers"].unionByName(twin)
    extra = frame(spark, ORDERS, [(60, 6, 1, None, 1, None, T0, "paid")])
    orders = db["orders"].unionByName(extra)
    by_name = {r["full_name"]: r["total_orders"] for r in reports.orders_per_customer(customers, orders).collect()}
    assert by_name["Customer One"] == 3
    by_id = {r["customer_id"]: r["total_orders"]
             for r in reports.orders_per_customer(customers, orders, by="id").collect()}
    assert by_id[1] == 2 and by_id[6] == 1


def test_price_overwrites_and_backfill_keeps_stale_totals(spark):
    db = sample_shop(spark)
    stale = frame(spark, ORDERS, [(7, 1, 1, None, 2, Decimal("1.00"), T0, "paid"),
                                  (8, 1, 42, None, 2, None, T0, "paid")])
    priced = {r["order_id"]: r["total_amount"] for r in price_orders(stale, db["products"]).collect()}
    assert priced == {7: Decimal("80.00"), 8: None}
    kept = {r["order_id"]: r["total_amount"] for r in backfill_totals(stale, db["products"]).collect()}
    assert kept == {7: Decimal("1.00"), 8: None}
    again = backfill_totals(backfill_totals(stale, db["products"]), db["products"])
    assert {r["order_id"]: r["total_amount"] for r in again.collect()} == kept


def test_total_beyond_decimal_12_2_fails(spark):
    products = frame(spark, PRODUCTS, [(1, "Big", None, Decimal("9999999999.99"), 1, T0)])
    orders = frame(spark, ORDERS, [(1, 1, 1, None, 2, None, T0, "pending")])
    with pytest.raises(Exception):
        price_orders(orders, products).collect()


def test_top_k_skips_copies_among_the_top_rows(spark):
    rows = spark.createDataFrame([(9, 1), (9, 1), (9, 1), (8, 2), (8, 2), (7, 3), (6, 4), (5, 5)] * 3,
                                 "order_id long, v int")
    top = reports.top_distinct(rows, "order_id", [F.col("order_id").desc()], 3)
    assert [r["order_id"] for r in top.collect()] == [9, 8, 7]
    everything = reports.top_distinct(rows, "order_id", [F.col("order_id").desc()], 50)
    assert [r["order_id"] for r in everything.collect()] == [9, 8, 7, 6, 5]
