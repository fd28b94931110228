"""Stock rules: sequential admission checked against a row-at-a-time model."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from rows import T0, frame

from shoprules.operators import stock
from shoprules.operators.stock import (StockShortfall, admission_batch, admit, deduct_stock, newly_cancelled,
                                       restore_stock, stock_shortfalls)
from shoprules.specs import ORDER_REQUESTS, ORDERS, PRODUCTS


def _products(spark, stocks: dict[int, int | None]):
    return frame(spark, PRODUCTS, [(p, f"P{p}", None, Decimal("1.00"), s, T0) for p, s in stocks.items()])


def _requests(spark, rows):
    """Rows of (request_id, product_id, quantity)."""
    return frame(spark, ORDER_REQUESTS, [(r, None, 1, p, None, q, None, T0) for r, p, q in rows])


def model(rows, stocks):
    """Row-at-a-time admission: the behaviour being reproduced."""
    remaining = dict(stocks)
    out = {}
    for r, p, q in sorted(rows):
        if q is None or q < 1 or p not in stocks:
            continue
        s = remaining[p]
        ok = s is None or q <= s
        if ok and s is not None:
            remaining[p] = s - q
        out[r] = (p, ok, remaining[p])
    return out


def _admitted(spark, rows, stocks, pieces=None):
    batch = admission_batch(_requests(spark, rows), _products(spark, stocks))
    return {r["request_id"]: (r["product_id"], r["accepted"], r["stock_after"])
            for r in admit(batch, pieces).collect()}


def test_refused_order_uses_no_stock(spark):
    rows = [(1, 1, 6), (2, 1, 5), (3, 1, 4)]
    got = _admitted(spark, rows, {1: 10})
    assert got == {1: (1, True, 4), 2: (1, False, 4), 3: (1, True, 0)}


def test_untracked_and_negative_stock(spark):
    rows = [(1, 1, 3), (2, 2, 1), (3, 2, 1), (4, 3, 0), (5, 9, 1)]
    got = _admitted(spark, rows, {1: None, 2: -2, 3: 5})
    assert got == {1: (1, True, None), 2: (2, False, -2), 3: (2, False, -2)}


@pytest.mark.parametrize("pieces", [None, 1, 16, 100])
def test_matches_row_at_a_time_model_in_any_number_of_pieces(spark, pieces):
    rng = random.Random(7)
    stocks = {p: rng.choice([None, 0, 3, 10, 25, 60]) for p in range(1, 6)}
    rows = []
    for r in range(1, 240):
        p = 1 if rng.random() < 0.4 else rng.randint(1, 7)  # product 1 is hot; 6 and 7 are unknown
        rows.append((r * 3, p, rng.choice([None, -1, 0, 1, 2, 3, 5, 8, 13])))
    assert _admitted(spark, rows, stocks, pieces) == model(rows, stocks)


def test_stock_in_the_hundreds_of_millions_over_many_pieces(spark):
    rng = random.Random(3)
    rows = [(r, 1, rng.choice([1, 5000, 40_000_000, 90_000_000])) for r in range(1, 200)]
    stocks = {1: 400_000_000}
    assert _admitted(spark, rows, stocks, 20) == model(rows, stocks)


def test_shortfalls_allow_exact_stock(spark):
    rows = [(1, 1, 4), (2, 1, 6), (3, 1, 1), (4, 2, 100)]
    short = stock_shortfalls(_requests(spark, rows), _products(spark, {1: 10, 2: None}), 2).collect()
    assert [(r["request_id"], r["running_demand"], r["stock_quantity"]) for r in short] == [(3, 11, 10)]


def test_only_products_that_run_short_are_put_in_order(spark, monkeypatch):
    sorted_products = []

    def noted(rows, *args):
        sorted_products.extend(r.product_id for r in rows.select("product_id").distinct().collect())
        return running_total(rows, *args)
    running_total = stock.running_total
    monkeypatch.setattr(stock, "running_total", noted)
    requests = _requests(spark, [(1, 1, 4), (2, 1, 6), (3, 2, 5), (4, 2, 1), (5, 3, 9)])
    short = stock_shortfalls(requests, _products(spark, {1: 10, 2: 5, 3: None}), 2).collect()
    assert [r.request_id for r in short] == [4]
    assert sorted_products == [2]


def test_deduct_stock_and_shortfall_names_product(spark):
    products = _products(spark, {1: 10, 2: None, 3: 7})
    batch = _requests(spark, [(1, 1, 4), (2, 1, 6), (3, 2, 9)])
    got = {r["product_id"]: r["stock_quantity"] for r in deduct_stock(products, batch).collect()}
    assert got == {1: 0, 2: None, 3: 7}
    with pytest.raises(StockShortfall, match="product 1"):
        deduct_stock(products, _requests(spark, [(1, 1, 11)]))


def test_cancel_restores_once(spark):
    products = _products(spark, {1: 5, 2: None})
    orders = frame(spark, ORDERS, [
        (1, 1, 1, None, 2, None, T0, "paid"),
        (2, 1, 1, None, 3, None, T0, "cancelled"),
        (3, 1, 2, None, 4, None, T0, None),
    ])
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,)], "order_id long")
    back = newly_cancelled(orders, ids.distinct())
    got = {r["product_id"]: r["stock_quantity"] for r in restore_stock(products, back).collect()}
    assert got == {1: 7, 2: None}
