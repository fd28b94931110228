"""Streams end where their batch rules end, across micro-batches and restarts."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare import assert_same, data_root, duckdb_over
from rows import T0, frame

from shoprules.plans.inventory import ADMIT_ORDERS_SQL, PLACE_ORDERS_SQL
from shoprules.plans.params import AS_OF, largest
from shoprules.plans.streams import STREAM_MARK_PAID_SQL, STREAM_RESTORE_STOCK_ON_CANCEL_SQL
from shoprules.sources.tables import read_named, read_orders, table_path
from shoprules.specs import PRODUCTS
from shoprules.streaming import jobs


def _land(feed: str, source: str, key: str, parts: list[int]) -> None:
    """Write the given slices (by position in key order) of a table as separate feed files."""
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, sort_keys=[(key, "ascending")]))
    bounds = [round(i * table.num_rows / 3) for i in range(4)]
    for p in parts:
        path = os.path.join(feed, f"part-{p}.parquet")
        pq.write_table(table.slice(bounds[p], bounds[p + 1] - bounds[p]), path)
        landed = 1_700_000_000 + 60 * len(os.listdir(feed))  # files are taken by time, so no two may share one
        os.utime(path, (landed, landed))


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = os.path.join(root, "feed")
    os.makedirs(feed)
    return feed, os.path.join(root, "job")


def test_admission_survives_restart(spark, small_dir, folders):
    feed, work = folders
    source = table_path(small_dir, "order_requests")
    products = read_named(spark, small_dir, "products")
    _land(feed, source, "request_id", [0, 1])
    jobs.stream_admit_orders(spark, feed, products, work, max_files_per_trigger=1)
    _land(feed, source, "request_id", [2])
    out = jobs.stream_admit_orders(spark, feed, products, work, max_files_per_trigger=1)
    assert_same(out, duckdb_over(small_dir), ADMIT_ORDERS_SQL)


def test_placement_survives_restart(spark, small_dir, folders):
    feed, work = folders
    source = table_path(small_dir, "order_requests")
    args = (read_named(spark, small_dir, "app_users"), read_named(spark, small_dir, "customers"),
            read_named(spark, small_dir, "products"), largest(read_named(spark, small_dir, "orders"), "order_id"),
            AS_OF)
    _land(feed, source, "request_id", [0])
    jobs.stream_place_orders(spark, feed, *args, work=work, max_files_per_trigger=1)
    _land(feed, source, "request_id", [1, 2])
    out = jobs.stream_place_orders(spark, feed, *args, work=work, max_files_per_trigger=1)
    assert_same(out, duckdb_over(small_dir), PLACE_ORDERS_SQL)


def test_paid_orders_emitted_once(spark, small_dir, folders):
    feed, work = folders
    source = table_path(small_dir, "payments")
    orders = read_orders(spark, small_dir)
    _land(feed, source, "payment_id", [2, 0])
    jobs.stream_mark_paid(spark, feed, orders, work, max_files_per_trigger=1)
    _land(feed, source, "payment_id", [1])
    out = jobs.stream_mark_paid(spark, feed, orders, work, max_files_per_trigger=1)
    assert_same(out, duckdb_over(small_dir), STREAM_MARK_PAID_SQL)


def test_cancellations_restore_once(spark, small_dir, folders):
    feed, work = folders
    source = table_path(small_dir, "order_updates")
    orders, products = read_orders(spark, small_dir), read_named(spark, small_dir, "products")
    _land(feed, source, "update_id", [0, 1, 2])
    out = jobs.stream_restore_stock_on_cancel(spark, feed, orders, products, work, max_files_per_trigger=1)
    assert_same(out, duckdb_over(small_dir), STREAM_RESTORE_STOCK_ON_CANCEL_SQL)


def _requests(feed: str, name: int, rows: list[tuple[int, int]]) -> None:
    """A feed file of requests (request_id, quantity) for product 1, made up for the test."""
    schema = pq.read_schema(table_path(os.path.join(data_root(), "sf0.001"), "order_requests"))
    columns = {"request_id": [r[0] for r in rows], "product_id": [1] * len(rows), "quantity": [r[1] for r in rows]}
    path = os.path.join(feed, f"{name}.parquet")
    pq.write_table(pa.table({f.name: pa.array(columns.get(f.name, [None] * len(rows)), f.type) for f in schema}), path)
    os.utime(path, (1_700_000_000 + name, 1_700_000_000 + name))


def _product(spark, stock: int | None):
    return frame(spark, PRODUCTS, [(1, "Kettle", None, Decimal("1.00"), stock, T0)])


def test_late_requests_are_refused_before_anything_is_written(spark, folders):
    feed, work = folders
    _requests(feed, 1, [(10, 1), (11, 1)])
    jobs.stream_admit_orders(spark, feed, _product(spark, 5), work)
    _requests(feed, 2, [(9, 1)])
    with pytest.raises(Exception, match="request 9 arrived after request 11"):
        jobs.stream_admit_orders(spark, feed, _product(spark, 5), work)
    assert jobs.decisions(spark, work, jobs.ADMISSION_SCHEMA).count() == 2


@pytest.mark.parametrize("stock,accepted", [(3, [False, False]), (None, [True, True])])
def test_restocking_between_runs_is_not_seen(spark, folders, stock, accepted):
    """Stock counts from when a product is first asked for, also if that request took none."""
    feed, work = folders
    _requests(feed, 1, [(1, 5)])
    jobs.stream_admit_orders(spark, feed, _product(spark, stock), work)
    _requests(feed, 2, [(2, 5)])
    out = jobs.stream_admit_orders(spark, feed, _product(spark, 10 if stock else 0), work)
    assert [r["accepted"] for r in out.orderBy("request_id").collect()] == accepted


def test_empty_feed_gives_no_decisions(spark, folders):
    feed, work = folders
    assert jobs.stream_admit_orders(spark, feed, _product(spark, 5), work).count() == 0
