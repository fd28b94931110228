"""Typed reads and writes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from rows import sample_shop

from shoprules.sources import tables
from shoprules.sources.tables import (SchemaMismatch, TargetExists, WithoutCopies, load_tables, read_orders, read_table,
                                      write_table)
from shoprules.specs import ORDERS, PRODUCTS


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_write_modes(spark):
    products = sample_shop(spark)["products"]
    path = os.path.join(_folder(), "products.parquet")
    write_table(products, path, PRODUCTS, "error")
    assert read_table(spark, path, PRODUCTS).count() == 5
    with pytest.raises(TargetExists):
        write_table(products, path, PRODUCTS, "error")
    write_table(products.limit(2), path, PRODUCTS, "ignore")
    assert read_table(spark, path, PRODUCTS).count() == 5
    write_table(products.limit(2), path, PRODUCTS, "overwrite")
    assert read_table(spark, path, PRODUCTS).count() == 2


def test_read_refuses_a_file_with_other_types(spark):
    products = sample_shop(spark)["products"]
    path = os.path.join(_folder(), "products.parquet")
    products.withColumn("stock_quantity", products["stock_quantity"].cast("long")).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, PRODUCTS)
    other = os.path.join(_folder(), "orders.parquet")
    products.write.parquet(other)
    with pytest.raises(SchemaMismatch):
        read_table(spark, other, ORDERS)


def test_write_refuses_wrong_types(spark):
    products = sample_shop(spark)["products"]
    with pytest.raises(SchemaMismatch):
        write_table(products.withColumn("price", products["price"].cast("double")),
                    os.path.join(_folder(), "p.parquet"), PRODUCTS)


def test_loading_refuses_existing_targets_unless_overwriting(spark, small_dir):
    target = _folder()
    names = ("products", "orders")
    first = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in
             load_tables(spark, small_dir, target, names).collect()}
    assert first["products"][0] == first["products"][1]
    assert first["orders"][0] >= first["orders"][1]  # re-delivered order rows are kept once
    with pytest.raises(TargetExists):
        load_tables(spark, small_dir, target, names)
    again = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in
             load_tables(spark, small_dir, target, names, overwrite=True).collect()}
    assert again == first


@pytest.mark.parametrize("step", [1, 2])
def test_overwrite_that_breaks_while_moving(spark, monkeypatch, step):
    """Whichever move fails, the old table stays in place and nothing else is left."""
    products, folder, moves = sample_shop(spark)["products"], _folder(), []
    path = os.path.join(folder, "products.parquet")
    write_table(products, path, PRODUCTS)
    rename = tables._rename

    def breaks(fs, source, target):
        moves.append(target)
        if len(moves) == step:
            raise OSError("made up for the test")
        rename(fs, source, target)
    monkeypatch.setattr(tables, "_rename", breaks)
    with pytest.raises(OSError):
        write_table(products.limit(2), path, PRODUCTS, "overwrite")
    assert read_table(spark, path, PRODUCTS).count() == 5
    assert os.listdir(folder) == ["products.parquet"]


def test_overwritten_table_can_be_restored(spark):
    products, path = sample_shop(spark)["products"], os.path.join(_folder(), "products.parquet")
    write_table(products, path, PRODUCTS)
    old = write_table(products.limit(2), path, PRODUCTS, "overwrite")
    assert read_table(spark, path, PRODUCTS).count() == 2
    assert read_table(spark, old, PRODUCTS).count() == 5


def test_failed_first_write_leaves_nothing(spark):
    products, folder = sample_shop(spark)["products"], _folder()
    broken = products.withColumn("product_name", F.raise_error(F.lit("no")).cast("string"))
    with pytest.raises(Exception):
        write_table(broken, os.path.join(folder, "products.parquet"), PRODUCTS)
    assert os.listdir(folder) == []


def test_failed_overwrite_keeps_the_old_table(spark):
    products, folder = sample_shop(spark)["products"], _folder()
    path = os.path.join(folder, "products.parquet")
    write_table(products, path, PRODUCTS)
    broken = products.withColumn("product_name", F.when(F.col("product_id") == 3, F.raise_error(F.lit("no"))).otherwise("x"))
    with pytest.raises(Exception):
        write_table(broken, path, PRODUCTS, "overwrite")
    assert read_table(spark, path, PRODUCTS).count() == 5
    assert os.listdir(folder) == ["products.parquet"]


def test_copies_are_looked_for_after_the_shuffle_and_only_where_there_can_be_any(spark, tmp_path):
    rows = sample_shop(spark)["orders"]
    path = str(tmp_path / "store_orders.parquet")
    rows.union(rows).write.parquet(path)
    orders = read_orders(spark, str(tmp_path))
    assert orders.count() == rows.count()
    plan = orders._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]
    assert read_orders(spark, {"orders": WithoutCopies(path)}).count() == 2 * rows.count()
