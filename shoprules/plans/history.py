"""Every version of every order, with the period in which it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import line_total
from ..operators.lifecycle import apply_updates
from ..operators.sequence import rank_in_order, running_total
from ..sources.tables import fresh_output_dir, read_db, read_named
from .inventory import order_changes_sql

VERSION = ["order_id", "version", "quantity", "status", "total_amount", "user_id", "update_id", "valid_from"]


def order_versions(updates: DataFrame, orders: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Version 0 is the stored order; each applied update adds the next one.

    Updates apply in the order in which they were made, not in which they arrived.  A version holds from
    ``valid_from`` (NULL: from the start) up to, but not at, ``valid_to`` (NULL: still).
    """
    made = rank_in_order(updates.withColumn("_made", F.struct("updated_at", "update_id")), "_made", "_place")
    in_turn = made.withColumn("update_id", F.col("_place"))
    applied = apply_updates(in_turn.drop("_made", "_place"), orders, users).filter("outcome = 'applied'")
    numbered = running_total(applied, "update_id", ["order_id"], out="version").withColumnRenamed("update_id", "_place")
    # Only changed orders are met with their product: all orders of a popular one would fill a single task.
    later = (numbered.join(made.select("_place", "_made"), "_place").join(orders.select("order_id", "product_id"), "order_id")
             .join(products.select("product_id", "price"), "product_id", "left")
             .withColumn("total_amount", line_total("price", "quantity"))
             .select("order_id", F.col("version").cast("int").alias("version"), "quantity", "status", "total_amount", "user_id",
                     F.col("_made.update_id").alias("update_id"), F.col("_made.updated_at").alias("valid_from")))
    stored = orders.select("order_id", F.lit(0).alias("version"), "quantity", "status", "total_amount", "user_id",
                           F.lit(None).cast("long").alias("update_id"), F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    # The next version is met by its number, so an order with very many versions is never gathered.
    ends = later.select("order_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return stored.unionByName(later).join(ends, ["order_id", "version"], "left").select(*VERSION, "valid_to")


def orders_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The version of each order that held at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.filter((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def write_order_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the order change feed by time and store the history as ``order_history`` below ``out_dir``."""
    path = f"{out_dir or fresh_output_dir(spark, 'order_history')}/order_history.parquet"
    db = read_db(spark, tables_dir)
    order_versions(read_named(spark, tables_dir, "order_updates"), db["orders"], db["products"],
                   db["app_users"]).write.parquet(path)
    return spark.read.parquet(path)


ORDER_HISTORY_SQL = order_changes_sql(in_order="upd.updated_at, upd.update_id") + """,
v AS (
  SELECT order_id, 0 AS version, quantity, status, total_amount, user_id, NULL::BIGINT AS update_id,
         NULL::TIMESTAMP AS valid_from FROM o
  UNION ALL
  SELECT w.order_id, CAST(row_number() OVER (PARTITION BY w.order_id ORDER BY w.rn) AS INTEGER), w.q, w.st,
         CAST(p.price * w.q AS DECIMAL(12,2)), w.own, w.update_id, x.updated_at
  FROM walk w JOIN o ON o.order_id = w.order_id LEFT JOIN products p ON p.product_id = o.product_id
  JOIN order_updates x ON x.update_id = w.update_id WHERE w.outcome = 'applied')
SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY version) AS valid_to FROM v
"""
