"""Named streaming jobs over a folder of shop tables.

Each job streams one feed table of the folder (the file itself serves as the
arrived input), joins the static reference tables, runs until the arrived
input is processed and returns the job's output table.  Each has the same
reference SQL as its batch counterpart, since a stream must end where the
batch rule ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_named, read_orders, table_path
from ..streaming import jobs
from .inventory import ADMIT_ORDERS_SQL, PLACE_ORDERS_SQL
from .ownership import LINK_NEW_CUSTOMERS_SQL
from .params import AS_OF, largest

ORDERS_SQL = "(SELECT DISTINCT * FROM store_orders)"


def price_request_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Order requests priced as they arrive."""
    return jobs.stream_price_orders(spark, table_path(tables_dir, "order_requests"),
                                    read_named(spark, tables_dir, "products"), work)


STREAM_PRICE_ORDERS_SQL = """
SELECT r.request_id, r.product_id, r.quantity, CAST(p.price * r.quantity AS DECIMAL(12,2)) AS total_amount
FROM order_requests r LEFT JOIN products p ON p.product_id = r.product_id
"""


def link_signup_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Customer signups linked to accounts as they arrive."""
    return jobs.stream_link_customers(spark, table_path(tables_dir, "customer_signups"),
                                      read_named(spark, tables_dir, "app_users"), work)


STREAM_LINK_CUSTOMERS_SQL = LINK_NEW_CUSTOMERS_SQL


def admit_request_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Arriving order requests admitted against stock carried across micro-batches."""
    return jobs.stream_admit_orders(spark, table_path(tables_dir, "order_requests"),
                                    read_named(spark, tables_dir, "products"), work)


STREAM_ADMIT_ORDERS_SQL = ADMIT_ORDERS_SQL


def paid_order_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Each order emitted once, as paid, when its first payment arrives."""
    return jobs.stream_mark_paid(spark, table_path(tables_dir, "payments"), read_orders(spark, tables_dir), work)


STREAM_MARK_PAID_SQL = f"""
SELECT order_id, customer_id, product_id, 'paid' AS status FROM {ORDERS_SQL} o
WHERE order_id IN (SELECT order_id FROM payments WHERE order_id IS NOT NULL)
"""


def cancellation_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Stock returned per product as cancellations arrive, once per order."""
    return jobs.stream_restore_stock_on_cancel(spark, table_path(tables_dir, "order_updates"),
                                               read_orders(spark, tables_dir),
                                               read_named(spark, tables_dir, "products"), work)


STREAM_RESTORE_STOCK_ON_CANCEL_SQL = f"""
SELECT o.product_id, CAST(sum(o.quantity) AS BIGINT) AS restored FROM {ORDERS_SQL} o
WHERE o.order_id IN (SELECT order_id FROM order_updates WHERE status = 'cancelled')
  AND coalesce(o.status <> 'cancelled', true)
  AND o.product_id IN (SELECT product_id FROM products)
GROUP BY o.product_id
"""


def place_request_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                         after: int | None = None) -> DataFrame:
    """Arriving order requests through the full insert path, stock carried across batches."""
    if after is None:
        after = largest(read_named(spark, tables_dir, "orders"), "order_id")
    return jobs.stream_place_orders(spark, table_path(tables_dir, "order_requests"),
                                    read_named(spark, tables_dir, "app_users"),
                                    read_named(spark, tables_dir, "customers"),
                                    read_named(spark, tables_dir, "products"), after, AS_OF, work)


STREAM_PLACE_ORDERS_SQL = PLACE_ORDERS_SQL
