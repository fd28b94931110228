"""Named report jobs over a folder of shop tables.

Each job reads the tables it needs from ``tables_dir`` and returns a
DataFrame.  Beside each job is the SQL that states the same result over the
raw tables, kept as a reference for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ..operators import reports
from ..operators.access import SCRIPTED, policy_filter, resolve
from ..operators.identity import owned_by
from ..operators.pricing import backfill_totals
from ..sources.tables import fresh_output_dir, read_named, read_orders, write_table
from ..specs import ORDERS
from .params import NotGiven, account_or_first, first_account_sql

ORDERS_SQL = "(SELECT DISTINCT * FROM store_orders)"


def order_details_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its customer's and product's names, quantity, total and date."""
    return reports.order_details(read_orders(spark, tables_dir), read_named(spark, tables_dir, "customers"),
                                 read_named(spark, tables_dir, "products"))


ORDER_DETAILS_SQL = f"""
SELECT o.order_id, c.full_name, p.product_name, o.quantity, o.total_amount, o.order_date
FROM {ORDERS_SQL} o
JOIN customers c ON o.customer_id = c.customer_id
JOIN products p ON o.product_id = p.product_id
"""


def order_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented summary view: names, quantity, total and status per order."""
    return reports.order_summary(read_orders(spark, tables_dir), read_named(spark, tables_dir, "customers"),
                                 read_named(spark, tables_dir, "products"))


ORDER_SUMMARY_SQL = f"""
SELECT o.order_id, c.full_name, p.product_name, o.quantity, o.total_amount, o.status
FROM {ORDERS_SQL} o
JOIN customers c ON o.customer_id = c.customer_id
JOIN products p ON o.product_id = p.product_id
"""


def orders_per_customer_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order counts per customer name; namesakes merge, 0 for names without orders."""
    return reports.orders_per_customer(read_named(spark, tables_dir, "customers"),
                                       read_orders(spark, tables_dir), by="name")


ORDERS_PER_CUSTOMER_SQL = f"""
SELECT c.full_name, CAST(count(o.order_id) AS BIGINT) AS total_orders
FROM customers c LEFT JOIN {ORDERS_SQL} o ON o.customer_id = c.customer_id
GROUP BY c.full_name
"""


def orders_per_customer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order counts per customer, namesakes kept apart, 0 for customers without orders."""
    return reports.orders_per_customer(read_named(spark, tables_dir, "customers"),
                                       read_orders(spark, tables_dir), by="id")


ORDERS_PER_CUSTOMER_BY_ID_SQL = f"""
SELECT c.customer_id, c.full_name, CAST(count(o.order_id) AS BIGINT) AS total_orders
FROM customers c LEFT JOIN {ORDERS_SQL} o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.full_name
"""


def total_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the sum of all order totals, NULL totals skipped."""
    return reports.total_revenue(read_orders(spark, tables_dir))


TOTAL_REVENUE_SQL = f"""
SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue FROM {ORDERS_SQL} o
"""


def sales_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and order counts per product category."""
    return reports.sales_summary(read_orders(spark, tables_dir), read_named(spark, tables_dir, "products"))


SALES_SUMMARY_SQL = f"""
SELECT p.category, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_sales,
       CAST(count(*) AS BIGINT) AS total_orders
FROM {ORDERS_SQL} o JOIN products p ON o.product_id = p.product_id
GROUP BY p.category
"""


def orders_sorted_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with keys, quantity and total by ascending order id.

    The stored rows are range-partitioned on order_id once: copies land in
    the same partition, so removing them needs no second shuffle, and the
    final order is a sort within each range.
    """
    stored = read_named(spark, tables_dir, "orders").select(
        "order_id", "customer_id", "product_id", "quantity", "total_amount")
    return reports.orders_sorted(stored.repartitionByRange("order_id").dropDuplicates(["order_id"]))


ORDERS_SORTED_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, total_amount FROM {ORDERS_SQL} o ORDER BY order_id
"""


def latest_order_report(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The ``n`` orders with the highest order id.

    Read as stored (re-delivered copies included) and reduced only among the
    top rows, so the whole order table is never shuffled.
    """
    orders = read_named(spark, tables_dir, "orders").select("order_id", "product_id", "quantity", "total_amount")
    return reports.top_distinct(orders, "order_id", [F.col("order_id").desc()], n)


LATEST_ORDER_SQL = f"""
SELECT order_id, product_id, quantity, total_amount FROM {ORDERS_SQL} o
ORDER BY order_id DESC LIMIT 1
"""


def highest_order_report(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The ``n`` orders with the largest totals, NULL totals last, ties to the lower id.

    Like ``latest_order_report``, copies are removed only among the top rows.
    """
    orders = read_named(spark, tables_dir, "orders").select("order_id", "product_id", "quantity", "total_amount")
    return reports.top_distinct(orders, "order_id",
                                [F.col("total_amount").desc_nulls_last(), F.col("order_id").asc()], n)


HIGHEST_ORDER_SQL = f"""
SELECT order_id, product_id, quantity, total_amount FROM {ORDERS_SQL} o
ORDER BY total_amount DESC NULLS LAST, order_id ASC LIMIT 1
"""


def basic_shop_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill missing totals, store the backfilled orders, and report order details.

    The report is read back from the stored table, so rerunning it on the
    stored orders gives the same rows.
    """
    out_dir = out_dir or fresh_output_dir(spark, "basic_shop_reports")
    filled = backfill_totals(read_orders(spark, tables_dir), read_named(spark, tables_dir, "products"))
    path = f"{out_dir}/store_orders.parquet"
    write_table(filled, path, ORDERS, "error")
    stored = spark.read.schema(ORDERS.schema).parquet(path)
    return reports.order_details(stored, read_named(spark, tables_dir, "customers"),
                                 read_named(spark, tables_dir, "products"))


BASIC_SHOP_REPORTS_SQL = f"""
SELECT o.order_id, c.full_name, p.product_name, o.quantity,
       coalesce(o.total_amount, CAST(p.price * o.quantity AS DECIMAL(12,2))) AS total_amount, o.order_date
FROM {ORDERS_SQL} o
JOIN customers c ON o.customer_id = c.customer_id
JOIN products p ON o.product_id = p.product_id
"""


def user_order_summary(spark: SparkSession, tables_dir: str, user_id: str | None | type[NotGiven] = NotGiven) -> DataFrame:
    """The order summary rows an account may read under the scripted policies.

    Only the orders are filtered; customer and product lookups are not.
    Without ``user_id`` the first account with role 'user' is used.
    """
    users = read_named(spark, tables_dir, "app_users")
    principal = resolve(users, account_or_first(users, user_id, "user"))
    orders = read_orders(spark, tables_dir, where=policy_filter(principal, "orders", "select", SCRIPTED))
    return reports.order_summary(orders, read_named(spark, tables_dir, "customers"),
                                 read_named(spark, tables_dir, "products"))


USER_ORDER_SUMMARY_SQL = f"""
WITH u AS (SELECT {first_account_sql('user')} AS uid),
     r AS (SELECT (SELECT role FROM app_users WHERE id = (SELECT uid FROM u)) AS role)
SELECT o.order_id, c.full_name, p.product_name, o.quantity, o.total_amount, o.status
FROM {ORDERS_SQL} o
JOIN customers c ON o.customer_id = c.customer_id
JOIN products p ON o.product_id = p.product_id
WHERE (SELECT role FROM r) = 'admin' OR o.user_id = (SELECT uid FROM u)
"""


def orders_with_owner(spark: SparkSession, tables_dir: str, user_id: str | None | type[NotGiven] = NotGiven) -> DataFrame:
    """All columns of the orders owned by one account (default: first 'user' account)."""
    users = read_named(spark, tables_dir, "app_users")
    return read_orders(spark, tables_dir, where=owned_by(account_or_first(users, user_id, "user")))


ORDERS_OF_USER_SQL = f"""
SELECT * FROM {ORDERS_SQL} o WHERE user_id = {first_account_sql('user')}
"""
