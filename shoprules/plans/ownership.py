"""Named jobs for pricing and for linking rows to their owning accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import normalised_email
from ..operators.identity import default_owner, link_customers, link_new_customers, propagate_owner
from ..operators.pricing import backfill_totals, price_orders
from ..sources.tables import fresh_output_dir, read_named, read_orders, write_table
from ..specs import CUSTOMERS, ORDERS
from .params import NotGiven, account_or_first, first_account_sql

ORDERS_SQL = "(SELECT DISTINCT * FROM store_orders)"
# Accounts reduced to one per normalised email (spaces trimmed, lower-cased), smallest id winning.
ACCOUNTS_BY_EMAIL_SQL = "(SELECT lower(trim(email, ' ')) AS nemail, min(id) AS uid FROM app_users GROUP BY 1)"


def reprice_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's total set to current price times quantity."""
    orders = read_orders(spark, tables_dir)
    return price_orders(orders, read_named(spark, tables_dir, "products")).select("order_id", "total_amount")


PRICE_ORDERS_SQL = f"""
SELECT o.order_id, CAST(p.price * o.quantity AS DECIMAL(12,2)) AS total_amount
FROM {ORDERS_SQL} o LEFT JOIN products p ON o.product_id = p.product_id
"""


def backfill_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing order totals filled from current price times quantity; stored ones kept."""
    orders = read_orders(spark, tables_dir)
    return backfill_totals(orders, read_named(spark, tables_dir, "products")).select("order_id", "total_amount")


BACKFILL_ORDER_TOTALS_SQL = f"""
SELECT o.order_id, coalesce(o.total_amount, CAST(p.price * o.quantity AS DECIMAL(12,2))) AS total_amount
FROM {ORDERS_SQL} o LEFT JOIN products p ON o.product_id = p.product_id
"""


def default_order_owners(spark: SparkSession, tables_dir: str, acting_user: str | None | type[NotGiven] = NotGiven) -> DataFrame:
    """Orders without an owner take the acting account (default: first 'user' account)."""
    acting_user = account_or_first(read_named(spark, tables_dir, "app_users"), acting_user, "user")
    return default_owner(read_orders(spark, tables_dir), acting_user).select("order_id", "user_id")


DEFAULT_ORDER_OWNER_SQL = f"""
SELECT order_id, coalesce(user_id, {first_account_sql('user')}) AS user_id FROM {ORDERS_SQL} o
"""


def link_customers_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unowned customers linked to the account with their normalised email."""
    return link_customers(read_named(spark, tables_dir, "customers"),
                          read_named(spark, tables_dir, "app_users")).select("customer_id", "user_id")


LINK_CUSTOMERS_BY_EMAIL_SQL = f"""
SELECT c.customer_id, coalesce(c.user_id, a.uid) AS user_id
FROM customers c LEFT JOIN {ACCOUNTS_BY_EMAIL_SQL} a ON lower(trim(c.email, ' ')) = a.nemail
"""


def link_customer_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving customers linked by normalised email; a match replaces a supplied owner."""
    return link_new_customers(read_named(spark, tables_dir, "customer_signups"),
                              read_named(spark, tables_dir, "app_users")).select("signup_id", "user_id")


LINK_NEW_CUSTOMERS_SQL = f"""
SELECT s.signup_id, coalesce(a.uid, s.user_id) AS user_id
FROM customer_signups s LEFT JOIN {ACCOUNTS_BY_EMAIL_SQL} a ON lower(trim(s.email, ' ')) = a.nemail
"""


def propagate_order_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unowned orders take their customer's owner."""
    return propagate_owner(read_orders(spark, tables_dir),
                           read_named(spark, tables_dir, "customers")).select("order_id", "user_id")


PROPAGATE_ORDER_OWNER_SQL = f"""
SELECT o.order_id, coalesce(o.user_id, c.user_id) AS user_id
FROM {ORDERS_SQL} o LEFT JOIN customers c ON o.customer_id = c.customer_id
"""


def identity_link_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The one-off owner backfill: link customers by email, then orders to their customer's owner.

    Writes the linked customers and the orders with propagated owners, and
    returns one row per changed row: ``table_name, row_key, user_id``.
    """
    out_dir = out_dir or fresh_output_dir(spark, "identity_link_backfill")
    customers = read_named(spark, tables_dir, "customers")
    orders = read_orders(spark, tables_dir)
    linked = link_customers(customers, read_named(spark, tables_dir, "app_users"))
    write_table(linked, f"{out_dir}/customers.parquet", CUSTOMERS, "error")
    linked = spark.read.schema(CUSTOMERS.schema).parquet(f"{out_dir}/customers.parquet")
    owned = propagate_owner(orders, linked)
    write_table(owned, f"{out_dir}/store_orders.parquet", ORDERS, "error")
    owned = spark.read.schema(ORDERS.schema).parquet(f"{out_dir}/store_orders.parquet")
    changed_customers = (linked.join(customers.select("customer_id", F.col("user_id").alias("_before")), "customer_id")
                         .filter(F.col("_before").isNull() & F.col("user_id").isNotNull())
                         .select(F.lit("customers").alias("table_name"), F.col("customer_id").alias("row_key"),
                                 "user_id"))
    changed_orders = (owned.join(orders.select("order_id", F.col("user_id").alias("_before")), "order_id")
                      .filter(F.col("_before").isNull() & F.col("user_id").isNotNull())
                      .select(F.lit("orders").alias("table_name"), F.col("order_id").alias("row_key"), "user_id"))
    return changed_customers.unionByName(changed_orders)


IDENTITY_LINK_BACKFILL_SQL = f"""
WITH linked AS (
  SELECT c.customer_id, c.user_id AS before, coalesce(c.user_id, a.uid) AS user_id
  FROM customers c LEFT JOIN {ACCOUNTS_BY_EMAIL_SQL} a ON lower(trim(c.email, ' ')) = a.nemail)
SELECT 'customers' AS table_name, customer_id AS row_key, user_id FROM linked
WHERE before IS NULL AND user_id IS NOT NULL
UNION ALL
SELECT 'orders', o.order_id, l.user_id
FROM {ORDERS_SQL} o JOIN linked l ON o.customer_id = l.customer_id
WHERE o.user_id IS NULL AND l.user_id IS NOT NULL
"""


def owner_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders owned by another account than their customer's owner.

    Both owners must be set.  Such orders are reached by a cascading delete
    of either account, which is why deletes follow both owner paths.
    """
    owners = read_named(spark, tables_dir, "customers").select("customer_id", F.col("user_id").alias("customer_owner"))
    orders = read_orders(spark, tables_dir, where=F.col("user_id").isNotNull() & F.col("customer_id").isNotNull())
    return (orders.join(owners, "customer_id")
            .filter(F.col("customer_owner").isNotNull() & (F.col("customer_owner") != F.col("user_id")))
            .select("order_id", "customer_id", F.col("user_id").alias("order_owner"), "customer_owner"))


OWNER_MISMATCHES_SQL = f"""
SELECT o.order_id, o.customer_id, o.user_id AS order_owner, c.user_id AS customer_owner
FROM {ORDERS_SQL} o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.user_id IS NOT NULL AND c.user_id IS NOT NULL AND o.user_id <> c.user_id
"""


def _collisions(rows: DataFrame, table: str, key: str) -> DataFrame:
    rows = (rows.filter(F.col("email").isNotNull())
            .select(F.col(key).cast("string").alias("row_key"), "email",
                    normalised_email("email").alias("normalised_email")))
    groups = (rows.groupBy("normalised_email")
              .agg(F.count(F.lit(1)).alias("rows_sharing"), F.countDistinct("email").alias("_spellings"))
              .filter(F.col("_spellings") > 1).drop("_spellings"))
    return rows.join(groups, "normalised_email").select(
        F.lit(table).alias("table_name"), "row_key", "email", "normalised_email",
        F.col("rows_sharing").cast("long"))


def email_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and customers whose emails differ as typed but match once trimmed and lower-cased.

    One row per account or customer in such a group, with the normalised
    email and how many rows of its table share it.  Colliding accounts are the
    ones linking by email chooses between (the smallest id wins); colliding
    customers would be linked to the same account.
    """
    return (_collisions(read_named(spark, tables_dir, "app_users"), "app_users", "id")
            .unionByName(_collisions(read_named(spark, tables_dir, "customers"), "customers", "customer_id")))


EMAIL_COLLISIONS_SQL = """
WITH r AS (
  SELECT 'app_users' AS table_name, id AS row_key, email FROM app_users WHERE email IS NOT NULL
  UNION ALL
  SELECT 'customers', CAST(customer_id AS VARCHAR), email FROM customers WHERE email IS NOT NULL),
n AS (SELECT *, lower(trim(email, ' ')) AS normalised_email FROM r),
g AS (SELECT table_name, normalised_email, count(*) AS k FROM n GROUP BY 1, 2 HAVING count(DISTINCT email) > 1)
SELECT n.table_name, n.row_key, n.email, n.normalised_email, CAST(g.k AS BIGINT) AS rows_sharing
FROM n JOIN g ON g.table_name = n.table_name AND g.normalised_email = n.normalised_email
"""
