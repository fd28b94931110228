"""Named row-access jobs: what an account may read, and screening of changes by actor."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.access import (DOCUMENTED, Principal, access_audit, acting_roles, insert_allowed, is_admin,
                                may_insert, owns, policy_filter, resolve, visible)
from ..sources.tables import fresh_output_dir, read_db, read_named, read_orders, read_payments, write_table
from ..specs import TableSpec
from .params import NotGiven, account_or_first, first_account_sql

ORDERS_SQL = "(SELECT DISTINCT * FROM store_orders)"


def _principal(spark, tables_dir, user_id, default_role) -> Principal:
    users = read_named(spark, tables_dir, "app_users")
    return resolve(users, account_or_first(users, user_id, default_role))


def _keys(frames: list[tuple[str, DataFrame, str]]) -> DataFrame:
    parts = [df.select(F.lit(t).alias("table_name"), F.col(k).cast("long").alias("row_key")) for t, df, k in frames]
    return reduce(lambda a, b: a.unionByName(b), parts)


def owned_rows(spark: SparkSession, tables_dir: str, user_id: str | None | type[NotGiven] = NotGiven) -> DataFrame:
    """Customers and orders an account owns (owner rule only; default: first 'user' account)."""
    p = _principal(spark, tables_dir, user_id, "user")
    mine = F.col("user_id") == F.lit(p.user_id) if p.role is not None else F.lit(False)
    return _keys([("customers", read_named(spark, tables_dir, "customers").filter(mine), "customer_id"),
                  ("orders", read_orders(spark, tables_dir, where=mine), "order_id")])


def _owned_sql(role: str, condition: str) -> str:
    uid = first_account_sql(role)
    return f"""
WITH u AS (SELECT {uid} AS uid, (SELECT role FROM app_users WHERE id = {uid}) AS role)
SELECT 'customers' AS table_name, customer_id AS row_key FROM customers, u WHERE {condition}
UNION ALL
SELECT 'orders', order_id FROM {ORDERS_SQL} o, u WHERE {condition}
"""


RLS_SELECT_OWN_SQL = _owned_sql("user", "u.role IS NOT NULL AND user_id = u.uid")


def admin_or_owned_rows(spark: SparkSession, tables_dir: str,
                        user_id: str | None | type[NotGiven] = NotGiven) -> DataFrame:
    """Customers and orders visible under the scripted admin-or-owner policies (default: first admin)."""
    p = _principal(spark, tables_dir, user_id, "admin")
    return _keys([("customers", visible(read_named(spark, tables_dir, "customers"), "customers", p), "customer_id"),
                  ("orders", read_orders(spark, tables_dir, where=policy_filter(p, "orders")), "order_id")])


RLS_SELECT_ADMIN_SQL = _owned_sql("admin", "(u.role = 'admin' OR (u.role IS NOT NULL AND user_id = u.uid))")


def documented_visible_rows(spark: SparkSession, tables_dir: str,
                            user_id: str | None | type[NotGiven] = NotGiven) -> DataFrame:
    """Rows readable under the documented role matrix (default: first readonly account)."""
    p = _principal(spark, tables_dir, user_id, "readonly")
    return _keys([
        ("customers", visible(read_named(spark, tables_dir, "customers"), "customers", p, DOCUMENTED), "customer_id"),
        ("orders", read_orders(spark, tables_dir, where=policy_filter(p, "orders", "select", DOCUMENTED)), "order_id"),
        ("products", visible(read_named(spark, tables_dir, "products"), "products", p, DOCUMENTED), "product_id"),
    ])


_RO_UID = first_account_sql("readonly")
RLS_SELECT_READONLY_SQL = f"""
WITH u AS (SELECT {_RO_UID} AS uid, (SELECT role FROM app_users WHERE id = {_RO_UID}) AS role)
SELECT 'customers' AS table_name, customer_id AS row_key FROM customers, u
WHERE u.role IN ('admin', 'readonly') OR (u.role = 'user' AND user_id = u.uid)
UNION ALL
SELECT 'orders', order_id FROM {ORDERS_SQL} o, u
WHERE u.role IN ('admin', 'readonly') OR (u.role = 'user' AND user_id = u.uid)
UNION ALL
SELECT 'products', product_id FROM products, u WHERE u.role IN ('admin', 'readonly')
"""


def visible_row_counts(spark: SparkSession, tables_dir: str,
                       user_id: str | None | type[NotGiven] = NotGiven) -> DataFrame:
    """Rows of each table an account can read under the scripted policies (default: first 'user').

    Products are protected without a policy, so they show 0 for everyone.
    """
    p = _principal(spark, tables_dir, user_id, "user")
    tables = {
        "app_users": visible(read_named(spark, tables_dir, "app_users"), "app_users", p),
        "customers": visible(read_named(spark, tables_dir, "customers"), "customers", p),
        "products": visible(read_named(spark, tables_dir, "products"), "products", p),
        "orders": read_orders(spark, tables_dir, where=policy_filter(p, "orders")),
        "payments": visible(read_payments(spark, tables_dir), "payments", p),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("visible_rows")).select(F.lit(t).alias("table_name"), "visible_rows")
             for t, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


_USER_UID = first_account_sql("user")
RLS_DEFAULT_DENY_SQL = f"""
WITH u AS (SELECT {_USER_UID} AS uid, (SELECT role FROM app_users WHERE id = {_USER_UID}) AS role)
SELECT 'app_users' AS table_name, (SELECT count(*) FROM app_users) AS visible_rows
UNION ALL SELECT 'customers', (SELECT count(*) FROM customers, u
                               WHERE u.role = 'admin' OR (u.role IS NOT NULL AND user_id = u.uid))
UNION ALL SELECT 'products', 0
UNION ALL SELECT 'orders', (SELECT count(*) FROM {ORDERS_SQL} o, u
                            WHERE u.role = 'admin' OR (u.role IS NOT NULL AND user_id = u.uid))
UNION ALL SELECT 'payments', (SELECT count(*) FROM (SELECT DISTINCT * FROM payments))
"""


def screen_order_inserts(spark: SparkSession, tables_dir: str, on_error: str = "reject") -> DataFrame:
    """Whether each requested order may be inserted by its acting account.

    The owner defaults to the actor before the check; admins insert any
    order, others only orders they own; a missing or unknown actor is denied.
    ``on_error="raise"`` fails the whole batch on the first denied request.
    """
    return insert_allowed(read_named(spark, tables_dir, "order_requests"), read_named(spark, tables_dir, "app_users"),
                          on_error)


RLS_INSERT_SQL = """
SELECT r.request_id,
       coalesce(a.role IS NOT NULL AND (a.role = 'admin' OR coalesce(r.user_id, r.acting_user_id) = r.acting_user_id),
                false) AS allowed
FROM order_requests r LEFT JOIN app_users a ON a.id = r.acting_user_id
"""


def judged_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order changes with ``actor_role`` and the ``outcome`` each has on its own."""
    orders = read_orders(spark, tables_dir).select("order_id", F.col("user_id").alias("owner"), F.lit(True).alias("_found"))
    updates = acting_roles(read_named(spark, tables_dir, "order_updates"), read_named(spark, tables_dir, "app_users"))
    judged = updates.join(orders, "order_id", "left")
    admin = is_admin()
    outcome = (F.when(~F.coalesce(F.col("_found"), F.lit(False)), "skipped")
               .when(~admin & ~owns(F.col("owner"), F.col("acting_user_id")), "skipped")
               .when(~admin & F.col("user_id").isNotNull()
                     & ~F.coalesce(F.col("user_id") == F.col("acting_user_id"), F.lit(False)), "refused")
               .otherwise("applied"))
    return judged.withColumn("outcome", outcome)


def screen_order_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order change judged alone against the stored order.

    'skipped' when the order is missing or the actor (not an admin) does not
    own it; 'refused' when a non-admin hands the order to someone else;
    otherwise 'applied'.
    """
    return judged_updates(spark, tables_dir).select("update_id", "outcome")


RLS_UPDATE_SQL = f"""
SELECT u.update_id,
       CASE WHEN o.order_id IS NULL THEN 'skipped'
            WHEN coalesce(a.role = 'admin', false) THEN 'applied'
            WHEN NOT coalesce(o.user_id = u.acting_user_id, false) THEN 'skipped'
            WHEN u.user_id IS NOT NULL AND NOT coalesce(u.user_id = u.acting_user_id, false) THEN 'refused'
            ELSE 'applied' END AS outcome
FROM order_updates u LEFT JOIN {ORDERS_SQL} o ON o.order_id = u.order_id
LEFT JOIN app_users a ON a.id = u.acting_user_id
"""


def judged_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletion requests on customers, orders and products with ``actor_role``, whether the row ``exists``,
    and whether the scripted policies let the actor delete it (``allowed``).

    Stored rows are first narrowed to those that some request names, so Spark
    can send the few requested keys to the orders instead of shuffling them.
    """
    # A key counts only in its plain decimal form: '007' names no row.
    requests = (read_named(spark, tables_dir, "delete_requests")
                .filter(F.col("target_table").isin("customers", "orders", "products"))
                .withColumn("_number", F.expr("try_cast(trim(target_key) AS bigint)"))
                .withColumn("row_key", F.when(F.col("_number").cast("string") == F.trim("target_key"), F.col("_number")))
                .drop("_number"))
    found = []
    for table, key in (("customers", "customer_id"), ("orders", "order_id"), ("products", "product_id")):
        named = requests.filter(F.col("target_table") == table).select(F.col("row_key").alias(key))
        owner = F.lit(None).cast("string") if table == "products" else F.col("user_id")
        found.append(read_named(spark, tables_dir, table).join(named, key, "left_semi")
                     .select(F.lit(table).alias("target_table"), F.col(key).alias("row_key"), owner.alias("owner"),
                             F.lit(True).alias("_found")))
    stored = reduce(lambda a, b: a.unionByName(b), found).distinct()
    judged = acting_roles(requests.join(stored, ["target_table", "row_key"], "left"),
                          read_named(spark, tables_dir, "app_users"))
    exists = F.coalesce(F.col("_found"), F.lit(False))
    return judged.withColumn("exists", exists).withColumn(
        "allowed", exists & (F.col("target_table") != "products") & (is_admin() | owns(F.col("owner"), F.col("acting_user_id"))))


def screen_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each deletion of an existing customer or order is allowed to its actor."""
    return (judged_deletions(spark, tables_dir).filter(F.col("exists") & (F.col("target_table") != "products"))
            .select("request_id", "allowed"))


RLS_DELETE_SQL = f"""
WITH t AS (
  SELECT 'customers' AS target_table, CAST(customer_id AS VARCHAR) AS k, user_id AS owner FROM customers
  UNION ALL SELECT 'orders', CAST(order_id AS VARCHAR), user_id FROM {ORDERS_SQL} o)
SELECT r.request_id, coalesce(a.role = 'admin', false) OR coalesce(t.owner = r.acting_user_id, false) AS allowed
FROM delete_requests r JOIN t ON t.target_table = r.target_table AND t.k = trim(r.target_key, ' ')
LEFT JOIN app_users a ON a.id = r.acting_user_id
"""


CHANGE_LOG = TableSpec(
    name="change_log", file_name="change_log", key="change_id",
    schema=T.StructType([
        T.StructField("source", T.StringType()), T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()), T.StructField("acting_user_id", T.StringType()),
        T.StructField("role", T.StringType()), T.StructField("command", T.StringType()),
        T.StructField("table_name", T.StringType()), T.StructField("scripted", T.BooleanType()),
        T.StructField("documented", T.BooleanType())]))


def log_attempted_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every change that accounts attempted, and whether each policy set allows it; stored as a table.

    Each change is judged alone against the stored tables.  Under the documented
    matrix only admins delete, products included, and only admins and users
    change anything at all.
    """
    def entries(judged: DataFrame, source: str, key: str, time: str, command: str, table: Column, scripted: Column,
                documented: Column) -> DataFrame:
        return judged.select(F.lit(source).alias("source"), F.col(key).alias("change_id"), F.col(time).alias("changed_at"),
                             "acting_user_id", F.col("actor_role").alias("role"), F.lit(command).alias("command"),
                             table.alias("table_name"), scripted.alias("scripted"), documented.alias("documented"))

    writes = F.coalesce(F.col("actor_role").isin("admin", "user"), F.lit(False))
    requests = acting_roles(read_named(spark, tables_dir, "order_requests"), read_named(spark, tables_dir, "app_users"))
    applied = F.col("outcome") == "applied"
    log = entries(requests, "order_requests", "request_id", "submitted_at", "insert", F.lit("orders"),
                  may_insert(), may_insert() & writes)
    log = log.unionByName(entries(judged_updates(spark, tables_dir), "order_updates", "update_id", "updated_at", "update",
                                  F.lit("orders"), applied, applied & writes))
    log = log.unionByName(entries(judged_deletions(spark, tables_dir), "delete_requests", "request_id", "requested_at",
                                  "delete", F.col("target_table"), F.col("allowed"), F.col("exists") & is_admin()))
    path = f"{out_dir or fresh_output_dir(spark, 'change_log')}/change_log.parquet"
    write_table(log, path, CHANGE_LOG, "error")
    return spark.read.schema(CHANGE_LOG.schema).parquet(path)


CHANGE_AUDIT_LOG_SQL = f"""
WITH i AS ({RLS_INSERT_SQL}), u AS ({RLS_UPDATE_SQL}), d AS ({RLS_DELETE_SQL}),
c AS (
  SELECT 'order_requests' AS source, r.request_id AS change_id, submitted_at AS changed_at, acting_user_id,
         'insert' AS command, 'orders' AS table_name, i.allowed AS scripted, false AS known_product
  FROM order_requests r JOIN i USING (request_id)
  UNION ALL
  SELECT 'order_updates', q.update_id, updated_at, acting_user_id, 'update', 'orders', u.outcome = 'applied', false
  FROM order_updates q JOIN u USING (update_id)
  UNION ALL
  SELECT 'delete_requests', q.request_id, requested_at, acting_user_id, 'delete', target_table, coalesce(d.allowed, false),
         target_table = 'products' AND trim(target_key, ' ') IS NOT NULL
         AND trim(target_key, ' ') IN (SELECT CAST(product_id AS VARCHAR) FROM products)
  FROM delete_requests q LEFT JOIN d USING (request_id) WHERE target_table IN ('customers', 'orders', 'products'))
SELECT source, change_id, changed_at, acting_user_id, a.role, command, table_name, scripted,
       CASE WHEN a.role = 'admin' THEN scripted OR known_product
            WHEN a.role = 'user' THEN scripted AND command <> 'delete' ELSE false END AS documented
FROM c LEFT JOIN app_users a ON a.id = c.acting_user_id
"""


def audit_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each account may select, update and delete, per table and policy set."""
    db = read_db(spark, tables_dir)
    return access_audit(db["app_users"], db["customers"], db["orders"], db["products"])


ACCESS_AUDIT_SQL = f"""
WITH own_c AS (SELECT user_id, count(*) AS n FROM customers WHERE user_id IS NOT NULL GROUP BY 1),
own_o AS (SELECT user_id, count(*) AS n FROM {ORDERS_SQL} o WHERE user_id IS NOT NULL GROUP BY 1),
tot AS (SELECT 'customers' AS table_name, count(*) AS n FROM customers
        UNION ALL SELECT 'orders', count(*) FROM {ORDERS_SQL} o
        UNION ALL SELECT 'products', count(*) FROM products),
grid AS (
  SELECT a.id AS user_id, a.role, ps.policy_set, t.table_name, cmd.command, t.n
  FROM app_users a
  CROSS JOIN (VALUES ('scripted'), ('documented')) ps(policy_set)
  CROSS JOIN tot t
  CROSS JOIN (VALUES ('select'), ('update'), ('delete')) cmd(command)),
scoped AS (
  SELECT g.*, CASE
    WHEN g.policy_set = 'scripted' THEN CASE
      WHEN g.table_name = 'products' THEN 'none' WHEN g.role = 'admin' THEN 'all' ELSE 'own' END
    ELSE CASE
      WHEN g.role = 'admin' THEN 'all'
      WHEN g.role = 'readonly' THEN CASE WHEN g.command = 'select' THEN 'all' ELSE 'none' END
      WHEN g.role = 'user' AND g.table_name <> 'products' AND g.command IN ('select', 'update') THEN 'own'
      ELSE 'none' END
    END AS scope
  FROM grid g)
SELECT s.user_id, s.policy_set, s.table_name, s.command,
       CAST(CASE WHEN s.scope = 'all' THEN s.n
                 WHEN s.scope = 'own' THEN coalesce(CASE s.table_name WHEN 'customers' THEN oc.n
                                                                      WHEN 'orders' THEN oo.n END, 0)
                 ELSE 0 END AS BIGINT) AS allowed_rows
FROM scoped s LEFT JOIN own_c oc ON oc.user_id = s.user_id LEFT JOIN own_o oo ON oo.user_id = s.user_id
"""
