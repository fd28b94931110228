"""Named jobs that update and delete shop rows.

Deletes cascade along every reference: accounts own customers and orders,
customers and products have orders, orders have payments.  Each job writes
the affected tables without the removed rows to a new location and reports
the removed rows as ``table_name, row_key`` (the key as text).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.access import acting_roles, is_admin, owns
from ..operators.changes import cascade, key_matches, removed_rows, update_where
from ..operators.identity import default_owner
from ..operators.pricing import price_orders
from ..sources.tables import fresh_output_dir, read_db, read_named, write_table
from ..specs import SPECS
from .params import first_account_sql, first_account_with_role, sql_literal

ORDERS_SQL = "(SELECT DISTINCT * FROM store_orders)"
PAYMENTS_SQL = "(SELECT DISTINCT * FROM payments)"

FROM_CITY, TO_CITY = "Ravensmoor", "Ravensmoor North"


def rename_city(spark: SparkSession, tables_dir: str, from_city: str = FROM_CITY,
                to_city: str = TO_CITY) -> DataFrame:
    """Customers whose city is exactly ``from_city`` move to ``to_city``; others keep theirs."""
    customers = read_named(spark, tables_dir, "customers")
    changed = update_where(customers, F.col("city") == F.lit(from_city), {"city": F.lit(to_city)})
    return changed.select("customer_id", "city")


UPDATE_WHERE_SQL = f"""
SELECT customer_id, CASE WHEN city = {sql_literal(FROM_CITY)} THEN {sql_literal(TO_CITY)} ELSE city END AS city
FROM customers
"""


def latest_quantity_changes(updates: DataFrame) -> DataFrame:
    """Per order, the quantity of its latest update that sets a quantity of at least 1."""
    return (updates.filter(F.col("quantity") >= 1).groupBy("order_id")
            .agg(F.max_by("quantity", "update_id").alias("new_quantity")))


def update_order_quantities(spark: SparkSession, tables_dir: str, admin: str | None = None) -> DataFrame:
    """Apply the latest quantity change of each order as an admin and return the new rows.

    Each touched order is repriced at the current price and an unowned one
    takes the admin as owner; stock is not touched.
    """
    users = read_named(spark, tables_dir, "app_users")
    admin = admin if admin is not None else first_account_with_role(users, "admin")
    db = read_db(spark, tables_dir)
    touched = (db["orders"].join(latest_quantity_changes(read_named(spark, tables_dir, "order_updates")), "order_id")
               .withColumn("quantity", F.col("new_quantity")).drop("new_quantity"))
    repriced = default_owner(price_orders(touched, db["products"]), admin)
    return repriced.select("order_id", "quantity", "total_amount", "user_id", "status")


UPDATE_ORDERS_RETURNING_SQL = f"""
WITH ch AS (SELECT order_id, arg_max(quantity, update_id) AS quantity FROM order_updates
            WHERE quantity >= 1 GROUP BY order_id)
SELECT o.order_id, ch.quantity, CAST(p.price * ch.quantity AS DECIMAL(12,2)) AS total_amount,
       coalesce(o.user_id, {first_account_sql('admin')}) AS user_id, o.status
FROM {ORDERS_SQL} o JOIN ch ON o.order_id = ch.order_id LEFT JOIN products p ON o.product_id = p.product_id
"""


def requested_keys(requests: DataFrame, table: str) -> DataFrame:
    """``key_text, tag`` of the delete requests naming exactly ``table``, spaces trimmed."""
    return (requests.filter(F.col("target_table") == table)
            .select(F.trim("target_key").alias("key_text"), F.col("request_id").alias("tag"))
            .filter(F.col("key_text").isNotNull()))


def apply_cascade(spark: SparkSession, db: dict[str, DataFrame], removed: dict[str, DataFrame],
                  out_dir: str) -> DataFrame:
    """Store the removed rows once, then write every table without them.

    The removed rows are computed a single time and read back, so each table
    write is a plain anti join against a stored list rather than a rerun of
    the cascade.  Returns the stored ``table_name, row_key, tag`` rows.
    """
    path = f"{out_dir}/removed_rows.parquet"
    removed_rows(removed).write.parquet(path)
    rows = spark.read.parquet(path)
    for name, df in db.items():
        key = SPECS[name].key
        keys = (rows.filter(F.col("table_name") == name)
                .select(F.col("row_key").cast(df.schema[key].dataType).alias(key)))
        write_table(df.join(keys, key, "left_anti"), f"{out_dir}/{SPECS[name].file_name}.parquet", SPECS[name],
                    "error")
    return rows


def delete_requested(spark: SparkSession, tables_dir: str, table: str, out_dir: str | None = None) -> DataFrame:
    """Delete every row of ``table`` named by a delete request, with its dependents.

    Whoever asked, and whoever owns the rows; keys matching nothing remove
    nothing.  Writes each table without the removed rows.
    """
    out_dir = out_dir or fresh_output_dir(spark, f"cascade_delete_{table}")
    db = read_db(spark, tables_dir)
    seeds = {table: requested_keys(read_named(spark, tables_dir, "delete_requests"), table)}
    stored = {table: read_named(spark, tables_dir, table)}
    return apply_cascade(spark, db, cascade(db, seeds, stored), out_dir).drop("tag")


def delete_requested_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested customers deleted with their orders and those orders' payments."""
    return delete_requested(spark, tables_dir, "customers")


def delete_requested_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested products deleted with their orders and those orders' payments."""
    return delete_requested(spark, tables_dir, "products")


def delete_requested_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested accounts deleted with their customers, every order reached either way, and payments."""
    return delete_requested(spark, tables_dir, "app_users")


def delete_requested_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested orders deleted with their payments; stock is not restored."""
    return delete_requested(spark, tables_dir, "orders")


def _cascade_sql(seed_cte: dict[str, str]) -> str:
    """Reference SQL for the cascade: seeds are CTE bodies yielding ``k, tag`` per table."""
    su = seed_cte.get("app_users", "SELECT NULL::VARCHAR AS id, NULL::BIGINT AS tag WHERE false")
    sc = seed_cte.get("customers", "SELECT NULL::BIGINT AS customer_id, NULL::BIGINT AS tag WHERE false")
    sp = seed_cte.get("products", "SELECT NULL::BIGINT AS product_id, NULL::BIGINT AS tag WHERE false")
    so = seed_cte.get("orders", "SELECT NULL::BIGINT AS order_id, NULL::BIGINT AS tag WHERE false")
    return f"""
su AS (SELECT id, min(tag) AS tag FROM ({su}) GROUP BY id),
uc AS (SELECT customer_id, min(tag) AS tag FROM (
        {sc}
        UNION ALL SELECT c.customer_id, su.tag FROM customers c JOIN su ON c.user_id = su.id) GROUP BY customer_id),
up AS (SELECT product_id, min(tag) AS tag FROM ({sp}) GROUP BY product_id),
uo AS (SELECT order_id, min(tag) AS tag FROM (
        {so}
        UNION ALL SELECT o.order_id, uc.tag FROM {ORDERS_SQL} o JOIN uc ON o.customer_id = uc.customer_id
        UNION ALL SELECT o.order_id, up.tag FROM {ORDERS_SQL} o JOIN up ON o.product_id = up.product_id
        UNION ALL SELECT o.order_id, su.tag FROM {ORDERS_SQL} o JOIN su ON o.user_id = su.id) GROUP BY order_id),
upay AS (SELECT p.payment_id, min(uo.tag) AS tag FROM {PAYMENTS_SQL} p JOIN uo ON p.order_id = uo.order_id
         GROUP BY p.payment_id),
removed AS (
  SELECT 'app_users' AS table_name, id AS row_key, tag FROM su
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), tag FROM uc
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), tag FROM up
  UNION ALL SELECT 'orders', CAST(order_id AS VARCHAR), tag FROM uo
  UNION ALL SELECT 'payments', CAST(payment_id AS VARCHAR), tag FROM upay)"""


def _requested_seed_sql(table: str) -> str:
    key = SPECS[table].key
    src = {"app_users": "app_users", "customers": "customers", "products": "products", "orders": ORDERS_SQL}[table]
    return (f"SELECT t.{key}, r.request_id AS tag FROM delete_requests r JOIN {src} t "
            f"ON r.target_table = '{table}' AND CAST(t.{key} AS VARCHAR) = trim(r.target_key, ' ')")


def _cascade_delete_sql(table: str) -> str:
    return ("WITH " + _cascade_sql({table: _requested_seed_sql(table)}).lstrip()
            + "\nSELECT table_name, row_key FROM removed")


CASCADE_DELETE_CUSTOMERS_SQL = _cascade_delete_sql("customers")
CASCADE_DELETE_PRODUCTS_SQL = _cascade_delete_sql("products")
CASCADE_DELETE_USERS_SQL = _cascade_delete_sql("app_users")
CASCADE_DELETE_ORDERS_SQL = _cascade_delete_sql("orders")


# ---------------------------------------------------------------------------
# Deletes with role checks
# ---------------------------------------------------------------------------

DELETABLE = ("customers", "orders", "products", "app_users")


def judge_delete_requests(requests: DataFrame, db: dict[str, DataFrame]) -> DataFrame:
    """Each delete request with ``outcome``: 'invalid', 'denied' or 'allowed'.

    Valid: the table is exactly one of the four and the trimmed key equals a
    key of that table as text.  Allowed: any valid account deletion; a
    customer or order deletion by an admin or by the row's owner; never a
    product deletion.
    """
    requests = requests.withColumn("key_text", F.trim("target_key"))
    parts = []
    for t in DELETABLE:
        key = SPECS[t].key
        owner = F.col("user_id") if t in ("customers", "orders") else F.lit(None).cast("string")
        rows = db[t].select(F.col(key).cast("string").alias("key_text"), owner.alias("target_owner"),
                            F.lit(True).alias("_found"))
        parts.append(requests.filter(F.col("target_table") == t).join(rows, "key_text", "left"))
    other = (requests.filter(~F.col("target_table").isin(*DELETABLE) | F.col("target_table").isNull())
             .withColumn("target_owner", F.lit(None).cast("string")).withColumn("_found", F.lit(False)))
    judged = acting_roles(reduce(lambda a, b: a.unionByName(b), parts + [other]), db["app_users"])
    allowed = (F.when(F.col("target_table") == "app_users", F.lit(True))
               .when(F.col("target_table").isin("customers", "orders"),
                     is_admin() | owns(F.col("target_owner"), F.col("acting_user_id")))
               .otherwise(F.lit(False)))
    return judged.withColumn(
        "outcome", F.when(~F.coalesce(F.col("_found"), F.lit(False)), "invalid")
        .when(allowed, "allowed").otherwise("denied")).drop("_found", "target_owner")


def carry_out_delete_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Carry out allowed deletions with full cascades; report each removed row and its request.

    A removed row names the smallest allowed request reaching it.  Writes
    each table without the removed rows and the judged requests (invalid and
    denied ones included).
    """
    out_dir = out_dir or fresh_output_dir(spark, "process_delete_requests")
    db = read_db(spark, tables_dir)
    judged = judge_delete_requests(read_named(spark, tables_dir, "delete_requests"), db)
    judged.select("request_id", "acting_user_id", "target_table", "target_key", "outcome").write.parquet(
        f"{out_dir}/delete_request_outcomes.parquet")
    ok = spark.read.parquet(f"{out_dir}/delete_request_outcomes.parquet").filter(F.col("outcome") == "allowed")
    seeds = {t: ok.filter(F.col("target_table") == t)
             .select(F.trim("target_key").alias("key_text"), F.col("request_id").alias("tag"))
             for t in DELETABLE}
    return apply_cascade(spark, db, cascade(db, seeds), out_dir).withColumnRenamed("tag", "request_id")


def _allowed_seed_sql(table: str) -> str:
    key = SPECS[table].key
    src = {"customers": "customers", "orders": ORDERS_SQL}[table]
    return (f"SELECT t.{key}, r.request_id AS tag FROM delete_requests r JOIN {src} t "
            f"ON r.target_table = '{table}' AND CAST(t.{key} AS VARCHAR) = trim(r.target_key, ' ') "
            f"LEFT JOIN app_users a ON a.id = r.acting_user_id "
            f"WHERE a.role = 'admin' OR t.user_id = r.acting_user_id")


PROCESS_DELETE_REQUESTS_SQL = ("WITH " + _cascade_sql({
    "app_users": _requested_seed_sql("app_users"),
    "customers": _allowed_seed_sql("customers"),
    "orders": _allowed_seed_sql("orders"),
}).lstrip() + "\nSELECT table_name, row_key, tag AS request_id FROM removed")


def admin_order_deletions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete orders by id for admins, whoever owns them; refuse everyone else.

    Each request naming exactly 'orders' gets 'refused' (acting account not an
    admin), 'deleted' (an order has the trimmed key) or 'not_found'.  Orders
    with a 'deleted' request and their payments are removed and the two
    tables written.
    """
    out_dir = out_dir or fresh_output_dir(spark, "admin_delete_orders")
    db = read_db(spark, tables_dir)
    requests = acting_roles(read_named(spark, tables_dir, "delete_requests")
                            .filter(F.col("target_table") == "orders")
                            .withColumn("key_text", F.trim("target_key")), db["app_users"])
    stored = {"orders": read_named(spark, tables_dir, "orders")}
    keys = (key_matches(requests.select("key_text", F.col("request_id").alias("tag")), stored["orders"], "order_id")
            .select(F.col("order_id").cast("string").alias("key_text"), F.lit(True).alias("_found")).distinct())
    judged = requests.join(keys, "key_text", "left").withColumn(
        "outcome", F.when(~is_admin(), "refused").when(F.col("_found"), "deleted").otherwise("not_found"))
    judged.select("request_id", "outcome").write.parquet(f"{out_dir}/delete_request_outcomes.parquet")
    outcomes = spark.read.parquet(f"{out_dir}/delete_request_outcomes.parquet")
    deleted = (outcomes.filter(F.col("outcome") == "deleted")
               .join(requests.select("request_id", "key_text"), "request_id")
               .select("key_text", F.col("request_id").alias("tag")))
    apply_cascade(spark, db, cascade(db, {"orders": deleted}, stored), out_dir)
    return outcomes


ADMIN_DELETE_ORDERS_SQL = f"""
SELECT r.request_id,
       CASE WHEN coalesce(a.role = 'admin', false) IS NOT TRUE THEN 'refused'
            WHEN trim(r.target_key, ' ') IN (SELECT CAST(order_id AS VARCHAR) FROM store_orders) THEN 'deleted'
            ELSE 'not_found' END AS outcome
FROM delete_requests r LEFT JOIN app_users a ON a.id = r.acting_user_id
WHERE r.target_table = 'orders'
"""
