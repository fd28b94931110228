"""Named stock and order life-cycle jobs.

Requests take part in admission when their quantity is at least 1 and their
product exists; per product they are taken in ascending ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import line_total
from ..operators.access import SCRIPTED
from ..operators.lifecycle import apply_updates, place_orders
from ..operators.stock import (admission_batch, admit, cancelled_ids, mark_paid, newly_cancelled, restore_stock,
                               stock_shortfalls)
from ..sources.tables import fresh_output_dir, read_db, read_named, read_orders, write_table
from ..specs import MONEY, ORDERS, PAYMENTS, PRODUCTS
from .params import AS_OF, largest

ORDERS_SQL = "(SELECT DISTINCT * FROM store_orders)"


def admission_walk_sql(batch: str) -> str:
    """Reference SQL of sequential admission over ``batch`` (request_id, product_id, quantity, stock).

    Defines ``walk``: one row per batch request (``rn > 0``) with
    ``accepted`` and ``remaining`` after it.
    """
    return f"""
bn AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY request_id) AS rn FROM {batch}),
walk AS (
  SELECT product_id, 0::BIGINT AS rn, min(stock)::BIGINT AS remaining, NULL::BIGINT AS request_id,
         NULL::BOOLEAN AS accepted
  FROM bn GROUP BY product_id
  UNION ALL
  SELECT b.product_id, b.rn,
         CASE WHEN w.remaining IS NOT NULL AND b.quantity <= w.remaining THEN w.remaining - b.quantity
              ELSE w.remaining END,
         b.request_id, (w.remaining IS NULL OR b.quantity <= w.remaining)
  FROM walk w JOIN bn b ON b.product_id = w.product_id AND b.rn = w.rn + 1)"""


REQUEST_BATCH_SQL = """batch AS (
  SELECT r.request_id, r.product_id, r.quantity, p.stock_quantity AS stock
  FROM order_requests r JOIN products p ON r.product_id = p.product_id WHERE r.quantity >= 1)"""


def request_shortfalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order requests at which running demand for their product exceeds its stock."""
    return stock_shortfalls(read_named(spark, tables_dir, "order_requests"), read_named(spark, tables_dir, "products"))


STOCK_SHORTFALLS_SQL = f"""
WITH {REQUEST_BATCH_SQL},
run AS (SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY request_id) AS running_demand FROM batch)
SELECT request_id, product_id, CAST(running_demand AS BIGINT) AS running_demand, stock AS stock_quantity
FROM run WHERE stock IS NOT NULL AND stock < running_demand
"""


def admit_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which order requests get stock when submitted one at a time, and stock after each."""
    batch = admission_batch(read_named(spark, tables_dir, "order_requests"), read_named(spark, tables_dir, "products"))
    return admit(batch)


ADMIT_ORDERS_SQL = f"""
WITH RECURSIVE {REQUEST_BATCH_SQL},{admission_walk_sql('batch')}
SELECT request_id, product_id, accepted, CAST(remaining AS INTEGER) AS stock_after FROM walk WHERE rn > 0
"""


def mark_orders_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status 'paid' for every order with at least one payment; other statuses as stored."""
    paid = mark_paid(read_orders(spark, tables_dir), read_named(spark, tables_dir, "payments"))
    return paid.select("order_id", "status")


MARK_ORDERS_PAID_SQL = f"""
SELECT order_id,
       CASE WHEN order_id IN (SELECT order_id FROM payments WHERE order_id IS NOT NULL) THEN 'paid'
            ELSE status END AS status
FROM {ORDERS_SQL} o
"""


def restore_cancelled_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product stock plus the quantities of orders that updates have just cancelled."""
    orders = read_orders(spark, tables_dir)
    back = newly_cancelled(orders, cancelled_ids(read_named(spark, tables_dir, "order_updates")))
    return restore_stock(read_named(spark, tables_dir, "products"), back).select("product_id", "stock_quantity")


NEWLY_CANCELLED_SQL = f"""
back AS (
  SELECT product_id, sum(quantity) AS q FROM {ORDERS_SQL} o
  WHERE order_id IN (SELECT order_id FROM order_updates WHERE status = 'cancelled')
    AND coalesce(status <> 'cancelled', true)
  GROUP BY product_id)"""

RESTORE_STOCK_ON_CANCEL_SQL = f"""
WITH {NEWLY_CANCELLED_SQL}
SELECT p.product_id, CAST(p.stock_quantity + coalesce(b.q, 0) AS INTEGER) AS stock_quantity
FROM products p LEFT JOIN back b ON b.product_id = p.product_id
"""


def inventory_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock after admitting every order request and then returning newly cancelled orders."""
    requests = read_named(spark, tables_dir, "order_requests")
    products = read_named(spark, tables_dir, "products")
    batch = admission_batch(requests, products)
    taken = (admit(batch).filter("accepted").join(batch.select("request_id", "quantity"), "request_id")
             .groupBy("product_id").agg(F.sum("quantity").alias("_taken")))
    back = newly_cancelled(read_orders(spark, tables_dir), cancelled_ids(read_named(spark, tables_dir, "order_updates")))
    restored = restore_stock(products, back)
    return (restored.join(taken, "product_id", "left")
            .select("product_id", (F.col("stock_quantity") - F.coalesce(F.col("_taken"), F.lit(0)))
                    .cast("int").alias("stock_quantity")))


INVENTORY_POSITION_SQL = f"""
WITH RECURSIVE {REQUEST_BATCH_SQL},{admission_walk_sql('batch')},
taken AS (SELECT w.product_id, sum(b.quantity) AS q FROM walk w JOIN batch b ON b.request_id = w.request_id
          WHERE w.rn > 0 AND w.accepted GROUP BY w.product_id),
{NEWLY_CANCELLED_SQL.strip()}
SELECT p.product_id, CAST(p.stock_quantity - coalesce(t.q, 0) + coalesce(b.q, 0) AS INTEGER) AS stock_quantity
FROM products p LEFT JOIN taken t ON t.product_id = p.product_id LEFT JOIN back b ON b.product_id = p.product_id
"""


class OrdersRefused(ValueError):
    """In raise mode, at least one requested order was refused; nothing was written."""


def place_requested_orders(spark: SparkSession, tables_dir: str, after: int | None = None, as_of=AS_OF,
                           out_dir: str | None = None, on_error: str = "reject",
                           policy_set: str = SCRIPTED) -> DataFrame:
    """Run every order request through the insert path and record each outcome.

    Writes the orders table with the accepted orders appended (status
    'pending', dated ``as_of``), the products with reduced stock, and the
    refused requests with their reasons.  With ``on_error="reject"`` each
    request stands alone; with ``"raise"`` one refused request fails the
    batch before any table is written.
    """
    if on_error not in ("reject", "raise"):
        raise ValueError("on_error must be 'reject' or 'raise'")
    out_dir = out_dir or fresh_output_dir(spark, "place_orders")
    db = read_db(spark, tables_dir)
    requests = read_named(spark, tables_dir, "order_requests")
    if after is None:
        after = largest(read_named(spark, tables_dir, "orders"), "order_id")  # copies do not change the maximum
    outcomes_path = f"{out_dir}/order_request_outcomes.parquet"
    place_orders(requests, db["app_users"], db["customers"], db["products"], after, policy_set=policy_set).write.parquet(
        outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    if on_error == "raise":
        refused = outcomes.filter(~F.col("accepted")).select("request_id", "reason").limit(1).collect()
        if refused:
            raise OrdersRefused(f"request {refused[0]['request_id']} refused: {refused[0]['reason']}")
    accepted = outcomes.filter("accepted").join(
        requests.select("request_id", "customer_id", "product_id", "quantity"), "request_id")
    new_orders = accepted.select("order_id", "customer_id", "product_id", "user_id", "quantity", "total_amount",
                                 F.lit(AS_OF if as_of is None else as_of).cast("timestamp_ntz").alias("order_date"),
                                 F.lit("pending").alias("status"))
    write_table(db["orders"].unionByName(new_orders), f"{out_dir}/store_orders.parquet", ORDERS, "error")
    taken = accepted.groupBy("product_id").agg(F.sum("quantity").alias("_taken"))
    products = (db["products"].join(taken, "product_id", "left")
                .withColumn("stock_quantity",
                            (F.col("stock_quantity") - F.coalesce(F.col("_taken"), F.lit(0))).cast("int"))
                .drop("_taken"))
    write_table(products, f"{out_dir}/products.parquet", PRODUCTS, "error")
    return outcomes


def placement_sql(may_change: str = "true") -> str:
    """Reference SQL of order placement; ``may_change`` bars actors by their role ``actor_role``."""
    return f"""
WITH RECURSIVE r AS (
  SELECT q.request_id, q.product_id, q.quantity, q.acting_user_id,
         (SELECT max(order_id) FROM store_orders) + row_number() OVER (ORDER BY q.request_id) AS order_id,
         coalesce(q.user_id, q.acting_user_id) AS owner, a.role AS actor_role,
         p.price, p.stock_quantity AS stock, p.product_id IS NOT NULL AS known_product,
         coalesce(q.customer_id IN (SELECT customer_id FROM customers), false) AS known_customer,
         p.price * q.quantity AS exact_total
  FROM order_requests q LEFT JOIN app_users a ON a.id = q.acting_user_id
  LEFT JOIN products p ON p.product_id = q.product_id),
j AS (
  SELECT r.*, CASE
    WHEN NOT ({may_change} AND (coalesce(actor_role = 'admin', false) OR coalesce(owner = acting_user_id, false)))
      THEN 'policy'
    WHEN NOT (known_customer AND known_product AND coalesce(quantity >= 1, false)
              AND coalesce(owner IN (SELECT id FROM app_users), false)
              AND coalesce(abs(exact_total) <= 9999999999.99, false)) THEN 'constraint'
    END AS early
  FROM r),
batch AS (SELECT request_id, product_id, quantity, stock FROM j WHERE early IS NULL),
{admission_walk_sql('batch').strip()}
SELECT j.request_id, j.order_id,
       (j.early IS NULL AND w.accepted) AS accepted,
       coalesce(j.early, CASE WHEN NOT w.accepted THEN 'stock' END) AS reason,
       j.owner AS user_id,
       CASE WHEN abs(j.exact_total) <= 9999999999.99 THEN CAST(j.exact_total AS DECIMAL(12,2)) END AS total_amount,
       CAST(CASE WHEN w.request_id IS NOT NULL THEN w.remaining
                 WHEN j.known_product THEN coalesce(
                   (SELECT w2.remaining FROM walk w2 WHERE w2.product_id = j.product_id AND w2.rn > 0
                      AND w2.request_id < j.request_id ORDER BY w2.request_id DESC LIMIT 1), j.stock)
            END AS INTEGER) AS stock_after
FROM j LEFT JOIN walk w ON w.request_id = j.request_id AND w.rn > 0
"""


PLACE_ORDERS_SQL = placement_sql()


def post_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record the payment feed: accept payments of existing orders and mark those orders paid.

    Writes the accepted payments, the orders with paid statuses and the
    refused payments.
    """
    out_dir = out_dir or fresh_output_dir(spark, "post_payments")
    db = read_db(spark, tables_dir)
    known = db["orders"].select("order_id", F.lit(True).alias("_known"))
    judged = (db["payments"].join(known, "order_id", "left")
              .withColumn("accepted", F.col("order_id").isNull() | F.coalesce(F.col("_known"), F.lit(False)))
              .drop("_known"))
    judged.write.parquet(f"{out_dir}/payment_outcomes.parquet")
    judged = spark.read.parquet(f"{out_dir}/payment_outcomes.parquet")
    write_table(judged.filter("accepted"), f"{out_dir}/payments.parquet", PAYMENTS, "error")
    judged.filter(~F.col("accepted")).write.parquet(f"{out_dir}/refused_payments.parquet")
    write_table(mark_paid(db["orders"], judged.filter("accepted")), f"{out_dir}/store_orders.parquet", ORDERS, "error")
    return judged.select("payment_id", "order_id", "accepted",
                         F.when(F.col("accepted") & F.col("order_id").isNotNull(), F.lit("paid")).alias("order_status"))


POST_PAYMENTS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments),
acc AS (SELECT payment_id, order_id,
               (order_id IS NULL OR order_id IN (SELECT order_id FROM {ORDERS_SQL} o)) AS accepted FROM p)
SELECT payment_id, order_id, accepted,
       CASE WHEN accepted AND order_id IS NOT NULL THEN 'paid' END AS order_status
FROM acc
"""


def apply_order_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        policy_set: str = SCRIPTED) -> DataFrame:
    """Apply the order change feed as each acting account, under the row policies.

    Applied updates reprice the order at the current price; a change into
    'cancelled' returns the earlier quantity to stock.  Writes the updated
    orders and the products with restored stock.  One row per update with
    the order's status, quantity, total and owner after it (NULL unless
    applied).
    """
    out_dir = out_dir or fresh_output_dir(spark, "apply_order_updates")
    db = read_db(spark, tables_dir)
    outcomes_path = f"{out_dir}/order_update_outcomes.parquet"
    apply_updates(read_named(spark, tables_dir, "order_updates"), db["orders"], db["app_users"],
                  policy_set=policy_set).write.parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    # Only changed orders are met with their product: all orders of a popular one would fill a single task.
    result = (outcomes.join(db["orders"].select("order_id", "product_id"), "order_id", "left")
              .join(db["products"].select("product_id", "price"), "product_id", "left")
              .withColumn("total_amount", F.when(F.col("outcome") == "applied", line_total("price", "quantity"))
                          .otherwise(F.lit(None).cast(MONEY))))
    final = (result.filter(F.col("outcome") == "applied").groupBy("order_id")
             .agg(F.max_by(F.struct("status", "quantity", "user_id", "total_amount"), "update_id").alias("_last")))
    orders = (db["orders"].join(final, "order_id", "left")
              .select("order_id", "customer_id", "product_id",
                      F.coalesce(F.col("_last.user_id"), F.col("user_id")).alias("user_id"),
                      F.coalesce(F.col("_last.quantity"), F.col("quantity")).alias("quantity"),
                      F.when(F.col("_last").isNotNull(), F.col("_last.total_amount"))
                      .otherwise(F.col("total_amount")).alias("total_amount"),
                      "order_date",
                      F.when(F.col("_last").isNotNull(), F.col("_last.status")).otherwise(F.col("status"))
                      .alias("status")))
    write_table(orders, f"{out_dir}/store_orders.parquet", ORDERS, "error")
    back = result.filter(F.col("restored").isNotNull()).select("product_id", F.col("restored").alias("quantity"))
    write_table(restore_stock(db["products"], back), f"{out_dir}/products.parquet", PRODUCTS, "error")
    return result.select("update_id", "outcome", "status", "quantity", "total_amount", "user_id")


def order_changes_sql(actor: str = "upd.acting_user_id", in_order: str = "upd.update_id") -> str:
    """Reference SQL that begins with ``walk``: every order (``rn = 0``) and its state after each update.

    ``actor`` is the acting account (``a`` is its row), ``in_order`` the order in which updates apply.
    """
    return f"""
WITH RECURSIVE o AS {ORDERS_SQL},
u AS (SELECT upd.* REPLACE ({actor} AS acting_user_id), coalesce(a.role = 'admin', false) AS adm,
             row_number() OVER (PARTITION BY upd.order_id ORDER BY {in_order}) AS rn
      FROM order_updates upd LEFT JOIN app_users a ON a.id = upd.acting_user_id
      WHERE upd.order_id IN (SELECT order_id FROM o)),
walk AS (
  SELECT o.order_id, 0::BIGINT AS rn, o.user_id AS own, o.quantity AS q, o.status AS st,
         NULL::BIGINT AS update_id, NULL::VARCHAR AS outcome
  FROM o WHERE o.order_id IN (SELECT order_id FROM u)
  UNION ALL
  SELECT order_id, rn,
         CASE WHEN outcome = 'applied' THEN coalesce(new_o, actor) ELSE own END,
         CASE WHEN outcome = 'applied' THEN new_q ELSE q END,
         CASE WHEN outcome = 'applied' THEN new_s ELSE st END,
         update_id, outcome
  FROM (
    SELECT w.order_id, u.rn, w.own, w.q, w.st, u.update_id, u.acting_user_id AS actor,
           coalesce(u.quantity, w.q) AS new_q, coalesce(u.status, w.st) AS new_s, coalesce(u.user_id, w.own) AS new_o,
           CASE WHEN NOT u.adm AND NOT coalesce(w.own = u.acting_user_id, false) THEN 'skipped'
                WHEN coalesce(u.quantity, w.q) IS NULL OR coalesce(u.quantity, w.q) < 1
                  OR (coalesce(u.status, w.st) IS NOT NULL
                      AND coalesce(u.status, w.st) NOT IN ('pending', 'paid', 'shipped', 'cancelled', 'completed'))
                  OR (NOT u.adm AND NOT coalesce(coalesce(u.user_id, w.own) = u.acting_user_id, false))
                  THEN 'refused'
                ELSE 'applied' END AS outcome
    FROM walk w JOIN u ON u.order_id = w.order_id AND u.rn = w.rn + 1))"""


UPDATE_OUTCOMES_SQL = """
SELECT w.update_id, w.outcome,
       CASE WHEN w.outcome = 'applied' THEN w.st END AS status,
       CASE WHEN w.outcome = 'applied' THEN w.q END AS quantity,
       CASE WHEN w.outcome = 'applied' THEN CAST(p.price * w.q AS DECIMAL(12,2)) END AS total_amount,
       CASE WHEN w.outcome = 'applied' THEN w.own END AS user_id
FROM walk w JOIN o ON o.order_id = w.order_id LEFT JOIN products p ON p.product_id = o.product_id
WHERE w.rn > 0
UNION ALL
SELECT update_id, 'no_order', NULL, NULL, NULL, NULL FROM order_updates
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM o)
"""

APPLY_ORDER_UPDATES_SQL = order_changes_sql() + UPDATE_OUTCOMES_SQL
