"""Named money reports: stale order totals and payment balances.

Backfilling fills only missing totals, so totals stored before a price
change stay as they were; the stale-totals report shows which orders a
reprice would change and by how much.  Payments may be split, repeated or
refunded (negative amounts), so the balance report nets them per order
against the order's total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_named, read_orders, read_payments
from ..specs import MONEY_SUM

ORDERS_SQL = "(SELECT DISTINCT * FROM store_orders)"


def stale_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose stored total differs from current price times quantity.

    Only orders with a stored total and a known product are compared; the
    current total is exact (no rounding), and ``difference`` is current minus
    stored.
    """
    orders = read_orders(spark, tables_dir,
                         where=F.col("total_amount").isNotNull() & F.col("product_id").isNotNull())
    prices = read_named(spark, tables_dir, "products").select("product_id", "price")
    current = F.col("price") * F.col("quantity").cast("decimal(10,0)")
    return (orders.join(prices, "product_id")
            .filter(current != F.col("total_amount"))
            .select("order_id", "product_id", "quantity", F.col("total_amount").alias("stored_total"),
                    current.alias("current_total"), (current - F.col("total_amount")).alias("difference")))


STALE_ORDER_TOTALS_SQL = f"""
SELECT o.order_id, o.product_id, o.quantity, o.total_amount AS stored_total,
       p.price * o.quantity AS current_total, p.price * o.quantity - o.total_amount AS difference
FROM {ORDERS_SQL} o JOIN products p ON p.product_id = o.product_id
WHERE o.total_amount IS NOT NULL AND p.price * o.quantity <> o.total_amount
"""


def payment_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: amount paid (refunds netted), number of payments, balance and state.

    States: 'unpaid' (no payment), 'no_total' (payments but no total),
    'paid' (paid equals the total), 'part_paid' (less) or 'over_paid' (more).
    Payments are summed per order before meeting the orders, so an order
    paid many times costs one row in the join.
    """
    paid = (read_payments(spark, tables_dir).filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.sum("amount").alias("_paid"), F.count(F.lit(1)).alias("payment_count")))
    joined = read_orders(spark, tables_dir).select("order_id", "total_amount").join(paid, "order_id", "left")
    amount = F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY_SUM)
    state = (F.when(F.col("payment_count").isNull(), "unpaid")
             .when(F.col("total_amount").isNull(), "no_total")
             .when(amount == F.col("total_amount"), "paid")
             .when(amount < F.col("total_amount"), "part_paid")
             .otherwise("over_paid"))
    return joined.select("order_id", "total_amount", amount.alias("paid_amount"),
                         F.coalesce(F.col("payment_count"), F.lit(0)).cast("long").alias("payment_count"),
                         (F.col("total_amount") - amount).cast(MONEY_SUM).alias("balance"), state.alias("state"))


PAYMENT_BALANCE_SQL = f"""
WITH p AS (SELECT order_id, sum(amount) AS paid, count(*) AS n
           FROM (SELECT DISTINCT * FROM payments) WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(coalesce(p.paid, 0) AS DECIMAL(22,2)) AS paid_amount,
       CAST(coalesce(p.n, 0) AS BIGINT) AS payment_count,
       CAST(o.total_amount - coalesce(p.paid, 0) AS DECIMAL(22,2)) AS balance,
       CASE WHEN p.n IS NULL THEN 'unpaid' WHEN o.total_amount IS NULL THEN 'no_total'
            WHEN coalesce(p.paid, 0) = o.total_amount THEN 'paid'
            WHEN coalesce(p.paid, 0) < o.total_amount THEN 'part_paid' ELSE 'over_paid' END AS state
FROM {ORDERS_SQL} o LEFT JOIN p ON p.order_id = o.order_id
"""
