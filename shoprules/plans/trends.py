"""Monthly reports: the administrators' dashboard and how many buyers come back.

Months are calendar months in UTC, named by their first day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_named, read_orders, read_payments
from ..specs import MONEY_SUM


def month_of(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "month")


def monthly_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New accounts and customers, orders, revenue, cancellations and money received, per month.

    Revenue counts orders of every status; refunds reduce the money received.
    Rows without a time are left out.  Each table is summed up by month on its
    own, so only a row per month and task is shuffled for this.
    """
    counts, sums = ("new_accounts", "new_customers", "orders", "cancelled_orders"), ("revenue", "received")
    rows = F.count(F.lit(1))

    def by_month(df: DataFrame, time: str, **figures: Column) -> DataFrame:
        found = df.filter(F.col(time).isNotNull()).groupBy(month_of(time).alias("month")).agg(
            *[figure.alias(name) for name, figure in figures.items()])
        return found.select("month", *[(F.col(c) if c in figures else F.lit(0)).cast("long").alias(c) for c in counts],
                            *[(F.col(c) if c in figures else F.lit(None)).cast(MONEY_SUM).alias(c) for c in sums])

    parts = [
        by_month(read_named(spark, tables_dir, "app_users"), "created_at", new_accounts=rows),
        by_month(read_named(spark, tables_dir, "customers"), "created_at", new_customers=rows),
        by_month(read_orders(spark, tables_dir), "order_date", orders=rows, revenue=F.sum("total_amount"),
                 cancelled_orders=F.count_if(F.col("status") == "cancelled")),
        by_month(read_payments(spark, tables_dir), "payment_date", received=F.sum("amount")),
    ]
    months = reduce(lambda a, b: a.unionByName(b), parts).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in counts], *[F.sum(c).cast(MONEY_SUM).alias(c) for c in sums])
    return months.select("month", "new_accounts", "new_customers", "orders", "revenue", "cancelled_orders", "received")


MONTHLY_DASHBOARD_SQL = """
WITH a AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS m, count(*) AS n FROM app_users GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS m, count(*) AS n FROM customers GROUP BY 1),
o AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, count(*) AS n, sum(total_amount) AS revenue,
             count(*) FILTER (WHERE status = 'cancelled') AS cancelled
      FROM (SELECT DISTINCT * FROM store_orders) GROUP BY 1),
p AS (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS m, sum(amount) AS received
      FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
months AS (SELECT m FROM a UNION SELECT m FROM c UNION SELECT m FROM o UNION SELECT m FROM p)
SELECT months.m AS month, coalesce(a.n, 0) AS new_accounts, coalesce(c.n, 0) AS new_customers, coalesce(o.n, 0) AS orders,
       CAST(o.revenue AS DECIMAL(22,2)) AS revenue, coalesce(o.cancelled, 0) AS cancelled_orders,
       CAST(p.received AS DECIMAL(22,2)) AS received
FROM months LEFT JOIN a ON a.m = months.m LEFT JOIN c ON c.m = months.m LEFT JOIN o ON o.m = months.m
LEFT JOIN p ON p.m = months.m
WHERE months.m IS NOT NULL
"""


def returning_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's first-time buyers order again in every later month.

    Every customer becomes one row with the set of months in which they ordered.
    Tasks build these sets before the shuffle, so neither copies of an order nor a
    customer with very many orders add to it.
    """
    buyers = (read_named(spark, tables_dir, "orders")
              .filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.collect_set(month_of("order_date")).alias("months"))
              .join(read_named(spark, tables_dir, "customers"), "customer_id", "left_semi"))
    active = (buyers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    # What is left has one row per pair of months.  All of a cohort is active in its first month.
    return active.select("cohort_month", since.cast("int").alias("months_since"),
                         F.max("active_customers").over(Window.partitionBy("cohort_month")).alias("cohort_size"),
                         "active_customers")


RETURNING_BUYERS_SQL = """
WITH o AS (SELECT order_id, customer_id, date_trunc('month', order_date) AS m FROM (SELECT DISTINCT * FROM store_orders)
           WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)),
c AS (SELECT customer_id, min(m) AS cohort FROM o GROUP BY 1),
s AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1)
SELECT CAST(c.cohort AS DATE) AS cohort_month, CAST(date_diff('month', c.cohort, o.m) AS INTEGER) AS months_since,
       min(s.n) AS cohort_size, count(DISTINCT o.customer_id) AS active_customers
FROM o JOIN c ON c.customer_id = o.customer_id JOIN s ON s.cohort = c.cohort GROUP BY 1, 2
"""
