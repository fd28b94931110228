"""Sales reports over orders, customers and products.

Joins are plain equi-joins: Catalyst chooses the join method and adaptive
execution turns a side into a broadcast only when its measured size is under
the broadcast threshold, so no side is broadcast blindly.  Aggregations that
meet a join are pre-aggregated on the join key first, which keeps a hot
product or walk-in customer from flooding one task (partial aggregation runs
map-side before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..specs import MONEY_SUM


def order_details(orders: DataFrame, customers: DataFrame, products: DataFrame,
                  with_date: bool = True) -> DataFrame:
    """Each order with its customer's name and its product's name.

    Orders whose customer or product is NULL or unknown drop out (inner joins).
    """
    cols = ["order_id", "full_name", "product_name", "quantity", "total_amount"]
    if with_date:
        cols.append("order_date")
    return (orders.join(customers.select("customer_id", "full_name"), "customer_id")
            .join(products.select("product_id", "product_name"), "product_id")
            .select(*cols))


def order_summary(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The summary view: name, product, quantity, total and status per order."""
    return (orders.join(customers.select("customer_id", "full_name"), "customer_id")
            .join(products.select("product_id", "product_name"), "product_id")
            .select("order_id", "full_name", "product_name", "quantity", "total_amount", "status"))


def _orders_by_customer(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_orders")))


def orders_per_customer(customers: DataFrame, orders: DataFrame, by: str = "name") -> DataFrame:
    """Order counts per customer, 0 for customers without orders.

    ``by="name"`` merges namesakes into one row per full_name; ``by="id"``
    keeps one row per customer.  Orders with an unknown customer count nowhere.
    """
    counts = customers.select("customer_id", "full_name").join(
        _orders_by_customer(orders), "customer_id", "left")
    n = F.coalesce(F.col("n_orders"), F.lit(0)).cast("long")
    if by == "id":
        return counts.select("customer_id", "full_name", n.alias("total_orders"))
    if by != "name":
        raise ValueError("by must be 'name' or 'id'")
    return counts.groupBy("full_name").agg(F.sum(n).cast("long").alias("total_orders"))


def total_revenue(orders: DataFrame) -> DataFrame:
    """One row: the exact sum of all totals; NULL when no order has a total."""
    return orders.agg(F.sum("total_amount").cast(MONEY_SUM).alias("total_revenue"))


def sales_summary(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales and order counts per product category (NULL is its own group).

    Orders are summed per product before meeting the catalogue, so the join
    and the final grouping see one row per product, not one per order.
    """
    per_product = (orders.filter(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.sum("total_amount").alias("sales"), F.count(F.lit(1)).alias("n")))
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category")
            .agg(F.sum("sales").cast(MONEY_SUM).alias("total_sales"),
                 F.sum("n").cast("long").alias("total_orders")))


def orders_sorted(orders: DataFrame) -> DataFrame:
    """Orders by ascending id (a range-partitioned global sort)."""
    return (orders.select("order_id", "customer_id", "product_id", "quantity", "total_amount")
            .orderBy("order_id"))


def top_distinct(rows: DataFrame, key: str, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` among rows distinct by ``key``, from rows with exact copies.

    Copies of a row are identical, so they sort next to each other.  The top
    ``take`` raw rows are found with per-partition heaps and one small merge
    (no shuffle of the table); if copies leave fewer than ``n`` distinct keys
    among them, ``take`` grows and the search repeats.  The answer is exact.
    """
    take = max(2 * n, n + 16)
    while True:
        head = rows.orderBy(*order).limit(take)
        stats = head.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("keys")).first()
        if stats["keys"] >= n or stats["rows"] < take:
            return head.dropDuplicates([key]).orderBy(*order).limit(n)
        take *= 4


def latest_orders(orders: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` orders with the highest id (a top-k, not a full sort)."""
    return (orders.select("order_id", "product_id", "quantity", "total_amount")
            .orderBy(F.col("order_id").desc()).limit(n))


def highest_orders(orders: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` largest totals, NULL totals last, ties to the lower id."""
    return (orders.select("order_id", "product_id", "quantity", "total_amount")
            .orderBy(F.col("total_amount").desc_nulls_last(), F.col("order_id").asc()).limit(n))
