"""Order pricing: a total is the product's current price times the quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import line_total


def _with_price(orders: DataFrame, products: DataFrame) -> DataFrame:
    return orders.join(products.select("product_id", F.col("price").alias("_price")), "product_id", "left")


def price_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order repriced, overwriting any stored total.

    An unknown or NULL product gives NULL; a total beyond decimal(12,2) fails.
    Returns the orders with the same columns and a new ``total_amount``.
    """
    cols = orders.columns
    return (_with_price(orders, products)
            .withColumn("total_amount", line_total("_price", "quantity"))
            .select(*cols))


def backfill_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Only missing totals are filled; stored totals, even stale ones, stay.

    Applying it to its own result changes nothing.
    """
    cols = orders.columns
    return (_with_price(orders, products)
            .withColumn("total_amount",
                        F.coalesce(F.col("total_amount"), line_total("_price", "quantity")))
            .select(*cols))
