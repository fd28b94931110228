"""Linking customers and orders to login accounts.

Accounts are matched by normalised email: spaces trimmed from both ends and
lower-cased.  Several accounts may share a normalised email (emails are unique
only as typed), so accounts are first reduced to one per normalised email,
the smallest id winning; a customer row is therefore never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import normalised_email


def accounts_by_email(users: DataFrame) -> DataFrame:
    """One row per normalised email with the smallest matching account id."""
    return (users.filter(F.col("email").isNotNull())
            .groupBy(normalised_email("email").alias("_email"))
            .agg(F.min("id").alias("_matched_user")))


def _matched(rows: DataFrame, users: DataFrame) -> DataFrame:
    return (rows.withColumn("_email", normalised_email("email"))
            .join(accounts_by_email(users), "_email", "left"))


def link_customers(customers: DataFrame, users: DataFrame) -> DataFrame:
    """Unowned customers take the account with their normalised email.

    Owned customers keep their owner; without a match the owner stays NULL.
    """
    cols = customers.columns
    return (_matched(customers, users)
            .withColumn("user_id", F.coalesce(F.col("user_id"), F.col("_matched_user")))
            .select(*cols))


def link_new_customers(new_rows: DataFrame, users: DataFrame) -> DataFrame:
    """Arriving customers: a matching account replaces any supplied owner."""
    cols = new_rows.columns
    return (_matched(new_rows, users)
            .withColumn("user_id", F.coalesce(F.col("_matched_user"), F.col("user_id")))
            .select(*cols))


def propagate_owner(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Unowned orders take their customer's owner; only user_id changes."""
    cols = orders.columns
    owners = customers.select("customer_id", F.col("user_id").alias("_customer_owner"))
    return (orders.join(owners, "customer_id", "left")
            .withColumn("user_id", F.coalesce(F.col("user_id"), F.col("_customer_owner")))
            .select(*cols))


def default_owner(orders: DataFrame, acting_user: str | None) -> DataFrame:
    """A NULL owner becomes the acting user; a supplied owner is kept."""
    return orders.withColumn("user_id", F.coalesce(F.col("user_id"), F.lit(acting_user).cast("string")))


def owned_by(user_id: str | None):
    """Rows whose owner equals ``user_id``; NULL never matches."""
    return F.col("user_id") == F.lit(user_id).cast("string")


def orders_of_user(orders: DataFrame, user_id: str | None) -> DataFrame:
    """Orders whose owner equals ``user_id``; NULL never matches."""
    return orders.filter(owned_by(user_id))
