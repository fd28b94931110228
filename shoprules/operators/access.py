"""Row-level access: which rows an account may read or change.

Two policy sets are provided.  ``scripted`` follows the database script:
customers and orders are protected, admins reach every row and every account
reaches the rows it owns, products are protected without any policy (nobody
reaches them), and accounts and payments are unprotected.  ``documented``
follows the role matrix: admins do everything on customers, orders and
products; users read, insert and update their own customers and orders;
readonly accounts read all three tables and change nothing.

A policy becomes a plain filter: the account's role is resolved once, so the
filter is either ``true``, ``false`` or ``user_id = '<account>'``, which
Catalyst pushes down to the Parquet scan.  These filters shape extracts and
screen batches of changes; they are not a security boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCRIPTED, DOCUMENTED = "scripted", "documented"
POLICY_SETS = (SCRIPTED, DOCUMENTED)
PROTECTED = ("customers", "orders", "products")
COMMANDS = ("select", "insert", "update", "delete")
ALL, OWN, NONE = "all", "own", "none"


class PolicyViolation(PermissionError):
    """A change the acting account is not allowed to make, in raise mode."""


@dataclass(frozen=True)
class Principal:
    """The account acting; ``role`` is its stored role, None when it has no account."""
    user_id: str | None
    role: str | None = None


def resolve(users: DataFrame, user_id: str | None) -> Principal:
    """Look up an account's stored role (one tiny lookup; a role given by a caller never counts)."""
    if user_id is None:
        return Principal(None, None)
    row = users.filter(F.col("id") == F.lit(user_id)).select("role").limit(1).collect()
    return Principal(user_id, row[0]["role"] if row else None)


def scope(policy_set: str, role: str | None, table: str, command: str) -> str:
    """How much of ``table`` a role reaches with ``command``: 'all', 'own' or 'none'."""
    if table not in PROTECTED:
        return ALL
    if policy_set == SCRIPTED:
        if table == "products" or role is None:
            return NONE
        return ALL if role == "admin" else OWN
    if policy_set == DOCUMENTED:
        if role == "admin":
            return ALL
        if role == "readonly":
            return ALL if command == "select" else NONE
        if role == "user" and table != "products":
            return OWN if command in ("select", "insert", "update") else NONE
        return NONE
    raise ValueError(f"unknown policy set {policy_set!r}")


def policy_filter(principal: Principal, table: str, command: str = "select",
                  policy_set: str = SCRIPTED) -> Column:
    s = scope(policy_set, principal.role, table, command)
    if s == ALL:
        return F.lit(True)
    if s == OWN and principal.user_id is not None:
        return F.col("user_id") == F.lit(principal.user_id)
    return F.lit(False)


def visible(table_df: DataFrame, table: str, principal: Principal, policy_set: str = SCRIPTED,
            command: str = "select") -> DataFrame:
    """The rows of ``table`` the principal reaches with ``command``."""
    return table_df.filter(policy_filter(principal, table, command, policy_set))


def policy_table(spark, commands=("select", "update", "delete")) -> DataFrame:
    """Policy scopes as a small table keyed by role (with 'other' for odd roles)."""
    rows = []
    for ps in POLICY_SETS:
        for role in ("admin", "user", "readonly", "other"):
            for table in PROTECTED:
                for command in commands:
                    r = role if role != "other" else "__other__"
                    rows.append((role, ps, table, command, scope(ps, r, table, command)))
    return spark.createDataFrame(rows, "role_key string, policy_set string, table_name string, "
                                       "command string, scope string")


def acting_roles(rows: DataFrame, users: DataFrame, actor_col: str = "acting_user_id") -> DataFrame:
    """Attach ``actor_role``, the acting account's stored role (NULL for no or unknown account)."""
    roles = users.select(F.col("id").alias(actor_col), F.col("role").alias("actor_role"))
    return rows.join(roles, actor_col, "left")


def is_admin(role_col: str = "actor_role") -> Column:
    return F.coalesce(F.col(role_col) == "admin", F.lit(False))


def owns(owner: Column, actor: Column) -> Column:
    """True when the owner equals the actor; NULL on either side denies."""
    return F.coalesce(owner == actor, F.lit(False))


def may_change(policy_set: str) -> Column:
    """Whether an account with its ``actor_role`` may change rows at all; never NULL.

    Under the documented role matrix, readonly accounts and anyone without an account change nothing.
    """
    if policy_set not in POLICY_SETS:
        raise ValueError(f"unknown policy set {policy_set!r}")
    return F.lit(True) if policy_set == SCRIPTED else F.coalesce(F.col("actor_role").isin("admin", "user"), F.lit(False))


def may_insert() -> Column:
    """Whether a requested order with its ``actor_role`` may be inserted; never NULL."""
    owner = F.coalesce(F.col("user_id"), F.col("acting_user_id"))
    return F.col("actor_role").isNotNull() & (is_admin() | owns(owner, F.col("acting_user_id")))


def insert_allowed(requests: DataFrame, users: DataFrame, on_error: str = "reject") -> DataFrame:
    """Whether each requested order may be inserted by its acting account.

    The owner defaults to the actor before the check (``user_id`` or else
    ``acting_user_id``); admins may insert any order, other accounts only
    orders they own, and a missing or unknown actor is denied.  With
    ``on_error="raise"`` one denied request fails the whole batch; with
    ``"reject"`` every request gets its ``allowed`` flag.
    """
    out = acting_roles(requests, users).select("request_id", may_insert().alias("allowed"))
    if on_error == "raise":
        denied = out.filter(~F.col("allowed")).select("request_id").limit(1).collect()
        if denied:
            raise PolicyViolation(f"request {denied[0]['request_id']} is not allowed for its acting account")
    elif on_error != "reject":
        raise ValueError("on_error must be 'raise' or 'reject'")
    return out


def access_audit(users: DataFrame, customers: DataFrame, orders: DataFrame,
                 products: DataFrame) -> DataFrame:
    """For every account, policy set, protected table and command: rows allowed.

    Owned rows are counted per owner (map-side combined) and joined to the
    accounts; each account then meets the policy table on its role, an
    equi-join with a fixed fan-out of 18 rows per account.
    """
    spark = users.sparkSession
    owned = (customers.groupBy("user_id").agg(F.count(F.lit(1)).alias("own_customers"))
             .join(orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("own_orders")), "user_id", "full_outer")
             .filter(F.col("user_id").isNotNull()))
    totals = (customers.agg(F.count(F.lit(1)).alias("n")).select(F.lit("customers").alias("table_name"), "n")
              .unionByName(orders.agg(F.count(F.lit(1)).alias("n")).select(F.lit("orders").alias("table_name"), "n"))
              .unionByName(products.agg(F.count(F.lit(1)).alias("n")).select(F.lit("products").alias("table_name"), "n")))
    accounts = (users.select(F.col("id").alias("user_id"),
                             F.when(F.col("role").isin("admin", "user", "readonly"), F.col("role"))
                             .otherwise(F.lit("other")).alias("role_key"))
                .join(owned, "user_id", "left"))
    grid = accounts.join(F.broadcast(policy_table(spark)), "role_key").join(F.broadcast(totals), "table_name")
    own_rows = (F.when(F.col("table_name") == "customers", F.coalesce(F.col("own_customers"), F.lit(0)))
                .when(F.col("table_name") == "orders", F.coalesce(F.col("own_orders"), F.lit(0)))
                .otherwise(F.lit(0)))
    allowed = (F.when(F.col("scope") == ALL, F.col("n"))
               .when(F.col("scope") == OWN, own_rows).otherwise(F.lit(0))).cast("long")
    return grid.select("user_id", "policy_set", "table_name", "command", allowed.alias("allowed_rows"))
