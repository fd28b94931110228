"""Customer registrations and owner changes, each made on behalf of an acting account.

Order requests serve as the feed: one for a stored customer sets that customer's
owner, any other registers a new customer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.access import DOCUMENTED, POLICY_SETS, acting_roles, owns
from ..operators.sequence import latest_before, rank_in_order
from ..sources.tables import fresh_output_dir, new_folder, read_named, stored_once, table_path, write_table
from ..specs import SPECS
from .params import largest


def trace_owners(changes: DataFrame, customers: DataFrame, users: DataFrame) -> DataFrame:
    """Changes with their actor's role, the ``command``, and the customer's ``owner`` just before.

    Other accounts can only confirm themselves as owner, so only changes by
    admins have to be followed.  ``sets`` holds the owner that such a change sets.
    """
    stored = customers.select("customer_id", F.col("user_id").alias("stored_owner"), F.lit(True).alias("_stored"))
    accounts = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_account"))
    rows = acting_roles(changes, users).join(stored, "customer_id", "left").join(accounts, "user_id", "left")
    sets = F.when(F.col("_stored") & F.col("_account") & (F.col("actor_role") == "admin"), F.struct("request_id", "user_id"))
    traced = latest_before(rows.withColumn("sets", sets), "request_id", "sets", "_earlier", by=["customer_id"])
    return traced.select("request_id", "acting_user_id", "actor_role", "customer_id", "user_id", "submitted_at", "sets",
                         F.when(F.col("_stored"), "update").otherwise("insert").alias("command"),
                         F.coalesce("_earlier.user_id", "stored_owner").alias("owner"),
                         (F.col("user_id").isNull() | F.col("_account").isNotNull()).alias("owner_exists"))


def outcome_under(policy_set: str) -> tuple[Column, Column]:
    """The outcome of a traced change, and the owner that it leaves if applied."""
    role = F.col("actor_role")
    if policy_set == DOCUMENTED:  # readonly accounts change nothing
        role = F.when(role != "readonly", role)
    admin, update, actor = F.coalesce(role == "admin", F.lit(False)), F.col("command") == "update", F.col("acting_user_id")
    after = F.when(update, F.coalesce("user_id", "owner")).otherwise(F.col("user_id"))
    outcome = (F.when(update & ~(admin | (role.isNotNull() & owns(F.col("owner"), actor))), "skipped")
               .when(~F.col("owner_exists") | role.isNull() | ~(admin | owns(after, actor)), "refused")
               .otherwise("applied"))
    return outcome, F.when(outcome == "applied", after)


def changed_customers(customers: DataFrame, traced: DataFrame, policy_set: str) -> DataFrame:
    """Customers after the applied changes.

    New customers get the next free ids in arrival order.  The feed has no
    name or address for them, so these columns stay NULL until they are known.
    """
    owners = traced.groupBy("customer_id").agg(F.max("sets").alias("_last")).filter("_last IS NOT NULL")
    kept = customers.join(owners, "customer_id", "left").withColumn("user_id", F.coalesce("_last.user_id", "user_id"))
    new = rank_in_order(traced.filter((F.col("command") == "insert") & (outcome_under(policy_set)[0] == "applied")), "request_id")
    first = largest(customers, "customer_id")
    values = {"customer_id": F.lit(first).cast("long") + F.col("rank"), "user_id": F.col("user_id"),
              "created_at": F.col("submitted_at")}
    return kept.select(*customers.columns).unionByName(new.select(*[
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in customers.schema.fields]))


def apply_customer_changes(spark: SparkSession, tables_dir: str, policy_sets: tuple[str, ...] = POLICY_SETS,
                           out_dir: str | None = None) -> DataFrame:
    """The outcome of every customer change under each policy set: 'applied', 'skipped' or 'refused'.

    Each set starts from the stored customers; the customers it leaves are
    written to a folder of its own below ``out_dir``.
    """
    out_dir = out_dir or fresh_output_dir(spark, "customer_changes")
    customers = read_named(spark, tables_dir, "customers")
    traced = stored_once(trace_owners(read_named(spark, tables_dir, "order_requests"), customers,
                                      read_named(spark, tables_dir, "app_users")), "traced-changes")
    results = []
    with new_folder(spark, out_dir) as folder:
        for policy_set in policy_sets:
            write_table(changed_customers(customers, traced, policy_set), table_path(f"{folder}/{policy_set}", "customers"),
                        SPECS["customers"])
            outcome, owner = outcome_under(policy_set)
            results.append(traced.select("request_id", F.lit(policy_set).alias("policy_set"), "command",
                                         outcome.alias("outcome"), owner.alias("user_id")))
    return reduce(lambda a, b: a.unionByName(b), results)
