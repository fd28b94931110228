"""What each policy set decides when orders are placed and changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.access import DOCUMENTED, POLICY_SETS, SCRIPTED
from ..operators.lifecycle import apply_updates, place_orders
from ..sources.tables import read_db, read_named
from .inventory import UPDATE_OUTCOMES_SQL, order_changes_sql, placement_sql
from .params import largest


def order_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every order request and order update under the scripted policies and the documented role matrix.

    Each set is a run of its own on the stored tables.  A request that only one of them refuses leaves its stock to
    later requests, and an update that only one of them skips is not seen by later updates.
    """
    db = read_db(spark, tables_dir)
    requests, updates = read_named(spark, tables_dir, "order_requests"), read_named(spark, tables_dir, "order_updates")
    after = largest(read_named(spark, tables_dir, "orders"), "order_id")
    parts = []
    for policy_set in POLICY_SETS:
        placed = place_orders(requests, db["app_users"], db["customers"], db["products"], after, policy_set=policy_set)
        updated = apply_updates(updates, db["orders"], db["app_users"], policy_set=policy_set)
        parts += [placed.select(F.lit("order_requests").alias("source"), F.col("request_id").alias("change_id"),
                                F.lit(policy_set).alias("policy_set"), F.coalesce("reason", F.lit("accepted")).alias("outcome")),
                  updated.select(F.lit("order_updates").alias("source"), F.col("update_id").alias("change_id"),
                                 F.lit(policy_set).alias("policy_set"), "outcome")]
    return reduce(lambda a, b: a.unionByName(b), parts).groupBy("source", "change_id").agg(*[
        F.max(F.when(F.col("policy_set") == p, F.col("outcome"))).alias(p) for p in (SCRIPTED, DOCUMENTED)])


_REQUESTS_SQL = "SELECT request_id AS id, coalesce(reason, 'accepted') AS outcome FROM ({})"
_UPDATES_SQL = "SELECT update_id AS id, outcome FROM ({})"

ORDER_DECISIONS_SQL = f"""
SELECT 'order_requests' AS source, s.id AS change_id, s.outcome AS scripted, d.outcome AS documented
FROM ({_REQUESTS_SQL.format(placement_sql())}) s
JOIN ({_REQUESTS_SQL.format(placement_sql("coalesce(actor_role IN ('admin', 'user'), false)"))}) d ON d.id = s.id
UNION ALL
SELECT 'order_updates', s.id, s.outcome, d.outcome
FROM ({_UPDATES_SQL.format(order_changes_sql() + UPDATE_OUTCOMES_SQL)}) s
JOIN ({_UPDATES_SQL.format(order_changes_sql("CASE WHEN a.role IN ('admin', 'user') THEN upd.acting_user_id END")
                           + UPDATE_OUTCOMES_SQL)}) d ON d.id = s.id
"""
