"""Everything that waits in the incoming feeds, carried out against the stored shop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import WithoutCopies, fresh_output_dir, new_folder, passing_folder, read_named, table_path
from ..specs import SPECS
from .changes import carry_out_delete_requests
from .inventory import apply_order_changes, place_requested_orders, post_payments
from .loading import ingest_customer_batch
from .params import AS_OF


def _refused(outcomes: DataFrame, feed: str, reason: Column) -> DataFrame:
    """``feed, row_id, reason`` of the rows whose ``reason`` is not NULL."""
    return outcomes.select(F.lit(feed).alias("feed"), F.col(SPECS[feed].key).alias("row_id"),
                           reason.alias("reason")).filter("reason IS NOT NULL")


def _unless(column: str, done: str) -> Column:
    return F.when(F.col(column) != done, F.col(column))


def run_waiting_feeds(spark: SparkSession, tables_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Load customers, place orders, post payments, change orders and delete, each on what the step before left.

    Returns the resulting orders.  ``out_dir`` appears once every step has succeeded.  It holds the five final
    tables, ``removed_rows`` with the request that removed each, and ``refused_rows`` with the reason for every feed
    row that was not carried out.  The stored tables are only read.
    """
    out_dir = out_dir or fresh_output_dir(spark, "shop_feeds")
    tables = {name: table_path(tables_dir, name) for name in SPECS}

    def changed(folder: str, *names: str, reduced: tuple[str, ...] = ()) -> None:
        tables.update({name: table_path(folder, name) for name in names})
        tables.update({name: WithoutCopies(table_path(folder, name)) for name in reduced})

    with passing_folder(spark, "feed_steps") as steps, new_folder(spark, out_dir) as final:
        signups = ingest_customer_batch(spark, tables, as_of=as_of, out_dir=f"{steps}/signups")
        refused = [_refused(signups, "customer_signups", _unless("outcome", "inserted"))]
        changed(f"{steps}/signups", "customers")

        placed = place_requested_orders(spark, tables, as_of=as_of, out_dir=f"{steps}/requests")
        refused.append(_refused(placed, "order_requests", F.col("reason")))
        changed(f"{steps}/requests", "orders", "products")

        posted = post_payments(spark, tables, out_dir=f"{steps}/payments")
        refused.append(_refused(posted, "payments", F.when(~F.col("accepted"), "no_order")))
        changed(f"{steps}/payments", reduced=("orders", "payments"))

        updated = apply_order_changes(spark, tables, out_dir=f"{steps}/updates")
        refused.append(_refused(updated, "order_updates", _unless("outcome", "applied")))
        changed(f"{steps}/updates", "products", reduced=("orders",))

        carry_out_delete_requests(spark, tables, out_dir=final)
        judged = spark.read.parquet(f"{final}/delete_request_outcomes.parquet")
        refused.append(_refused(judged, "delete_requests", _unless("outcome", "allowed")))
        reduce(lambda a, b: a.unionByName(b), refused).write.parquet(f"{final}/refused_rows.parquet")
    return read_named(spark, out_dir, "orders").select(
        "order_id", "customer_id", "product_id", "user_id", "quantity", "total_amount", "status")
