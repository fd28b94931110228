"""Named report of feed rows that arrive out of time order.

Feeds are processed in arrival order (ascending id), but some rows carry a
timestamp earlier than rows that arrived before them: retried submissions,
payments recorded days later.  A stream that windows by event time must
tolerate such rows; this report shows how many there are and how late.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequence import latest_before
from ..sources.tables import read_named, read_payments

# Each feed with its arrival-order key and its event timestamp.
FEED_CLOCKS = (
    ("order_requests", "request_id", "submitted_at"),
    ("order_updates", "update_id", "updated_at"),
    ("payments", "payment_id", "payment_date"),
)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose timestamp is earlier than that of a row that arrived before them.

    One row per late row: feed, row_key, its timestamp, the latest earlier
    timestamp, and how many seconds it lags behind.
    """
    parts = []
    for feed, key, clock in FEED_CLOCKS:
        rows = read_payments(spark, tables_dir) if feed == "payments" else read_named(spark, tables_dir, feed)
        rows = rows.select(key, clock)
        marked = latest_before(rows, key, clock, "latest_before")
        parts.append(marked.filter(F.col(clock) < F.col("latest_before")).select(
            F.lit(feed).alias("feed"), F.col(key).alias("row_key"), F.col(clock).alias("happened_at"),
            "latest_before",
            (F.unix_micros(F.col("latest_before").cast("timestamp"))
             - F.unix_micros(F.col(clock).cast("timestamp"))).cast("double").alias("_lag_us")))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("lag_seconds", F.col("_lag_us") / F.lit(1e6)).drop("_lag_us")


def _late_sql(feed: str, key: str, clock: str, source: str) -> str:
    return f"""
SELECT '{feed}' AS feed, {key} AS row_key, {clock} AS happened_at, latest_before,
       CAST(epoch_us(latest_before) - epoch_us({clock}) AS DOUBLE) / 1e6 AS lag_seconds
FROM (SELECT {key}, {clock}, max({clock}) OVER (ORDER BY {key} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS latest_before FROM {source}) t
WHERE {clock} < latest_before"""


LATE_ARRIVALS_SQL = "\nUNION ALL\n".join(
    _late_sql(feed, key, clock, "(SELECT DISTINCT * FROM payments)" if feed == "payments" else feed)
    for feed, key, clock in FEED_CLOCKS) + "\n"
