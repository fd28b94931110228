"""Running totals and ranks in arrival order without a single-task window.

A window partitioned only by a product (or not partitioned at all) sends every
row of that product to one task, which fails when one product holds a third
of all rows.  Here rows are first sorted into pieces by group and arrival.
Spark samples the data to cut them, so pieces are of about equal size however
the ids lie, and only a group that is large itself spans several.  A window
runs inside each piece.  Groups that span pieces also get the sums of their
earlier pieces, from a table with at most one row for each piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored_once

PIECE = "piece"


def in_pieces(df: DataFrame, by: list[str], order_col: str, pieces: int | None = None) -> DataFrame:
    """The rows with the number of their ``piece``: rising with ``by`` and then ``order_col``.

    Stored, so that every later step sees the same pieces.  Without ``pieces``
    Spark chooses their number like that of any shuffle.
    """
    count = [] if pieces is None else [pieces]
    dealt = df.repartitionByRange(*count, *by, order_col).withColumn(PIECE, F.spark_partition_id())
    return stored_once(dealt, "pieces")


def _with_earlier(dealt: DataFrame, by: list[str], value, combine, out: str) -> DataFrame:
    """Add ``out``: ``value`` combined over the earlier pieces of the row's group, NULL where there are none."""
    keys = [*by, PIECE]
    earlier = Window.partitionBy(*by).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carried = (dealt.groupBy(*keys).agg(combine(value).alias("__whole"))
               .select(*[F.col(c).alias(f"__r_{c}") for c in keys], combine("__whole").over(earlier).alias(out))
               .filter(F.col(out).isNotNull()))
    return dealt.join(carried, [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in keys], "left").drop(
        *[f"__r_{c}" for c in keys])


def total_over_pieces(dealt: DataFrame, order_col: str, by: list[str], value: str | None, out: str) -> DataFrame:
    """``running_total`` of rows that ``in_pieces`` has dealt out by the same columns."""
    v = F.lit(1).cast("long") if value is None else F.coalesce(F.col(value).cast("long"), F.lit(0))
    inside = Window.partitionBy(*by, PIECE).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_with_earlier(dealt, by, v, F.sum, "__earlier")
            .withColumn(out, (F.sum(v).over(inside) + F.coalesce("__earlier", F.lit(0))).cast("long")).drop("__earlier"))


def running_total(df: DataFrame, order_col: str, by: list[str] | tuple = (),
                  value: str | None = None, out: str = "running", pieces: int | None = None) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` (1 when None) within ``by``.

    Rows are taken in ascending ``order_col``, whose values must be unique
    within a group.  With ``value=None`` the result is the row's rank (1 for
    the first).
    """
    by = list(by)
    return total_over_pieces(in_pieces(df, by, order_col, pieces), order_col, by, value, out).drop(PIECE)


def rank_in_order(df: DataFrame, order_col: str, out: str = "rank", pieces: int | None = None) -> DataFrame:
    """1-based rank of each row in ascending ``order_col`` over the whole table."""
    return running_total(df, order_col, (), None, out, pieces)


def latest_before(df: DataFrame, order_col: str, value: str, out: str, pieces: int | None = None,
                  by: list[str] | tuple = ()) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly earlier in ``order_col``, within ``by``.

    NULL for the first row and when every earlier value is NULL.  A struct that
    begins with ``order_col`` gives the most recent value instead of the largest.
    """
    by = list(by)
    inside = Window.partitionBy(*by, PIECE).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (_with_earlier(in_pieces(df, by, order_col, pieces), by, F.col(value), F.max, "__earlier")
            .withColumn(out, F.greatest(F.max(value).over(inside), "__earlier")).drop("__earlier", PIECE))
