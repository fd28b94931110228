"""Stock rules: shortfalls, deduction, sequential admission, payments, cancellations.

Sequential admission
--------------------
Orders are admitted one at a time per product: a request is accepted when the
remaining stock is NULL (untracked) or at least its quantity, and then takes
its quantity; a refused request takes nothing, so a later, smaller request can
still be accepted.  This is a fold, but it is computed without gathering a
product's requests into one task.  Requests are sorted into even pieces by
product and arrival (see ``sequence.in_pieces``).

1. A running sum of demand settles the *head* of each product: while cumulative
   demand stays within stock every request is accepted and
   ``stock_after = stock - demand``.
2. From the first request that does not fit (the *tail*) the remaining stock
   ``R`` never grows again, so the state of the fold is a number in ``0..R``.
   A product whose tail lies in one piece is replayed from ``R``.
3. Where a tail spans pieces, each piece is summarised in parallel: which amount
   it takes from every possible starting stock, as runs of starting stocks from
   which it takes the same.  The summaries of a product are folded to give each
   piece its starting stock, and every piece replays its own rows from there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .sequence import in_pieces, running_total, total_over_pieces

ADMISSION_SCHEMA = "request_id long, product_id long, accepted boolean, stock_after int"


class StockShortfall(ValueError):
    """A batch asks for more of a product than is in stock."""


def admission_batch(requests: DataFrame, products: DataFrame, order_col: str = "request_id") -> DataFrame:
    """Requests that take part in admission: quantity at least 1 and a known product.

    Adds ``stock``, the product's stored stock (NULL when untracked).
    """
    return (requests.filter(F.col("quantity") >= 1)
            .select(order_col, "product_id", "quantity")
            .join(products.select("product_id", F.col("stock_quantity").alias("stock")), "product_id"))


def stock_shortfalls(requests: DataFrame, products: DataFrame,
                     pieces: int | None = None) -> DataFrame:
    """Requests at which running demand for their product exceeds its stock.

    Demand equal to stock is allowed; untracked (NULL) stock is never short.
    An empty result means the batch passes.  Each product's whole demand is summed up
    first; only requests for products that run short are put in order.
    """
    batch = admission_batch(requests, products)
    short = (batch.filter("stock IS NOT NULL").groupBy("product_id", "stock")
             .agg(F.sum("quantity").alias("demand")).filter("demand > stock").select("product_id"))
    run = running_total(batch.join(short, "product_id", "left_semi"), "request_id", ["product_id"],
                        "quantity", "running_demand", pieces)
    return (run.filter(F.col("stock").isNotNull() & (F.col("stock") < F.col("running_demand")))
            .select("request_id", "product_id", "running_demand",
                    F.col("stock").alias("stock_quantity")))


def deduct_stock(products: DataFrame, batch: DataFrame) -> DataFrame:
    """Stock minus each product's total batch quantity; other products unchanged.

    Raises ``StockShortfall`` naming a product when the batch asks for more than
    its stock (checked eagerly, before any result is returned).
    """
    demand = (batch.filter(F.col("quantity") >= 1).groupBy("product_id")
              .agg(F.sum("quantity").alias("_demand")))
    joined = products.select("product_id", "stock_quantity").join(demand, "product_id", "left")
    short = joined.filter(F.col("stock_quantity") < F.col("_demand")).select("product_id").limit(1).collect()
    if short:
        raise StockShortfall(f"insufficient stock for product {short[0]['product_id']}")
    return joined.select("product_id", (F.col("stock_quantity") - F.coalesce(F.col("_demand"), F.lit(0)))
                         .cast("int").alias("stock_quantity"))


def in_sorted_groups(df: DataFrame, keys: list[str], order: str, fn, schema: str) -> DataFrame:
    """Run ``fn`` over each partition's rows, sorted so that every group's rows are contiguous.

    Rows are hash-partitioned on ``keys`` and sorted within partitions by
    ``keys`` and ``order``; ``fn`` walks the sorted Arrow batches carrying
    one group's state at a time, so a group never has to fit in memory and
    Python is entered once per partition rather than once per group.
    """
    return df.repartition(*keys).sortWithinPartitions(*keys, order).mapInPandas(fn, schema)


def _take(lows: np.ndarray, taken: np.ndarray, top: int, quantity: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of starting stock after one more request.

    Run ``i`` holds the starting stocks from ``lows[i]`` to before the next run
    (the last one to ``top``); ``taken[i]`` is what has been taken from each.
    """
    needed = taken + quantity
    whole, cut = needed <= lows, (needed > lows) & (needed < np.r_[lows[1:], top + 1])
    lows, taken = np.r_[lows, needed[cut]], np.r_[np.where(whole, needed, taken), needed[cut]]
    order = np.argsort(lows)
    lows, taken = lows[order], taken[order]
    changes = np.r_[True, taken[1:] != taken[:-1]]
    return lows[changes], taken[changes]


def _piece_summaries(batches):
    """What each (product, piece) of tail rows takes from every starting stock in 0..R."""
    key, start, most, runs = None, 0, 0, None
    for pdf in batches:
        done = []
        for pid, piece, q, tail_start in zip(pdf["product_id"].tolist(), pdf["piece"].tolist(),
                                             pdf["quantity"].tolist(), pdf["tail_start"].tolist()):
            if (pid, piece) != key:
                if key is not None:
                    done.append((*key, start, *runs))
                key, start = (pid, piece), int(tail_start)
                runs, most = (np.zeros(1, np.int64), np.zeros(1, np.int64)), start
            if 0 < q <= most:
                runs = _take(*runs, start, q)
                most = int((np.r_[runs[0][1:] - 1, start] - runs[1]).max())
        yield _summaries_frame(done)
    if key is not None:
        yield _summaries_frame([(*key, start, *runs)])


def _summaries_frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["product_id", "piece", "tail_start", "lows", "taken"])


def _piece_starts(batches):
    """Fold each product's summaries in order into each piece's starting stock."""
    product, r = None, 0
    for pdf in batches:
        starts = []
        for pid, tail_start, lows, taken in zip(pdf["product_id"].tolist(), pdf["tail_start"].tolist(), pdf["lows"],
                                                pdf["taken"]):
            if pid != product:
                product, r = pid, int(tail_start)
            starts.append(r)
            if r > 0:
                r -= int(taken[np.searchsorted(lows, r, side="right") - 1])
        yield pd.DataFrame({"product_id": pdf["product_id"].to_numpy(), "piece": pdf["piece"].to_numpy(),
                            "piece_start": np.asarray(starts, dtype=np.int64)})


def _replay(batches):
    """Admit each piece's tail rows in order from the piece's starting stock.

    Rows that do not take part (probes) are never accepted and take nothing;
    they report the stock as it stands when they come.
    """
    key, r = None, 0
    for pdf in batches:
        accepted, after = [], []
        for pid, piece, q, start, part in zip(pdf["product_id"].tolist(), pdf["piece"].tolist(),
                                              pdf["quantity"].tolist(), pdf["piece_start"].tolist(),
                                              pdf["takes_part"].tolist()):
            if (pid, piece) != key:
                key, r = (pid, piece), int(start)
            ok = bool(part) and q <= r
            if ok:
                r -= q
            accepted.append(ok)
            after.append(r)
        yield pd.DataFrame({"request_id": pdf["request_id"].to_numpy(), "product_id": pdf["product_id"].to_numpy(),
                            "accepted": accepted, "stock_after": np.asarray(after, dtype=np.int32)})


def admit(batch: DataFrame, pieces: int | None = None, takes_part: str | None = None) -> DataFrame:
    """Sequential admission of ``request_id, product_id, quantity, stock`` rows.

    Returns ``request_id, product_id, accepted, stock_after`` for every row.
    With ``takes_part`` (a boolean column), rows where it is false are probes:
    never accepted and taking no stock, they report the product's stock as it
    stands at their place in the order.
    """
    part = F.lit(True) if takes_part is None else F.coalesce(F.col(takes_part), F.lit(False))
    batch = (batch.withColumn("takes_part", part)
             .withColumn("quantity", F.when(F.col("takes_part"), F.col("quantity")).otherwise(F.lit(0))))
    run = total_over_pieces(in_pieces(batch, ["product_id"], "request_id", pieces), "request_id", ["product_id"],
                            "quantity", "demand")
    fits = F.col("stock").isNull() | (F.col("demand") <= F.col("stock"))
    head = run.filter(fits).select(
        "request_id", "product_id", F.col("takes_part").alias("accepted"),
        (F.col("stock") - F.col("demand")).cast("int").alias("stock_after"))
    tail = run.filter(~fits)
    # The earliest tail row takes part (a probe adds no demand), so its stock
    # before it is where the tail starts.
    start = (tail.groupBy("product_id")
             .agg(F.min_by(F.col("stock") - F.col("demand") + F.col("quantity"), F.col("request_id"))
                  .cast("long").alias("tail_start"),
                  (F.min("piece") < F.max("piece")).alias("spans")))
    tail = tail.select("request_id", "product_id", "quantity", "takes_part", "piece").join(start, "product_id")
    spanning = tail.filter("spans")
    summaries = in_sorted_groups(spanning, ["product_id", "piece"], "request_id", _piece_summaries,
                                 "product_id long, piece int, tail_start long, lows array<long>, taken array<long>")
    starts = in_sorted_groups(summaries, ["product_id"], "piece", _piece_starts,
                              "product_id long, piece int, piece_start long")
    columns = ["request_id", "product_id", "quantity", "takes_part", "piece", "piece_start"]
    ready = (tail.filter(~F.col("spans")).withColumn("piece_start", F.col("tail_start")).select(*columns)
             .unionByName(spanning.join(starts, ["product_id", "piece"]).select(*columns)))
    return head.unionByName(in_sorted_groups(ready, ["product_id", "piece"], "request_id", _replay, ADMISSION_SCHEMA))


def admit_orders(requests: DataFrame, products: DataFrame,
                 pieces: int | None = None) -> DataFrame:
    """Which requests get stock, as if submitted one at a time, and stock after each."""
    return admit(admission_batch(requests, products), pieces)


def mark_paid(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order with at least one payment gets status 'paid'; only status changes."""
    paid = (payments.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
            .withColumn("_paid", F.lit(True)))
    cols = orders.columns
    return (orders.join(paid, "order_id", "left")
            .withColumn("status", F.when(F.col("_paid"), F.lit("paid")).otherwise(F.col("status")))
            .select(*cols))


def cancelled_ids(updates: DataFrame) -> DataFrame:
    """Distinct order ids named by an update whose status is exactly 'cancelled'."""
    return updates.filter(F.col("status") == "cancelled").select("order_id").distinct()


def newly_cancelled(orders: DataFrame, cancel_ids: DataFrame) -> DataFrame:
    """Orders that change into 'cancelled': named by a cancellation, not cancelled before.

    NULL and other spellings of the earlier status count as not cancelled.
    """
    return (orders.join(cancel_ids, "order_id", "left_semi")
            .filter(~F.coalesce(F.col("status") == "cancelled", F.lit(False))))


def restore_stock(products: DataFrame, cancelled_orders: DataFrame) -> DataFrame:
    """Stock plus the quantities of orders that have just become cancelled.

    Each order counts once; NULL stock stays NULL.
    """
    back = (cancelled_orders.groupBy("product_id")
            .agg(F.sum("quantity").alias("_restored")))
    return (products.join(back, "product_id", "left")
            .withColumn("stock_quantity",
                        (F.col("stock_quantity") + F.coalesce(F.col("_restored"), F.lit(0))).cast("int"))
            .drop("_restored"))


ship_with_tasks(__name__)
