"""The order life cycle: placing requested orders and applying change feeds.

``place_orders`` composes the insert path of an order: the owner defaults to
the acting account, the total is priced from the current price, the row
policy and the table's constraints are checked, and stock is admitted in
request order (see ``stock.admit``).  Each request stands alone: a refused
request leaves the others intact and uses no stock.

``apply_updates`` replays an order change feed one update at a time; each
update sees the order as the earlier updates left it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import fits_money
from ..specs import MONEY, STATUSES
from .access import SCRIPTED, acting_roles, is_admin, may_change, owns
from ..functions.shipping import ship_with_tasks
from . import replay
from .sequence import in_pieces, rank_in_order
from .stock import admit, in_sorted_groups

UPDATES_PER_PIECE = 1 << 16  # about so many updates are replayed or summarised at a time
PLACEMENT_COLUMNS = ["request_id", "order_id", "accepted", "reason", "user_id", "total_amount", "stock_after"]


def place_orders(requests: DataFrame, users: DataFrame, customers: DataFrame, products: DataFrame,
                 after: int, pieces: int | None = None, policy_set: str = SCRIPTED) -> DataFrame:
    """Every request through the insert path; one row per request with its outcome.

    ``reason`` is the first failing rule: 'policy' (actor neither admin nor
    owner, or barred by ``policy_set``), 'constraint' (missing or unknown customer or product, quantity
    below 1, owner not an account, total beyond decimal(12,2)) or 'stock'.
    ``order_id`` is ``after`` plus the request's rank; ``stock_after`` is the
    product's stock after the request (NULL if untracked or unknown).
    """
    r = rank_in_order(requests, "request_id", "_rank", pieces)
    r = acting_roles(r, users)
    r = r.join(customers.select("customer_id", F.lit(True).alias("_customer")).distinct(), "customer_id", "left")
    r = r.join(products.select("product_id", "price", F.col("stock_quantity").alias("stock"),
                               F.lit(True).alias("_product")), "product_id", "left")
    r = r.join(users.select(F.col("id").alias("_owner"), F.lit(True).alias("_owner_known")).distinct(),
               F.coalesce(F.col("user_id"), F.col("acting_user_id")) == F.col("_owner"), "left")
    owner = F.coalesce(F.col("user_id"), F.col("acting_user_id"))
    exact_total = F.col("price") * F.col("quantity").cast("decimal(10,0)")
    policy_ok = may_change(policy_set) & (is_admin() | owns(owner, F.col("acting_user_id")))
    constraint_ok = (F.coalesce(F.col("_customer"), F.lit(False)) & F.coalesce(F.col("_product"), F.lit(False))
                     & F.coalesce(F.col("quantity") >= 1, F.lit(False))
                     & F.coalesce(F.col("_owner_known"), F.lit(False))
                     & F.coalesce(fits_money(exact_total), F.lit(False)))
    judged = r.select(
        "request_id", "product_id", "quantity", "stock",
        (F.lit(after) + F.col("_rank")).cast("long").alias("order_id"),
        owner.alias("user_id"),
        F.when(fits_money(exact_total), exact_total.cast(MONEY)).alias("total_amount"),
        F.when(~policy_ok, "policy").when(~constraint_ok, "constraint").alias("_early_reason"),
        F.coalesce(F.col("_product"), F.lit(False)).alias("_known_product"),
    )
    # Every request of a known product goes through admission; those already
    # refused by policy or constraint only read the stock at their place.
    known = (judged.filter("_known_product")
             .withColumn("_takes_part", F.col("_early_reason").isNull())
             .select("request_id", "product_id", "quantity", "stock", "_takes_part"))
    admitted = admit(known, pieces, "_takes_part").select(
        "request_id", F.col("accepted").alias("_admitted"), F.col("stock_after"))
    out = judged.join(admitted, "request_id", "left")
    reason = F.coalesce(F.col("_early_reason"), F.when(~F.col("_admitted"), F.lit("stock")))
    return out.select("request_id", "order_id", reason.isNull().alias("accepted"), reason.alias("reason"),
                      "user_id", "total_amount", F.col("stock_after").cast("int").alias("stock_after"))


UPDATE_OUTCOMES_SCHEMA = ("update_id long, order_id long, outcome string, status string, quantity int, "
                          "user_id string, restored int")


def _replay_updates(batches):
    """Apply each piece of an order's updates in update_id order from the piece's starting row.

    Rows arrive sorted by order, piece and update; one piece's state is
    carried at a time, across batch boundaries.
    """
    valid = set(STATUSES)
    current = object()
    found = owner = qty = status = None
    for pdf in batches:
        rows = []
        cols = [pdf[c].tolist() for c in ("update_id", "order_id", "piece", "acting_user_id", "_admin", "quantity",
                                           "status", "user_id", "_owner", "_quantity", "_status", "_found")]
        for (update_id, order_id, piece, actor, admin, u_qty, u_status, u_owner,
             s_owner, s_qty, s_status, s_found) in zip(*cols):
            if (order_id, piece) != current:
                current = (order_id, piece)
                found, owner, qty, status = bool(s_found), _value(s_owner), _value(s_qty), _value(s_status)
            actor, u_qty, u_status, u_owner = _value(actor), _value(u_qty), _value(u_status), _value(u_owner)
            if not found:
                rows.append((update_id, order_id, "no_order", None, None, None, None))
                continue
            if not admin and (actor is None or owner != actor):
                rows.append((update_id, order_id, "skipped", None, None, None, None))
                continue
            new_q = qty if u_qty is None else int(u_qty)
            new_s = status if u_status is None else u_status
            new_o = owner if u_owner is None else u_owner
            if (new_q is None or new_q < 1 or (new_s is not None and new_s not in valid)
                    or (not admin and new_o != actor)):
                rows.append((update_id, order_id, "refused", None, None, None, None))
                continue
            restored = qty if (new_s == "cancelled" and status != "cancelled" and qty is not None) else None
            qty, status, owner = int(new_q), new_s, (new_o if new_o is not None else actor)
            rows.append((update_id, order_id, "applied", status, qty, owner, restored))
        out = pd.DataFrame(rows, columns=["update_id", "order_id", "outcome", "status", "quantity", "user_id",
                                          "restored"])
        out["quantity"] = out["quantity"].astype("Int32")
        out["restored"] = out["restored"].astype("Int32")
        yield out


def _value(v):
    """A Python value, with pandas' missing markers turned into None."""
    if v is None:
        return None
    try:
        return None if pd.isna(v) else v
    except (TypeError, ValueError):
        return v


def apply_updates(updates: DataFrame, orders: DataFrame, users: DataFrame,
                  pieces: int | None = None, policy_set: str = SCRIPTED) -> DataFrame:
    """Replay an order change feed; one row per update with its outcome and the order after it.

    Outcomes: 'no_order', 'skipped' (actor neither admin nor current owner, or barred by ``policy_set``),
    'refused' (the new row breaks a rule) or 'applied'.  ``restored`` is the
    quantity returned to stock when an update moves the order into
    'cancelled'.

    Updates depend on earlier updates of the same order.  They are sorted into
    even pieces by order and arrival (see ``sequence.in_pieces``).  Orders whose
    updates lie in one piece replay from their stored row.  For an order that
    spans pieces, every piece is summarised in parallel, the summaries are folded
    to give each piece its starting row, and the pieces then replay in parallel
    (see ``replay``), so no order's updates are gathered in one task.
    """
    if pieces is None:
        pieces = 1 + updates.count() // UPDATES_PER_PIECE
    # A barred account acts as nobody, who owns nothing.
    u = (acting_roles(updates, users).withColumn("_admin", is_admin())
         .withColumn("acting_user_id", F.when(may_change(policy_set), F.col("acting_user_id"))))
    stored = orders.select("order_id", F.col("user_id").alias("_owner"), F.col("quantity").alias("_quantity"),
                           F.col("status").alias("_status"), F.lit(True).alias("_found"))
    u = in_pieces(u.join(stored, "order_id", "left").withColumn("_found", F.coalesce(F.col("_found"), F.lit(False))),
                  ["order_id"], "update_id", pieces)
    columns = ["update_id", "order_id", "piece", "acting_user_id", "_admin", "quantity", "status", "user_id",
               "_owner", "_quantity", "_status", "_found"]
    spans = (u.groupBy("order_id").agg((F.min("piece") < F.max("piece")).alias("_spread")))
    u = u.join(spans, "order_id").withColumn("_fold", F.col("_spread") & F.col("_found"))
    direct = u.filter(~F.col("_fold")).select(*columns)
    spread = u.filter("_fold")
    summarised = in_sorted_groups(
        spread.select("order_id", "piece", "update_id", "acting_user_id", "_admin", "quantity", "status", "user_id"),
        ["order_id", "piece"], "update_id", replay.summaries, "order_id long, piece int, summary string")
    starts = in_sorted_groups(
        summarised.join(stored.drop("_found"), "order_id"), ["order_id"], "piece", replay.piece_starts,
        "order_id long, piece int, start_owner string, start_quantity int, start_status string")
    folded = (spread.drop("_owner", "_quantity", "_status")
              .join(starts, ["order_id", "piece"])
              .select("update_id", "order_id", "piece", "acting_user_id", "_admin", "quantity", "status", "user_id",
                      F.col("start_owner").alias("_owner"), F.col("start_quantity").alias("_quantity"),
                      F.col("start_status").alias("_status"), "_found"))
    return in_sorted_groups(direct.unionByName(folded), ["order_id", "piece"], "update_id", _replay_updates,
                            UPDATE_OUTCOMES_SCHEMA)


ship_with_tasks(__name__)
