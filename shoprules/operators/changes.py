"""Inserts, updates and cascading deletes as DataFrame-to-DataFrame changes.

Parquet tables cannot be changed in place, so a change returns the new table
along with the rows it touched; callers validate first and then write the new
table to a new location.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import derived_uuid
from ..functions.shipping import ship_with_tasks
from ..specs import NEW_UUID, NOW, SERIAL, SPECS, TableSpec
from ..sources.tables import stored_once
from .constraints import row_local_violations
from .sequence import rank_in_order

ship_with_tasks(__name__)


class BatchRejected(ValueError):
    """One bad row fails the whole batch."""


@dataclass
class Change:
    table: DataFrame  # the table after the change
    changed: DataFrame  # the rows added, updated or removed
    rejected: DataFrame | None = None  # refused rows with a reason


def apply_defaults(rows: DataFrame, spec: TableSpec, as_of) -> DataFrame:
    """Fill the columns a batch omits with their declared defaults.

    Only absent columns are filled: an explicit NULL stays NULL.  Serial and
    UUID keys are left to ``assign_serial`` and ``assign_uuid``.
    """
    out = rows
    for c in spec.columns:
        if c in rows.columns:
            continue
        d = spec.defaults.get(c)
        dtype = spec.schema[c].dataType
        if d == NOW:
            value = F.lit(as_of).cast(dtype)
        elif d in (SERIAL, NEW_UUID) or d is None:
            value = F.lit(None).cast(dtype)
        else:
            value = F.lit(d).cast(dtype)
        out = out.withColumn(c, value)
    return out


def assign_serial(rows: DataFrame, key: str, after: int, order_by: str,
                  pieces: int | None = None, only_missing: bool = False) -> DataFrame:
    """Increasing integer keys in arrival order, continuing after ``after``.

    With ``only_missing`` only rows whose key is NULL draw a number (the k-th
    such row gets ``after + k``); otherwise every row does.  The rank is
    computed piece by piece, never in one global window.
    """
    if only_missing:
        missing = rows.filter(F.col(key).isNull())
        numbered = rank_in_order(missing.select(order_by), order_by, "__rank", pieces)
        return (rows.join(numbered, order_by, "left")
                .withColumn(key, F.coalesce(F.col(key), F.lit(after) + F.col("__rank")))
                .drop("__rank"))
    numbered = rank_in_order(rows, order_by, "__rank", pieces)
    return numbered.withColumn(key, (F.lit(after) + F.col("__rank")).cast("long")).drop("__rank")


def assign_uuid(rows: DataFrame, key: str, natural_key: str, salt: str) -> DataFrame:
    """Keep supplied ids; give each row without one a UUID derived from its natural key.

    Derived ids are repeatable: re-reading or recomputing gives the same ids.
    """
    return rows.withColumn(key, F.coalesce(F.col(key), derived_uuid(salt, natural_key)))


def insert(table: DataFrame, rows: DataFrame, spec: TableSpec, *, as_of, order_by: str,
           after: int | None = None) -> Change:
    """Append a batch that names only some columns, all or nothing.

    Omitted columns get their defaults, a serial key continues after ``after``,
    and every declared row rule and unique column is checked before anything
    is returned: one bad row, or one value already taken (in the table or
    earlier in the batch), raises ``BatchRejected``.
    """
    batch = apply_defaults(rows, spec, as_of)
    if spec.defaults.get(spec.key) == SERIAL and spec.key not in rows.columns:
        batch = assign_serial(batch, spec.key, after, order_by)
    batch = batch.select(*spec.columns)
    bad = row_local_violations(batch, spec).limit(1).collect()
    if bad:
        raise BatchRejected(f"{spec.name} row {bad[0]['row_key']} breaks {bad[0]['rule']}")
    for c in spec.unique:
        values = batch.select(c).filter(F.col(c).isNotNull())
        clash = (values.groupBy(c).count().filter(F.col("count") > 1).select(c)
                 .unionByName(values.join(table.select(c), c, "left_semi")).limit(1).collect())
        if clash:
            raise BatchRejected(f"{spec.name} value {clash[0][c]!r} of unique column {c} is already taken")
    return Change(table=table.select(*spec.columns).unionByName(batch), changed=batch)


def first_in_batch(batch: DataFrame, key: str, order_by: str) -> DataFrame:
    """Rows that come first among batch rows sharing their (non-NULL) key."""
    return first_in_batch_of(batch, batch, key, order_by)


def first_in_batch_of(rows: DataFrame, pool: DataFrame, key: str, order_by: str) -> DataFrame:
    """``rows`` that come first among ``pool`` rows sharing their non-NULL key.

    A per-key minimum (combined map-side) rather than a window, so a key
    repeated in a huge number of rows stays cheap.
    """
    firsts = (pool.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.min(order_by).alias("__first")))
    return (rows.join(firsts, key, "left")
            .filter(F.col("__first").isNull() | (F.col("__first") == F.col(order_by)))
            .drop("__first"))


def without_existing(batch: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose keys clash with no existing row (NULLs never clash)."""
    out = batch
    for k in keys:
        out = out.join(existing.select(k).filter(F.col(k).isNotNull()).distinct(), k, "left_anti")
    return out


def conflict_groups(rows: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """``rows`` with ``group``: the earliest ``order_by`` that a row is linked to over shared keys, in any number of steps.

    Every row starts as a group of its own.  In each round a group joins the earliest one that shares a key
    with any of its rows, and then the one that this has joined.  At least half of the groups that still have such a
    neighbour disappear each time, so the number of rounds grows with the logarithm of the longest chain.
    """
    grouped = rows.select(order_by, *keys, F.col(order_by).alias("group"))
    while True:
        reached = grouped
        for k in keys:
            earliest = grouped.filter(F.col(k).isNotNull()).groupBy(k).agg(F.min("group").alias(f"__by_{k}"))
            reached = reached.join(earliest, k, "left")
        joined = stored_once(reached.groupBy("group").agg(F.min(F.least("group", *[f"__by_{k}" for k in keys])).alias("to")), "joined-groups")
        if joined.filter(F.col("to") != F.col("group")).isEmpty():
            return grouped
        further = joined.select(F.col("group").alias("to"), F.col("to").alias("further"))
        grouped = stored_once(grouped.join(joined.join(further, "to"), "group").select(order_by, *keys, F.col("further").alias("group")),
                              "conflict-groups")


def _walk_conflicts(keys: list[str], order_by: str) -> Callable:
    """Rows sorted by group and arrival -> those accepted; only the keys taken in one group are remembered."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, taken = None, set()
        for batch in batches:
            accepted = []
            for row in batch[["group", order_by, *keys]].astype(object).itertuples(index=False):
                if row[0] != group:
                    group, taken = row[0], set()
                own = {(k, v) for k, v in zip(keys, row[2:]) if not pd.isna(v)}
                if not own & taken:
                    taken |= own
                    accepted.append(row[1])
            yield pd.DataFrame({order_by: pd.Series(accepted, dtype=batch[order_by].dtype)})
    return walk


def accept_without_conflicts(existing: DataFrame, batch: DataFrame, keys: list[str],
                             order_by: str, rounds: int = 3) -> DataFrame:
    """Batch ``order_by`` values accepted when clashing rows are skipped.

    In arrival order, a row is skipped when any of its keys equals that of an
    existing row or of an earlier accepted row; a skipped row blocks nothing.

    Most rows are settled in a few ``rounds``: a candidate that comes first on all its keys is
    certainly accepted, and later candidates sharing a key with it are skipped.
    What is left are long chains of clashes.  Rows of one chain are brought
    together and walked in arrival order.
    """
    candidates = stored_once(without_existing(batch.select(order_by, *keys), existing, keys), "candidates")
    accepted = [batch.select(order_by).filter(F.lit(False))]
    for _ in range(rounds):
        if candidates.isEmpty():
            break
        first = candidates
        for k in keys:
            first = first_in_batch_of(first, candidates, k, order_by)
        newly = stored_once(first.select(order_by, *keys), "accepted")
        accepted.append(newly.select(order_by))
        rest = candidates.join(newly.select(order_by), order_by, "left_anti")
        for k in keys:
            rest = rest.join(newly.select(k).filter(F.col(k).isNotNull()), k, "left_anti")
        candidates = stored_once(rest, "candidates")
    if not candidates.isEmpty():
        # Keys travel as text, which keeps large numbers exact in rows where another key is missing.
        texts = candidates.select(order_by, *[F.col(k).cast("string").alias(k) for k in keys])
        grouped = conflict_groups(texts, keys, order_by).repartition("group").sortWithinPartitions("group", order_by)
        kind = batch.schema[order_by].dataType.simpleString()
        accepted.append(stored_once(grouped.mapInPandas(_walk_conflicts(keys, order_by), f"{order_by} {kind}"), "accepted"))
    return reduce(lambda a, b: a.unionByName(b), accepted)


def update_where(table: DataFrame, where: Column, values: dict[str, Column]) -> DataFrame:
    """Assign ``values`` on rows where ``where`` holds; a NULL condition leaves the row."""
    hit = F.coalesce(where, F.lit(False))
    return table.select(*[F.when(hit, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
                          for c in table.columns])


# ---------------------------------------------------------------------------
# Cascading deletes
# ---------------------------------------------------------------------------

def key_matches(seeds: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Seed rows ``(key_text, tag)`` matched to a table's key compared as text.

    Integer keys are matched through a round trip: the text must be the
    key's plain decimal form, so ' 7' or '007' match nothing.  A key that the
    table holds several times gives as many equal rows.
    """
    dtype = table.schema[key].dataType.simpleString()
    typed = seeds.withColumn(key, F.expr(f"try_cast(key_text AS {dtype})"))
    if dtype != "string":
        typed = typed.filter(F.col(key).cast("string") == F.col("key_text"))
    return table.select(key).join(typed, key).select(key, "tag")


def _min_tag(frames: list[DataFrame], key: str) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames).groupBy(key).agg(F.min("tag").alias("tag"))


def cascade(db: dict[str, DataFrame], seeds: dict[str, DataFrame],
            look_in: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Rows removed by deleting seed rows and everything that depends on them.

    ``seeds`` maps a table name to ``key_text, tag`` rows (tag: a number such
    as the request id; each removed row keeps the smallest tag reaching it).
    Edges: accounts own customers and orders, customers and products have
    orders, orders have payments.  Policies play no part in the cascade.
    Returns, per table, the removed keys with their tag.

    Seeds are looked up in ``look_in``, or else in ``db``.  Copies of a row do no harm there, so
    tables can be given as stored, which saves reducing them first.
    """
    spark = next(iter(db.values())).sparkSession
    removed = {t: spark.createDataFrame([], f"{SPECS[t].key} {db[t].schema[SPECS[t].key].dataType.simpleString()}, tag long")
               for t in ("app_users", "customers", "products", "orders", "payments")}
    found = {t: [key_matches(seeds[t], (look_in or db)[t], SPECS[t].key)] for t in seeds}

    if "app_users" in seeds:
        removed["app_users"] = _min_tag(found["app_users"], "id")
        found.setdefault("customers", []).append(
            db["customers"].join(removed["app_users"].withColumnRenamed("id", "user_id"), "user_id").select("customer_id", "tag"))
    for t in ("customers", "products"):
        if t in found:
            removed[t] = _min_tag(found[t], SPECS[t].key)
    # One pass over orders: each path that rows can be reached by is a left join against a removed-key list.
    paths = {c: removed[t] for c, t in (("customer_id", "customers"), ("product_id", "products"), ("user_id", "app_users"))
             if t in found}
    if paths:
        reached = db["orders"].select("order_id", *paths)
        for c, rows in paths.items():
            reached = reached.join(rows.toDF(c, f"_by_{c}"), c, "left")
        found.setdefault("orders", []).append(
            reached.select("order_id", F.array_min(F.array(*[f"_by_{c}" for c in paths])).alias("tag")).filter(F.col("tag").isNotNull()))
    if "orders" in found:
        removed["orders"] = _min_tag(found["orders"], "order_id")
        removed["payments"] = (db["payments"].join(removed["orders"], "order_id").groupBy("payment_id")
                               .agg(F.min("tag").alias("tag")))
    return removed


def removed_rows(removed: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_key, tag`` for every removed row."""
    frames = [df.select(F.lit(t).alias("table_name"), F.col(SPECS[t].key).cast("string").alias("row_key"), "tag")
              for t, df in removed.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def without_removed(db: dict[str, DataFrame], removed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table without its removed rows (anti joins on the key)."""
    return {t: db[t].join(removed[t].select(SPECS[t].key), SPECS[t].key, "left_anti") for t in db}


def delete_cascade(db: dict[str, DataFrame], table: str, keys: DataFrame) -> Change:
    """Delete rows of ``table`` by key (a ``key_text`` column) with everything dependent."""
    seeds = {table: keys.select("key_text", F.lit(0).cast("long").alias("tag"))}
    removed = cascade(db, seeds)
    rows = removed_rows(removed).drop("tag")
    return Change(table=without_removed(db, removed), changed=rows)
