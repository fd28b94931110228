"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import stored


def _links_to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest node seen from it.

    With ``both_ways`` the larger neighbours move, otherwise the smaller ones
    and the node itself.  The smallest neighbour is an aggregate joined back,
    so a node with very many links is never gathered in one task.
    """
    seen = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if both_ways:
        seen = seen.union(seen.select("other", "node"))
    smallest = seen.groupBy("node").agg(F.least("node", F.min("other")).alias("top"))
    moved = seen.join(smallest, "node")
    if both_ways:
        moved = moved.filter(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("top").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("top").alias("b")).union(
            smallest.select("node", "top"))
    return moved.filter("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between integer nodes -> ``(node, root)`` for every node but the roots.

    The root is the smallest node that can be reached.  Each round makes
    trees flatter until every node hangs directly on its root; the number of
    rounds grows with the logarithm of the longest path.  A round's result is
    stored, so a lost executor repeats at most one round.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    before = None
    while (after := state(now)) != before:
        before = after
        now = stored(_links_to_smallest(_links_to_smallest(now, True), False), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
