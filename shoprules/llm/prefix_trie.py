"""The trie of conversations that begin alike, with figures for sharing work between them.

Conversations whose first turns are equal share a node for each common turn.  A model that
reads them can keep what it worked out for a node instead of reading the same words again for
every conversation below it.

A trie cannot be cut into equal parts by its branches, as one opening may start most
conversations.  So conversations are sorted by their turns, and ranges of the sorted
list are the parts:

1. Splitters between the ranges come from a sample.  The turns on the way to a splitter form
   a small trie, the skeleton, which every task knows.
2. Only nodes of the skeleton can have conversations in more than one range.  Each task
   finishes all other nodes of its range.
3. Of skeleton nodes, tasks return partial figures.  These are added up, and then rolled up
   from the leaves to the root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .corpus import sample_by_hash, stored

TURN = 32  # characters by which a turn is known in a path
RANGE_TURNS = 500_000  # turns in one range
SAMPLED = 20  # conversations looked at per splitter
LEAST = -(1 << 63)

FIGURES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
FOUND = f"{FIGURES}, node int, parent_node int, part int, words long, ends string"

Skeleton = dict[tuple[int, str], int]  # (node, next turn) -> node; 0 is the root

ship_with_tasks(__name__)


@dataclass(slots=True)
class Node:
    """A node while its conversations pass by; ``number`` is its place in the skeleton, or -1."""

    number: int
    depth: int
    words: int
    parent: Node | None
    conv_id: int = 1 << 63
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: object = None


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` -> ``path``, a fixed-width digest of each turn in a row, and the ``words`` of each turn."""
    def known(turn):
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, TURN)

    def count(turn):
        return F.regexp_count(F.coalesce(turn["text"], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.array_join(F.transform("turns", known), ""), F.lit("")).alias("path"),
        F.coalesce(F.transform("turns", count), F.array().cast("array<int>")).alias("words"))


def shared_turns(a: str, b: str) -> int:
    """How many turns two paths have in common."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // TURN
    return next(at for at in range(0, most, TURN) if a[at:at + TURN] != b[at:at + TURN]) // TURN


def splitters(sample: list[tuple[str, int]], ranges: int) -> list[tuple[str, int]]:
    """Where ranges begin: no longer a path than tells it from the conversation before.

    Copies of one conversation are told apart by their ids, so they too can be spread over ranges.
    """
    sample, found = sorted(sample), []
    for at in sorted({k * len(sample) // ranges for k in range(1, ranges)} - {0}):
        (before, _), (path, conv_id) = sample[at - 1:at + 1]
        same = before == path
        found.append((path, conv_id) if same else (path[:(shared_turns(before, path) + 1) * TURN], LEAST))
    return sorted(set(found))


def skeleton_of(paths: list[str]) -> Skeleton:
    """The trie of the splitters' paths.  A node's number is higher than its parent's."""
    skeleton: Skeleton = {}
    for path in paths:
        node = 0
        for at in range(0, len(path), TURN):
            node = skeleton.setdefault((node, path[at:at + TURN]), len(skeleton) + 1)
    return skeleton


def _finish_range(shared: Broadcast) -> Callable:
    """All conversations of one range -> its finished nodes, and its share of the skeleton's nodes."""
    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        skeleton, part = shared.value[1], int(rows.part.iloc[0])
        rows = rows.sort_values(["path", "conv_id"])
        way, done, before = [Node(0, 0, 0, None, ends=[])], [], ""

        def close() -> None:
            node = way.pop()
            done.append(node)
            if node.number >= 0:
                return
            up = node.parent
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * node.words
            up.conv_id, up.n_convs = min(up.conv_id, node.conv_id), up.n_convs + node.n_convs
            up.n_children, up.n_leaves, up.saved = up.n_children + 1, up.n_leaves + node.n_leaves, up.saved + node.saved

        for conv_id, path, words in zip(rows.conv_id.tolist(), rows.path, rows.words):
            same = shared_turns(before, path)
            while len(way) > same + 1:
                close()
            for depth in range(same, len(path) // TURN):
                number = skeleton.get((way[-1].number, path[depth * TURN:(depth + 1) * TURN]), -1)
                way.append(Node(number, depth + 1, int(words[depth]), way[-1],
                                ends=[] if number >= 0 else hashlib.sha256()))
            end, before = way[-1], path
            if end.number >= 0:
                end.ends.append(str(conv_id))
            else:
                end.ends.update((f",{conv_id}" if end.n_convs else str(conv_id)).encode())
            end.conv_id, end.n_convs = min(end.conv_id, conv_id), end.n_convs + 1
        while way:
            close()
        # A skeleton node that only leads to others has no smallest conversation of its own here.
        return pd.DataFrame([(min(x.conv_id, (1 << 63) - 1), x.depth, x.parent.conv_id if x.parent and x.parent.number < 0 else LEAST,
                              x.n_convs, x.n_children, x.n_leaves, x.saved, x.number,
                              x.parent.number if x.parent else -1, part, x.words,
                              ",".join(x.ends) if x.number >= 0 else x.ends.hexdigest()) for x in done],
                            columns=[c.split()[0] for c in FOUND.split(", ")])
    return finish


def _digest_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted pieces of the lists of ids that end at a node -> one digest per node, without holding a whole list."""
    node, digest = None, None
    for batch in batches:
        for number, ends in zip(batch.node.tolist(), batch.ends):
            if number == node:
                digest.update(b",")
            else:
                if digest:
                    yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})
                node, digest = number, hashlib.sha256()
            digest.update(ends.encode())
    if digest:
        yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})


def _rolled_up(partial: list, skeleton: Skeleton) -> list[tuple]:
    """Added-up figures of the skeleton's nodes -> their final figures, worked out from the leaves to the root."""
    parent = {node: up for (up, _), node in skeleton.items()}
    nodes = {r.node: r.asDict() for r in partial}
    for number in sorted(nodes, reverse=True):
        x = nodes[number]
        x["n_leaves"] = x["n_leaves"] or 1
        x["saved_tokens"] += (x["n_convs"] - 1) * x["words"]
        if number:
            up = nodes[parent[number]]
            up["conv_id"] = min(up["conv_id"], x["conv_id"])
            up["n_children"] += 1
            for c in ("n_convs", "n_leaves", "saved_tokens"):
                up[c] += x[c]
    return [(x["conv_id"], x["depth"], nodes[parent[n]]["conv_id"] if n else None, x["n_convs"], x["n_children"], x["n_leaves"],
             x["saved_tokens"], n) for n, x in nodes.items()]


def prefix_trie(conversations: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """``(conv_id, turns)``, turns being an array of ``role`` and ``text`` -> one row per node of their trie.

    A node stands for the conversations that share their first ``depth`` turns; the root, of depth 0, for all.
    It is named by its smallest ``conv_id``.  ``n_convs`` counts its conversations, ``n_children`` the different next
    turns, and ``n_leaves`` the nodes in its subtree where no conversation goes on.  ``saved_tokens`` are the words in
    the subtree that need not be read again, and ``ends_sha256`` is a digest of the ids that end at the node.

    A NULL role or text is an empty one, and NULL turns are none.  Conversations without an id are left out, as they
    cannot name a node.  Repeated rows count as often as they occur.  An empty table has no nodes, not even a root.
    """
    spark = conversations.sparkSession
    paths = stored(conversation_paths(conversations), "conversation-paths")
    turns = paths.agg(F.sum(F.size("words"))).first()[0] or 0
    ranges = max(4 * spark.sparkContext.defaultParallelism, -(-turns // range_turns))
    sample = [tuple(r) for r in sample_by_hash(paths, "conv_id", SAMPLED * ranges).select("path", "conv_id").collect()]
    begins = splitters(sample, ranges)
    skeleton = skeleton_of([path for path, _ in begins])
    shared = spark.sparkContext.broadcast((begins, skeleton))

    @F.pandas_udf("int")
    def part_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(shared.value[0], key) for key in zip(path, conv_id.tolist())], dtype="int32")
    found = stored(paths.withColumn("part", part_of("path", "conv_id")).groupBy("part").applyInPandas(
        _finish_range(shared), FOUND), "trie-nodes")
    of_skeleton = found.filter("node >= 0")
    partial = of_skeleton.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).collect()
    tops = spark.createDataFrame(_rolled_up(partial, skeleton), f"{FIGURES}, node int")
    digests = (of_skeleton.filter("ends <> ''").select("node", "part", "ends").repartition("node")
               .sortWithinPartitions("node", "part").mapInPandas(_digest_ends, "node int, ends_sha256 string"))
    figures = [c.split()[0] for c in FIGURES.split(", ")]
    finished = tops.join(digests, "node", "left").select(
        *figures, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    # The skeleton has as many nodes as its splitters have turns, whatever the size of the table.
    above = F.broadcast(tops.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("top_conv_id")))
    others = found.filter("node < 0").join(above, "parent_node", "left").withColumn(
        "parent_conv_id", F.coalesce("top_conv_id", "parent_conv_id"))
    return finished.union(others.select(*figures, F.col("ends").alias("ends_sha256")))
