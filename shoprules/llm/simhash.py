"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits; documents whose fingerprints differ in few bits are
near copies.  The links are found by joining a binary trie of the fingerprints
with itself: pairs of trie nodes are walked down together, the bits in which
they differ are added up, and a pair is dropped as soon as the sum exceeds the
budget.

To spread the walk over a cluster, the 64 bits are cut into two more blocks
than the budget.  Two fingerprints within the budget agree in at least two
blocks, so for each choice of two blocks there is a trie with those bits on
top, and only nodes with equal tops have to be walked.  Each top is one small
piece of work; a top with very many fingerprints is cut into several.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..functions.shipping import ship_with_tasks
from .components import component_roots
from .corpus import read_corpus, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
PIECE = 2000  # fingerprints of one top that are walked together
BUFFER = 50_000  # rows a task walks at a time
FRONTIER = 500_000  # node pairs held at a time

ship_with_tasks(__name__)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 majority bits over the hashes of all shingles of a whole text (signed)."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n, ones = len(words) - size + 1, np.zeros(64, np.int64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    for at in range(0, n, 1 << 15):
        part = hashes[at:at + (1 << 15)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


@F.pandas_udf(LongType())
def fingerprint_column(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; every member points straight at its smallest member."""
    while len(a):
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while (up := parent[parent])[...].tobytes() != parent.tobytes():
            parent[:] = up


def trie_links(words: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by (group, word): each row's smallest row linked to it within its group.

    A trie node is a range of rows sharing a prefix; ``frontier`` holds pairs of
    nodes as columns (first range, second range, differing bits so far).
    """
    parent = np.arange(len(words))
    edges = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])
    lo, hi = edges[:-1], edges[1:]
    many = hi - lo > 1
    lo, hi = lo[many], hi[many]
    todo = [(63, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while todo:
        bit, frontier = todo.pop()
        if frontier.shape[1] > FRONTIER:
            half = frontier.shape[1] // 2
            todo += [(bit, frontier[:, :half]), (bit, frontier[:, half:])]
            continue
        a0, a1, b0, b1, cost = frontier
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaves.any():
            a, b = a0[leaves], b0[leaves]
            near = np.bitwise_count(words[a] ^ words[b]) <= max_bits
            _merge(parent, a[near], b[near])
            a0, a1, b0, b1, cost = frontier[:, ~leaves]
        if not len(a0):
            continue
        if bit < 0:  # equal words: a range that meets another with the same prefix, within budget
            for x0, x1, y0, y1 in zip(a0, a1, b0, b1):
                rows = np.r_[x0:x1, y0:y1]
                _merge(parent, rows, np.full(len(rows), rows.min()))
            continue
        ones = np.r_[0, np.cumsum((words >> np.uint64(bit)) & np.uint64(1))].astype(np.int64)
        am, bm, same = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0]), a0 == b0
        below = np.concatenate([np.stack([a0, am, b0, bm, cost]), np.stack([am, a1, bm, b1, cost]),
                                np.stack([a0, am, bm, b1, cost + 1]),
                                np.stack([am, a1, b0, bm, cost + 1])[:, ~same]], axis=1)
        lone = (below[0] == below[2]) & (below[1] - below[0] == 1)
        alive = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= max_bits) & ~lone
        todo.append((bit - 1, below[:, alive]))
    return parent


def _walk(max_bits: int):
    """Rows sorted by (top, piece, word) -> links between nodes, a spanning forest per buffer."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        group = rows.groupby(["choice", "top", "piece"], sort=False).ngroup().to_numpy()
        parent = trie_links(rows.word.to_numpy().view(np.uint64), group, max_bits)
        linked, nodes = parent != np.arange(len(parent)), rows.node.to_numpy()
        return pd.DataFrame({"a": nodes[linked], "b": nodes[parent[linked]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(held) >= BUFFER:  # all but the last group are complete
                last = held.iloc[-1]
                cut = int(((held.choice != last.choice) | (held.top != last.top) | (held.piece != last.piece)).sum())
                yield links(held.iloc[:cut])
                held = held.iloc[cut:]
        if held is not None:
            yield links(held)
    return run


def _blocks_first(word: Column, chosen: tuple[int, ...], cuts: list[int]) -> Column:
    """The 64 bits with the chosen blocks moved to the top; differing bits stay as many."""
    blocks = len(cuts) - 1
    out, at = F.lit(0).cast("long"), 64
    for k in (*chosen, *(k for k in range(blocks) if k not in chosen)):
        width = cuts[k + 1] - cuts[k]
        at -= width
        part = F.shiftrightunsigned(word, cuts[k]).bitwiseAND(F.lit((1 << width) - 1))
        out = out.bitwiseOR(F.shiftleft(part, at))
    return out


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Distinct fingerprints ``(fingerprint, node)`` -> links ``(a, b)`` that connect all within ``max_bits``.

    Not every pair is returned, but every pair within the budget is connected
    by returned links.
    """
    blocks = max_bits + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    choices = list(combinations(range(blocks), 2))
    turned = F.array(*[F.struct(
        F.lit(i).alias("choice"),
        F.shiftrightunsigned(_blocks_first(F.col("fingerprint"), c, cuts),
                             64 - sum(cuts[k + 1] - cuts[k] for k in c)).alias("top"),
        _blocks_first(F.col("fingerprint"), c, cuts).alias("word")) for i, c in enumerate(choices)])
    rows = nodes.select("node", F.inline(turned))
    crowds = (rows.groupBy("choice", "top").count().filter("count > 1")
              .withColumn("pieces", F.ceil(F.col("count") / PIECE).cast("int")).drop("count"))
    # A crowded top is cut into pieces by hash; every two pieces are walked together once.
    mine = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    with_others = F.when(F.col("pieces") == 1, F.array(F.lit(0))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda o: o != mine),
        lambda o: F.least(o, mine) * F.col("pieces") + F.greatest(o, mine)))
    dealt = (rows.join(crowds, ["choice", "top"])
             .select("choice", "top", F.explode(with_others).alias("piece"), "word", "node")
             .repartition("choice", "top", "piece")
             # Words compare as unsigned bits within a top, where the leading bits are equal.
             .sortWithinPartitions("choice", "top", "piece", "word"))
    return dealt.mapInPandas(_walk(max_bits), "a long, b long")


def near_duplicates(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint)`` -> the same rows with ``component_id``.

    ``component_id`` is the smallest doc_id that can be reached over
    fingerprints differing in at most ``max_bits`` bits, itself included.  Equal
    fingerprints are reduced to one node first, so copies cost nothing.  Texts
    that are NULL or have no words have fingerprint zero and link like any other.
    A row without doc_id gets the component of its fingerprint, or NULL if no row
    with an id has that fingerprint.  Rows sharing a doc_id are one document.
    """
    nodes = stored(prints.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
                   "fingerprints")
    named = prints.join(nodes, "fingerprint").select("doc_id", "node")
    several = named.groupBy("doc_id").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low <> high")
    same_id = named.join(several, "doc_id").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    roots = component_roots(fingerprint_links(nodes, max_bits).union(same_id))
    components = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(components, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    docs = read_corpus(spark, tables_dir, "documents")
    prints = stored(docs.select("doc_id", fingerprint_column("text").alias("fingerprint")), "fingerprints")
    return near_duplicates(prints).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Rows without an id cannot stand for a group; they stay, once per text.
    """
    prints = stored(docs.select("doc_id", fingerprint_column("text").alias("fingerprint")), "fingerprints")
    first = near_duplicates(prints).select(F.col("component_id").alias("first_id")).distinct()
    named = docs.join(first, F.col("doc_id") == F.col("first_id"), "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter("doc_id IS NULL").dropDuplicates(["text"]))
