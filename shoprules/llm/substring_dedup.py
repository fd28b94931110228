"""Remove long passages that occur more than once in a corpus, byte for byte.

Every string of ``LENGTH`` bytes that starts at two or more places is removed
wherever it stands.  Looking at every start of every text would move many times
the corpus, so the search goes by anchors: of all short grams inside a long
string, the one with the smallest hash.  Equal strings have equal anchors.

1. Anchors are collected with a hash of their surroundings.  An anchor that
   occurs once needs no further look.  Where surroundings are equal too, every
   long string around the anchor repeats.
2. What is left are anchors whose surroundings differ somewhere, at the edges of
   repeated passages.  Their surroundings are fetched and put into suffix
   arrays.  An index is a family of such arrays: each new batch is sorted,
   scanned against the existing arrays for long common prefixes, and arrays of
   similar size are merged, so each suffix is merged only a logarithmic number
   of times.
3. The repeated ranges are united per document and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from ..sources.tables import passing_folder
from .corpus import read_corpus, stored

LENGTH = 200
GRAM = 32
SIDE = LENGTH - GRAM  # bytes beside an anchor that can share a long string with it
PIECE = 1 << 19  # bytes of a text hashed at a time
CONTEXTS = 20_000  # surroundings indexed by one task

SURROUNDINGS = "array<struct<gram:long,around:long,left:int,context:binary>>"
CUT = "n_bytes long, n_removed long, n_spans long, kept binary"

ship_with_tasks(__name__)


class ByteHash:
    """64-bit hashes of any substring of a text, from sums over its prefixes."""

    def __init__(self) -> None:
        base = 0x9E3779B97F4A7C15
        self.values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.up, self.down = self._powers(base), self._powers(pow(base, -1, 1 << 64))

    @staticmethod
    def _powers(base: int) -> np.ndarray:
        powers = np.full(PIECE + 4 * LENGTH, base, np.uint64)
        powers[0] = 1
        return np.cumprod(powers, dtype=np.uint64)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        return np.r_[np.uint64(0), np.cumsum(self.values[data] * self.up[:len(data)], dtype=np.uint64)]

    def between(self, prefixes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (prefixes[end] - prefixes[start]) * self.down[start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(29)


def slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest value in each window."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(text: bytes, hashes: ByteHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors of a text, their hashes, and hashes of their surroundings."""
    data, found = np.frombuffer(text, np.uint8), []
    for first in range(0, max(0, len(data) - LENGTH + 1), PIECE):
        low = max(0, first - LENGTH)
        part = data[low:first + PIECE + 2 * LENGTH]
        sums = hashes.prefixes(part)
        starts = min(PIECE, len(data) - LENGTH + 1 - first)
        at = np.arange(first - low, first - low + starts + SIDE)
        grams = hashes.between(sums, at, at + GRAM)
        least = slide(grams, SIDE + 1, np.minimum)
        reach = slide(np.r_[np.zeros(SIDE, np.uint64), least, np.zeros(SIDE, np.uint64)], SIDE + 1, np.maximum)
        chosen = reach == grams
        place = at[chosen]
        left, right = np.maximum(place - SIDE, 0), np.minimum(place + LENGTH, len(part))
        around = hashes.between(sums, left, right) + ((place - left) * 1000 + right - place).astype(np.uint64)
        found.append((place + low, grams[chosen], around))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    place, gram, around = (np.concatenate(c) for c in zip(*found))
    # An anchor beside a piece's edge can be chosen from both sides; it is still one place.
    place, once = np.unique(place, return_index=True)
    return place, gram[once], around[once]


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = ByteHash()
    for batch in batches:
        rows: list[tuple] = []
        size = 0
        for key, text in zip(batch.doc_key, batch.text):
            place, gram, around = anchors((text or "").encode(), hashes)
            rows.append((np.full(len(place), key), place, gram.view(np.int64), around.view(np.int64)))
            size += len(place)
            if size > 200_000:
                yield pd.DataFrame(dict(zip(("doc_key", "place", "gram", "around"), map(np.concatenate, zip(*rows)))))
                rows, size = [], 0
        if rows:
            yield pd.DataFrame(dict(zip(("doc_key", "place", "gram", "around"), map(np.concatenate, zip(*rows)))))


class SuffixFamily:
    """Suffix arrays of geometrically growing size over many short texts.

    Only common prefixes of ``LENGTH`` bytes matter, so suffixes are ordered by a
    64-bit hash of that prefix instead of letter by letter: equal long prefixes
    are neighbours, and sorting and merging compare single numbers.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # distinct prefixes in order, and one owner of each
        self.repeated: list[np.ndarray] = []

    def add(self, prefixes: np.ndarray, owners: np.ndarray) -> None:
        """Sort a batch, note its matches within itself and with every level, and keep it as a new level."""
        order = np.argsort(prefixes, kind="stable")
        prefixes, owners = prefixes[order], owners[order]
        first = np.r_[True, prefixes[1:] != prefixes[:-1]]
        run = np.cumsum(first) - 1
        distinct, matched = prefixes[first], np.bincount(run) > 1
        for known, known_owners in self.levels:
            at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
            met = known[at] == distinct
            self.repeated.append(known_owners[at[met]])
            matched |= met
        self.repeated.append(owners[matched[run]])
        self.levels.append((distinct, owners[first]))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            (a, a_owners), (b, b_owners) = self.levels.pop(), self.levels.pop()
            both, both_owners = np.r_[a, b], np.r_[a_owners, b_owners]
            order = np.argsort(both, kind="stable")
            both, both_owners = both[order], both_owners[order]
            fresh = np.r_[True, both[1:] != both[:-1]]
            self.levels.append((both[fresh], both_owners[fresh]))


def _long_prefixes(hashes: ByteHash, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every suffix of at least ``LENGTH`` bytes: the hash of its prefix, its row and its start in the row."""
    sizes = rows.context.map(len).to_numpy()
    data = np.frombuffer(b"".join(rows.context), np.uint8)
    n = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(rows)), n)
    start = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    at = start + (np.cumsum(sizes) - sizes)[row]
    # The anchor and the distance to it are part of the hash: one place in a text, seen from two anchors,
    # is no repetition.
    apart = (start - rows.left.to_numpy()[row] + LENGTH).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes.between(hashes.prefixes(data), at, at + LENGTH) ^ rows.gram.to_numpy().view(np.uint64)[row]) + apart, row, start


def _edge_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Surroundings ``(gram, around, left, context)`` -> for each, the repeated ranges relative to the anchor."""
    hashes, family, seen = ByteHash(), SuffixFamily(), []
    for batch in batches:
        before = sum(map(len, seen))
        for i in range(0, len(batch), 1000):  # as much text as the hash's tables reach
            prefixes, row, start = _long_prefixes(hashes, batch.iloc[i:i + 1000])
            family.add(prefixes, (before + i + row << 10) + start)
        seen.append(batch[["gram", "around", "left"]])
    if seen:
        owners = np.unique(np.concatenate([np.zeros(0, np.int64), *family.repeated]))
        anchors_seen = pd.concat(seen, ignore_index=True)
        gap = np.diff(owners) != 1
        edge = np.ones(min(1, len(owners)), bool)
        first, last = owners[np.r_[edge, gap]], owners[np.r_[gap, edge]]
        own = anchors_seen.iloc[first >> 10]
        yield pd.DataFrame({"gram": own.gram.to_numpy(), "around": own.around.to_numpy(),
                            "low": (first & 1023) - own.left.to_numpy(), "high": (last & 1023) - own.left.to_numpy() + LENGTH})


def _surroundings(texts: pd.Series, wanted: pd.Series) -> pd.Series:
    out = []
    for text, places in zip(texts, wanted):
        data = text.encode()
        out.append([(p["gram"], p["around"], min(p["place"], SIDE), data[max(0, p["place"] - SIDE):p["place"] + LENGTH])
                    for p in places])
    return pd.Series(out, dtype=object)


def _cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(texts, ranges):
        data, kept, at, n_spans = (text or "").encode(), [], 0, 0
        end = None
        for low, high in sorted((max(0, s["low"]), s["high"]) for s in (spans if spans is not None else ())):
            if end is None or low > end:
                kept.append(data[end or 0:low])
                n_spans, end = n_spans + 1, high
            end = max(end, high)
        kept.append(data[min(end or 0, len(data)):])
        rest = b"".join(kept)
        rows.append((len(data), len(data) - len(rest), n_spans, rest))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``(doc_key, text)`` -> ``(doc_key, ranges)`` with the byte ranges that repeat, possibly overlapping."""
    spark = texts.sparkSession
    with passing_folder(spark, "anchors") as folder:
        def kept(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{folder}/{name}")
            return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

        everywhere = kept(texts.mapInPandas(_anchor_rows, "doc_key long, place int, gram long, around long"), "all")
        # Most anchors occur once.  They are told apart by a plain count, and only the others go further.
        often = everywhere.groupBy("gram").count().filter("count > 1").select("gram")
        found = stored(everywhere.join(often, "gram", "left_semi"), "repeated-anchors")
        kinds = kept(found.groupBy("gram", "around")
                     .agg(F.count("*").alias("n"), F.min("doc_key").alias("doc_key"), F.min_by("place", "doc_key").alias("place"))
                     .selectExpr("*", "count(*) OVER (PARTITION BY gram) AS kinds", "min(n) OVER (PARTITION BY gram) AS fewest"),
                     "kinds")
        # Edges of repeated passages: equal anchors, of which some have surroundings of their own.
        edges = (kinds.filter("kinds > 1 AND fewest = 1").groupBy("doc_key")
                 .agg(F.collect_list(F.struct("place", "gram", "around")).alias("wanted")))
        n = 1 + kinds.filter("kinds > 1 AND fewest = 1").count() // CONTEXTS
        contexts = texts.join(edges.hint("shuffle_hash"), "doc_key")
        at_edges = (contexts.select(F.inline(F.pandas_udf(_surroundings, SURROUNDINGS)("text", "wanted"))).repartition(n, "gram")
                    .mapInPandas(_edge_ranges, "gram long, around long, low int, high int"))
        whole = kinds.filter("n > 1").select("gram", "around", F.lit(-SIDE).alias("low"), F.lit(LENGTH).alias("high"))
        ranges = stored(whole.union(at_edges), "repeats")
    return (found.join(ranges, ["gram", "around"])
            .groupBy("doc_key").agg(F.collect_set(F.struct((F.col("place") + F.col("low")).alias("low"),
                                                           (F.col("place") + F.col("high")).alias("high"))).alias("ranges")))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, text)`` -> ``row``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A NULL text counts as empty.  Texts under ``LENGTH`` bytes lose nothing.
    Repeated rows are copies of each other, so both lose what they share.
    """
    keyed = docs.withColumn("doc_key", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(keyed.select("doc_key", "text")).withColumnRenamed("doc_key", "ranges_key")
    joined = keyed.join(ranges.hint("shuffle_hash"), F.col("doc_key") == F.col("ranges_key"), "left")
    return joined.select("row", F.pandas_udf(_cut, CUT)("text", "ranges").alias("cut")).select("row", "cut.*")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when repeated passages are removed, and a digest of the rest."""
    docs = read_corpus(spark, tables_dir, "documents")
    return without_repeated_passages(docs.select(F.struct("doc_id").alias("row"), "doc_id", "text")).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
