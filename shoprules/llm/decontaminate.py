"""Find test items that leaked into a corpus.

The corpus is indexed by position, one index segment per run of documents: for
every word of the test items, the sorted positions at which it stands.  To find
a phrase, the lists of its words, rarest first, are shifted by the word's place
in the phrase and intersected.  Intersecting with a tolerance finds passages
that hold the same words slightly moved; those are reported as near matches.

Segments live where their documents are, so nothing but results is shuffled.
The test items are shipped to the segments in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .corpus import read_corpus, stored

PHRASE_WORDS = 10
SLACK = 2  # words by which a near match may move each word
BLOCK_CHARS = 4_000_000  # characters of test items searched in one pass
SEGMENT_BYTES = 4_000_000

#: Digits, letters and everything beyond ASCII are word characters; A-Z become a-z.
_WORD_BYTES = bytes(b if b >= 0x80 or re.match(rb"[0-9a-z]", bytes([b])) else b + 32 if 65 <= b <= 90 else 32
                    for b in range(256))
FOUND = "n_words long, starts array<int>, ends array<int>, items array<string>, near_items array<string>"

ship_with_tasks(__name__)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Phrases:
    """Every run of ``size`` words of the test items (a shorter item is one phrase), as word numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int) -> None:
        self.numbers: dict[bytes, int] = {}
        rows: dict[tuple[int, ...], None] = {}
        self.names: list[str | None] = []
        for name, text in dict.fromkeys(items):
            ids = [self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)]
            for i in range(max(1, len(ids) - size + 1) if ids else 0):
                rows[len(self.names), *ids[i:i + size]] = None
            self.names.append(name)
        self.lengths = np.array([len(r) - 1 for r in rows], np.int64)
        self.item = np.array([r[0] for r in rows], np.int64)
        self.words = np.full((len(rows), size), -1, np.int64)
        for i, r in enumerate(rows):
            self.words[i, :len(r) - 1] = r[1:]


class Segment:
    """A positional index over some documents, limited to the words that the phrases hold."""

    def __init__(self, texts: list[list[bytes]], phrases: Phrases) -> None:
        gap = phrases.words.shape[1] + SLACK  # keeps matches from crossing documents
        self.counts = np.array([len(t) for t in texts], np.int64)
        self.begins = np.r_[0, np.cumsum(self.counts + gap)]
        word_at = np.full(self.begins[-1] + gap, -1, np.int64)
        for words, at in zip(texts, self.begins):
            word_at[at:at + len(words)] = np.fromiter(map(phrases.numbers.get, words, repeat(-1)), np.int64, len(words))
        known = np.flatnonzero(word_at >= 0)
        order = np.argsort(word_at[known], kind="stable")
        self.stride = len(word_at) + gap
        self.positions = known[order]
        self.postings = word_at[known][order] * self.stride + self.positions  # sorted by word, then position
        self.first = np.searchsorted(self.postings, np.arange(len(phrases.numbers) + 1) * self.stride)

    def stands_within(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each word's list has a position in [low, high]."""
        at = np.searchsorted(self.postings, word * self.stride + np.maximum(low, 0))
        inside = at < len(self.postings)
        inside[inside] = self.postings[at[inside]] <= (word * self.stride + high)[inside]
        return inside

    def find(self, phrases: Phrases, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrase numbers and start positions where all words stand, each at most ``slack`` from its place."""
        often = np.where(phrases.words >= 0, np.diff(self.first)[phrases.words], np.iinfo(np.int64).max)
        places = np.argsort(often, axis=1, kind="stable")
        rarest = places[:, 0]
        n = often[np.arange(len(often)), rarest]
        phrase = np.repeat(np.arange(len(n)), n)
        nth = np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n)
        start = self.positions[self.first[phrases.words[phrase, rarest[phrase]]] + nth] - rarest[phrase]
        for k in range(1, places.shape[1]):
            place = places[phrase, k]
            word, due = phrases.words[phrase, place], start + place
            here = (word < 0) | self.stands_within(word, due - slack, due + slack)
            phrase, start = phrase[here], start[here]
        return phrase, start


def _runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals, as disjoint intervals in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    fresh = np.r_[True, starts[1:] > reach[:-1]] if len(starts) else np.zeros(0, bool)
    return starts[fresh], reach[np.r_[np.flatnonzero(fresh)[1:] - 1, len(reach) - 1]] if len(starts) else ends


def segments(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        held.append(words_of(text))
        size += len(text or "")
        if size >= SEGMENT_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def search(phrases: Phrases, slack: int) -> Callable[..., pd.DataFrame]:
    """Per text: its words, the disjoint word ranges inside phrases, and the items found, added to earlier finds."""
    def names(items: np.ndarray, earlier: np.ndarray) -> list[str]:
        return sorted(({phrases.names[i] for i in items} | set(earlier)) - {None})

    def run(texts: pd.Series, starts: pd.Series, ends: pd.Series, items: pd.Series, near_items: pd.Series) -> pd.DataFrame:
        rows: list[tuple] = []
        for segment in segments(texts):
            index = Segment(segment, phrases)
            near = index.find(phrases, slack)
            exact = index.find(phrases, 0)
            owners = [np.searchsorted(index.begins, start, side="right") - 1 for _, start in (exact, near)]
            orders = [np.argsort(o, kind="stable") for o in owners]
            cuts = [np.searchsorted(o[by], np.arange(len(segment) + 1)) for o, by in zip(owners, orders)]
            for d, n in enumerate(index.counts):
                hit, moved = (by[c[d]:c[d + 1]] for by, c in zip(orders, cuts))
                start, r = exact[1][hit] - index.begins[d], len(rows)
                rows.append((n, *_runs(np.r_[starts[r], start].astype(np.int64),
                                       np.r_[ends[r], start + phrases.lengths[exact[0][hit]]].astype(np.int64)),
                             names(phrases.item[exact[0][hit]], items[r]),
                             names(phrases.item[near[0][moved]], near_items[r])))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items", "near_items"])
    return run


def item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The test items in blocks of about ``block_chars`` characters; at least one block."""
    items = items.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    for k in range(blocks):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()]


def with_matches(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS, slack: int = SLACK,
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(row, text)`` and items ``(item_id, text)`` -> the same rows with a struct ``found``.

    ``found`` holds ``n_words``; ``starts`` and ``ends``, the disjoint ranges of
    words inside any occurrence of ``size`` consecutive words of an item (an item
    with fewer words counts whole); ``items``, the sorted ids of those items; and
    ``near_items``, which adds items whose words stand up to ``slack`` places
    from where they should.  NULL and empty texts have no words, and an item
    without words matches nothing.  Hits of an item without an id count, but the
    item is not listed.  Repeated rows are searched alike.
    """
    none = F.array()
    found = docs.withColumn("found", F.struct(
        F.lit(0).cast("long").alias("n_words"), none.cast("array<int>").alias("starts"),
        none.cast("array<int>").alias("ends"), none.cast("array<string>").alias("items"),
        none.cast("array<string>").alias("near_items")))
    for k, block in enumerate(item_blocks(items, block_chars)):
        if k:
            found = stored(found, "matches")
        find = F.pandas_udf(search(Phrases(block, size), slack), FOUND)
        found = found.withColumn("found", find("text", *[f"found.{c}" for c in ("starts", "ends", "items", "near_items")]))
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words and test items that leaked into it."""
    docs = read_corpus(spark, tables_dir, "documents")
    found = with_matches(docs.select("doc_id", "text"), read_corpus(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate(F.zip_with("found.starts", "found.ends", lambda a, b: b - a), F.lit(0).cast("long"),
                        lambda total, n: total + n)
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.size("found.starts") > 0).alias("contaminated"),
                        F.size("found.near_items").cast("long").alias("n_near_items"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without a passage of a test item, with all their columns."""
    found = with_matches(docs.select(F.struct(*docs.columns).alias("row"), "text"),
                         read_corpus(spark, tables_dir, "benchmark"))
    return found.filter(F.size("found.starts") == 0).select("row.*")
