"""Score texts with a word bigram model learned from the same corpus.

The model is far larger than one machine's memory, so it is spread over shards
by word pair.  Texts are handled in chunks.  Each chunk asks every shard once
for its distinct words and pairs; the same message carries the chunk's own
counts to the shard, so learning and asking take one exchange.

A shard holds its pairs as a trie in Elias-Fano form: sorted contexts, pointers
to where each context's successors begin, the successors relative to their
context, and one byte per successor for its share of the corpus on a
logarithmic scale.  A pair is found by searching its context and then the
successor within that context's range.

The probability of a word after a context mixes the pair's share with the word's
own smoothed frequency, which counts like ``PRIOR`` more occurrences of the context.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .corpus import read_corpus, stored, text_or_empty

CHUNK_BYTES = 4_000_000  # text handled at a time
CHUNKS_PER_SHARD = 8
PRIOR = 500.0
STEPS = 8  # codes per doubling of a count
PART = 24  # bits kept of a context's and of a successor's hash; the shard adds more
MASK = np.uint64((1 << 2 * PART) - 1)

ship_with_tasks(__name__)


class EliasFano:
    """A sorted sequence below ``limit``: low bits as they are, high bits as counts per bucket."""

    def __init__(self, values: np.ndarray, limit: int) -> None:
        spare = max(0, (limit // max(1, len(values))).bit_length() - 1)
        self.shift = np.uint64(min(spare, 32))
        self.low = (values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(np.uint32)
        high = (values >> self.shift).astype(np.int64)
        self.begins = np.searchsorted(high, np.arange((limit >> int(self.shift)) + 2)).astype(np.int32)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value, or -1: a search among the few values that share its high bits."""
        high = (values >> self.shift).astype(np.int64)
        low = (values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(np.uint32)
        at, end = self.begins[high].copy(), self.begins[high + 1]
        open_ = np.flatnonzero(at < end)
        while len(open_):
            open_ = open_[self.low[at[open_]] < low[open_]]
            at[open_] += 1
            open_ = open_[at[open_] < end[open_]]
        found = at < end
        found[found] = self.low[at[found]] == low[found]
        return np.where(found, at, -1)


class PairTrie:
    """Successors by context, each with a one-byte code for how often the pair occurs."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray) -> None:
        contexts, rank = np.unique(pairs >> np.uint64(PART), return_inverse=True)
        self.contexts = EliasFano(contexts, 1 << PART)
        # Successors relative to their context's place make one rising sequence over all contexts.
        self.successors = EliasFano(rank.astype(np.uint64) << np.uint64(PART) | self._successor(pairs),
                                    max(1, len(contexts)) << PART)
        self.codes = (1 + np.minimum(254, np.rint(STEPS * np.log2(np.maximum(counts, 1))))).astype(np.uint8)

    @staticmethod
    def _successor(pairs: np.ndarray) -> np.ndarray:
        return pairs & np.uint64((1 << PART) - 1)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Codes of the pairs; 0 for pairs that never occur."""
        context = self.contexts.find(pairs >> np.uint64(PART))
        known = np.flatnonzero(context >= 0)
        at = self.successors.find(context[known].astype(np.uint64) << np.uint64(PART) | self._successor(pairs[known]))
        out = np.zeros(len(pairs), np.uint8)
        out[known[at >= 0]] = self.codes[at[at >= 0]]
        return out


class Chunk:
    """The tokens of some texts: lower-cased words and one end per text, with the distinct words and pairs."""

    def __init__(self, texts: list[str], shards: int) -> None:
        split = [t.encode().lower().split() for t in texts]
        self.sizes = np.array([len(w) + 1 for w in split], np.int64)
        flat = [w for words in split for w in (*words, b"")]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, len(flat))
        self.words, self.word = np.unique(hashes, return_inverse=True)
        self.context = np.roll(self.word, 1)  # a text follows the end of another
        before = self.words[self.context]
        top = np.uint64(64 - PART)
        mixed = (before * np.uint64(0x9E3779B97F4A7C15) + hashes) * np.uint64(0xD6E8FEB86659FD93)
        shard = (mixed >> np.uint64(40)) % np.uint64(shards)
        self.pairs, self.pair = np.unique(shard << np.uint64(2 * PART) | before >> top << np.uint64(PART) | hashes >> top,
                                          return_inverse=True)
        bounds = np.arange(shards + 1)
        self.pair_cuts = np.searchsorted((self.pairs >> np.uint64(2 * PART)).astype(np.int64), bounds)
        self.word_cuts = np.searchsorted(((self.words >> np.uint64(48)) * np.uint64(shards) >> np.uint64(16)).astype(
            np.int64), bounds)


def _packed(pairs: np.ndarray) -> bytes:
    return np.ascontiguousarray(pairs.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :2 * PART // 8]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    narrow = np.frombuffer(data, np.uint8).reshape(-1, 2 * PART // 8)
    return np.pad(narrow, ((0, 0), (0, 8 - narrow.shape[1]))).view("<u8")[:, 0]


def _ask(shards: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def ask(docs: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(docs.text.tolist(), shards)
        learned = np.repeat(~docs.held_out.to_numpy(), chunk.sizes)
        words = np.bincount(chunk.word[learned], minlength=len(chunk.words)).astype(np.uint32)
        pairs = np.bincount(chunk.pair[learned], minlength=len(chunk.pairs)).astype(np.uint32)
        rows = [(docs.chunk.iloc[0], s, chunk.words[a:b].tobytes(), words[a:b].tobytes(), _packed(chunk.pairs[c:d]),
                 pairs[c:d].tobytes())
                for s, (a, b, c, d) in enumerate(zip(chunk.word_cuts, chunk.word_cuts[1:], chunk.pair_cuts,
                                                     chunk.pair_cuts[1:])) if b > a or d > c]
        return pd.DataFrame(rows, columns=["chunk", "shard", "words", "word_counts", "pairs", "pair_counts"])
    return ask


def _totals(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys that were counted at least once, and their summed counts."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(place, np.concatenate(counts), minlength=len(distinct)).astype(np.int64)
    return distinct[sums > 0], sums[sums > 0]


def _answer(requests: pd.DataFrame) -> pd.DataFrame:
    """Build one shard from all chunks' counts and answer every chunk."""
    words = [np.frombuffer(x, np.uint64) for x in requests.words]
    pairs = [_unpacked(x) for x in requests.pairs]
    known, sums = _totals(words, [np.frombuffer(x, np.uint32) for x in requests.word_counts])
    trie = PairTrie(*_totals(pairs, [np.frombuffer(x, np.uint32) for x in requests.pair_counts]))
    rows = []
    for i, chunk in enumerate(requests.chunk):
        counts = np.zeros(len(words[i]), np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, words[i]), len(known) - 1)
            counts = np.where(known[at] == words[i], sums[at], 0)
        rows.append((chunk, requests.shard.iloc[0], counts.tobytes(), trie.find(pairs[i]).tobytes(),
                     0 if i else len(known), 0 if i else int(sums.sum())))
    return pd.DataFrame(rows, columns=["chunk", "shard", "word_counts", "pair_codes", "types", "tokens"])


def _score(shards: int, types: int, tokens: int, prior: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def score(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        chunk, answers = Chunk(docs.text.tolist(), shards), answers.sort_values("shard")
        counts = np.frombuffer(b"".join(answers.word_counts), np.int64)
        codes = np.frombuffer(b"".join(answers.pair_codes), np.uint8)
        share = np.where(codes > 0, 2.0 ** ((codes.astype(float) - 1) / STEPS), 0.0)
        alone = (counts + 1) / (tokens + types + 1)
        after = (share[chunk.pair] + prior * alone[chunk.word]) / (counts[chunk.context] + prior)
        first = np.cumsum(chunk.sizes) - chunk.sizes

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, first)
        return pd.DataFrame({
            "doc_id": docs.doc_id, "held_out": docs.held_out, "n_tokens": chunk.sizes,
            "n_known": per_text((counts > 0)[chunk.word].astype(np.int64)), "train_tokens": tokens,
            "base_score": per_text(np.log10(alone)[chunk.word]), "score": per_text(np.log10(np.minimum(after, 1.0)))})
    return score


def score_texts(docs: DataFrame, prior: float = PRIOR, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``(doc_id, text, held_out)`` -> log10 probabilities of every text.

    The model learns from rows that are not held out and scores all rows.
    ``base_score`` is that of single words with add-one smoothing.  A NULL text
    counts as empty and consists of its end only.  Repeated rows are counted and
    scored one by one.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // chunk_bytes
    shards = 1 + chunks // CHUNKS_PER_SHARD
    dealt = docs.select("doc_id", text_or_empty().alias("text"), "held_out",
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"))
    asked = dealt.groupBy("chunk").applyInPandas(
        _ask(shards), "chunk long, shard int, words binary, word_counts binary, pairs binary, pair_counts binary")
    answers = stored(asked.groupBy("shard").applyInPandas(
        _answer, "chunk long, shard int, word_counts binary, pair_codes binary, types long, tokens long"), "answers")
    types, tokens = answers.agg(F.sum("types"), F.sum("tokens")).first()
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        _score(shards, types or 0, tokens or 0, prior),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document; one in seven, chosen by a checksum of its id, is not learned from."""
    docs = read_corpus(spark, tables_dir, "documents")
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return score_texts(docs.select("doc_id", "text", (checksum % 7 == 2).alias("held_out")))
