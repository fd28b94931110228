"""Exact byte-pair encoding and decoding of whole texts.

Merging pairs step by step is replaced by dynamic programming over the
prefixes of a word.  The encoding of a prefix has exactly one possible last
token: among the tokens that end there, the one that is compatible with the
last token of what comes before it.  Following these last tokens backwards from
the end of the word gives the encoding.

Two neighbouring tokens are compatible if merging their joined characters gives
the same two tokens again, that is, if no merge across their border ever comes
before the merges that build them.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import unicodedata
from array import array
from collections.abc import Callable
from types import ModuleType

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .corpus import read_corpus

WORD_END = "</w>"
CACHE = 500_000  # chunks of text remembered per Python worker
NEVER = 1 << 60

ship_with_tasks(__name__)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _closed(token: str) -> str:
    """A token with its word end folded into the last character, so that each symbol is one character."""
    return token[:-len(WORD_END) - 1] + chr(0x10000 + ord(token[-len(WORD_END) - 1])) if len(
        token) > len(WORD_END) and token.endswith(WORD_END) else token


class WordEncoder:
    """Encodes single words with a vocabulary and its ordered merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self.ids = {_closed(t): i for t, i in vocabulary.items()}
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[int, str, str]] = {}
        for rank, (left, right) in enumerate(merges):
            # Only the right part of a merge can hold the word's end.
            pair = (left, _closed(right))
            self.rank[pair] = rank
            self.parts.setdefault(pair[0] + pair[1], (rank, *pair))
        #: Tokens are numbered from 1; 0 stands for the start of a word, which fits any token.
        self.tokens = ["", *dict.fromkeys([*(t for t in self.ids if len(t) == 1), *self.parts])]
        self.id_and_size = [(self.ids.get(t), len(t)) for t in self.tokens]
        self.ending = ahocorasick.Automaton()
        for number, token in enumerate(self.tokens[1:], 1):
            self.ending.add_word(token, (number, len(token)))
        self.ending.make_automaton()
        self.fits: dict[int, bool] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The symbols at one edge of a token while it is built, each with the rank of the merge that ends it."""
        edge, until = [], NEVER
        while token in self.parts:
            edge.append((token, until))
            until, token = self.parts[token][0], self.parts[token][side]
        edge.append((token, until))
        return edge[::-1]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the characters of both tokens gives these two tokens."""
        a, b = self._edge(left, 2), self._edge(right, 1)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            across = self.rank.get((x, y), NEVER)
            # Of equal merges the leftmost comes first: left token, border, right token.
            if across < NEVER and across < x_until and across <= y_until:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def encode(self, word: str) -> list[int]:
        """The ids of one word, given as byte letters."""
        symbols = word[:-1] + chr(0x10000 + ord(word[-1]))
        # last[i] is the last token of the prefix that ends with symbol i; last[-1] is the empty prefix.
        last: list[int | None] = [None] * len(symbols) + [0]
        fits = self.fits
        for end, (token, size) in self.ending.iter(symbols):
            if last[end] is None and (before := last[end - size]) is not None:
                pair = before << 32 | token
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) > 2 * CACHE:
                        fits.clear()
                    fit = fits[pair] = not before or self.compatible(self.tokens[before], self.tokens[token])
                if fit:
                    last[end] = token
        out, at = [], len(symbols) - 1
        while at >= 0:
            number, size = self.id_and_size[last[at]]
            out.append(number)
            at -= size
        return out[::-1]


class Tokenizer:
    """A lower-casing word tokenizer read from its JSON definition.

    Texts are split at the added tokens, which stand for themselves; the rest is
    normalised (NFC, lower case) and cut into contractions, runs of letters,
    single digits and runs of other characters.  White space only separates.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = WordEncoder(vocabulary, [tuple(m) if isinstance(m, list) else tuple(m.split(" "))
                                              for m in spec["model"]["merges"]])
        self.added = added
        self.token = {i: t for t, i in (vocabulary | added).items()}
        self.at_added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.letters = byte_letters()
        self.letters_only = not any(t.isalpha() for t in added)  # then a chunk of letters is one plain word
        self.known: dict[str, bytes] = {}

    def _encode_chunk(self, chunk: str) -> bytes:
        if self.letters_only and chunk.isascii() and chunk.isalpha():
            return array("I", self.words.encode(chunk.lower())).tobytes()
        out = array("I")
        for part in self.at_added.split(chunk) if self.at_added else [chunk]:
            if part in self.added:
                out.append(self.added[part])
                continue
            # One character at a time: a final sigma is lower-cased like any other.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.pieces.findall(plain):
                out.extend(self.words.encode(word if word.isascii() and word.isprintable() else "".join(
                    [self.letters[b] for b in word.encode()])))
        return out.tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as 32-bit integers in the machine's byte order (little-endian)."""
        # No token spans white space.  str.split also splits at four control characters that are not white space here.
        chunks = text.split() if text.isprintable() or not regex.search("[\x1c-\x1f]", text) else regex.split(
            r"\p{White_Space}+", text)
        known, out = self.known, []
        for chunk in chunks:
            ids = known.get(chunk)
            if ids is None:
                if len(known) >= CACHE:
                    known.clear()
                ids = known[chunk] = self._encode_chunk(chunk)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, separated by spaces; this tokenizer keeps its word ends visible."""
        return " ".join(map(self.token.__getitem__, array("I", ids)))


def tokenizer(definition: str) -> Tokenizer:
    """One tokenizer per Python worker, so that what it remembers serves all the worker's tasks.

    Code sent along with a task gets fresh globals each time; a module registered
    in the worker outlives the task.
    """
    kept = sys.modules.setdefault("shoprules_tokenizers", ModuleType("shoprules_tokenizers"))
    name = hashlib.sha256(definition.encode()).hexdigest()
    if not hasattr(kept, name):
        setattr(kept, name, Tokenizer(definition))
    return getattr(kept, name)


def read_definition(path: str | None) -> str:
    """A tokenizer's JSON definition; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_column(definition: str) -> Callable:
    """Column function: text -> token ids.  NULL and empty texts have none."""
    def encode(texts: pd.Series) -> pd.Series:
        t = tokenizer(definition)
        return pd.Series([np.frombuffer(t.encode(x or ""), np.int32) for x in texts], dtype=object)
    return F.pandas_udf(encode, "array<int>")


def decode_column(definition: str) -> Callable:
    """Column function: token ids -> text."""
    def decode(ids: pd.Series) -> pd.Series:
        t = tokenizer(definition)
        return pd.Series([t.decode(np.asarray(x, np.int32).tobytes()) for x in ids], dtype=object)
    return F.pandas_udf(decode, "string")


def digest_column(definition: str) -> Callable:
    """Column function: text -> number of tokens and SHA-256 of the ids and of the text decoded from them."""
    def digest(texts: pd.Series) -> pd.DataFrame:
        t, rows = tokenizer(definition), []
        for text in texts:
            ids = t.encode(text or "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(t.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
    return F.pandas_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    digest = digest_column(read_definition(tokenizer_path))
    docs = read_corpus(spark, tables_dir, "documents")
    return docs.select("doc_id", digest("text").alias("digest")).select("doc_id", "digest.*")


def tokenize_documents(spark: SparkSession, docs: DataFrame, tables_dir: str,
                       tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``lang`` and ``token_ids`` of every document, ready for training."""
    encode = encode_column(read_definition(tokenizer_path))
    return docs.select("doc_id", "source", "lang", encode("text").alias("token_ids"))
