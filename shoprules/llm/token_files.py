"""Store a tokenized corpus as compressed files for training, and read it back.

Documents are sorted by id and their token ids written one after another, each
document followed by an end token.  Ids are packed by byte planes: a block of
ids is transposed so that all lowest bytes come first, then all second bytes and so
on, and each plane is compressed on its own.  Upper planes are nearly constant and
take almost no room.

A folder of token files holds two tables:

- ``chunks``: runs of whole documents of about ``CHUNK`` ids, with the documents' ids
  and sizes, and the blocks as arrays of compressed planes;
- ``index``: where each chunk starts in the corpus, and which file holds it.  Any stretch
  of the corpus is read from only the files that hold it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
from collections.abc import Callable, Iterator
from itertools import accumulate
from types import ModuleType

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..functions.shipping import ship_with_tasks
from ..sources.tables import fresh_output_dir, new_folder
from .bpe import byte_letters
from .corpus import read_corpus, text_or_empty

BLOCK = 1 << 16  # ids transposed together
CHUNK = 1 << 20  # ids after which a chunk ends with its current document
CACHE = 500_000  # words, and pieces of text, remembered per Python worker
END_ID = 2

CHUNKS = "shard int, chunk int, first long, n_ids long, doc_ids array<long>, sizes array<long>, blocks array<array<binary>>"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"

ship_with_tasks(__name__)


class Remembered(dict):
    """The results of a function of one text, each worked out once."""

    def __init__(self, work: Callable[[str], bytes]) -> None:
        super().__init__()
        self.work = work

    def __missing__(self, key: str) -> bytes:
        if len(self) >= CACHE:
            self.clear()
        result = self[key] = self.work(key)
        return result


class ByteEncoder:
    """Encodes whole texts with a byte-level tokenizer, remembering the words it has met.

    The tokenizer always separates a blank from what stands before it if a visible character
    follows.  Texts are therefore cut there, and each different piece is encoded only once.
    """

    #: How a byte-level tokenizer cuts texts into words.
    words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
    odd_blank = re.compile(r" (?!\S)")
    cuts = re.compile(r" (?=\S)")

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.letters = dict(enumerate(byte_letters()))
        self.of_word = Remembered(self._word)
        self.of_piece = Remembered(lambda piece: self._words(" " + piece))

    def _word(self, word: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
        return b"".join([t.id.to_bytes(4, "little") for t in tokens])

    def _words(self, text: str) -> bytes:
        return b"".join(map(self.of_word.__getitem__, self.words.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if any(t in text for t in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = self.cuts.split(text) if self.odd_blank.search(text) else text.split(" ")
        return self._words(first) + b"".join(map(self.of_piece.__getitem__, rest))


def byte_encoder(definition: str) -> ByteEncoder:
    """One encoder per Python worker, so that what it remembers serves all the worker's tasks."""
    kept = sys.modules.setdefault("shoprules_byte_encoders", ModuleType("shoprules_byte_encoders"))
    name = hashlib.sha256(definition.encode()).hexdigest()
    if not hasattr(kept, name):
        setattr(kept, name, ByteEncoder(definition))
    return getattr(kept, name)


def pack(ids: np.ndarray) -> list[list[bytes]]:
    """Ids -> for each block its four compressed byte planes, lowest bytes first."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [[compress(plane.tobytes()) for plane in ids[at:at + BLOCK].view(np.uint8).reshape(-1, 4).T]
            for at in range(0, len(ids), BLOCK)]


def unpack(blocks: list[list[bytes]]) -> np.ndarray:
    """The ids of the blocks of a chunk."""
    expand = zstandard.ZstdDecompressor().decompress
    return np.concatenate([np.stack([np.frombuffer(expand(plane), np.uint8) for plane in planes], axis=1)
                           .reshape(-1).view("<u4") for planes in blocks])


def _write_chunks(definition: str, end_id: int) -> Callable:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = byte_encoder(definition), np.array([end_id], "<u4").tobytes()
        shard, chunk, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, held = [], [], 0

        def finished() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), "<u4")
            return pd.DataFrame({"shard": [shard], "chunk": [chunk], "first": [first], "n_ids": [len(ids)], "doc_ids": [doc_ids],
                                 "sizes": [[len(p) // 4 for p in parts]], "blocks": [pack(ids)]})
        for batch in batches:
            for key, text in zip(batch.doc_id, batch.text):
                parts.append(encoder.encode(text) + end)
                doc_ids.append(None if key is None else int(key))
                held += len(parts[-1]) // 4
                if held >= CHUNK:
                    yield finished()
                    chunk, first = chunk + 1, first + held
                    doc_ids, parts, held = [], [], 0
        if parts:
            yield finished()
    return write


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Encode ``(doc_id, text)`` and store the ids below ``path``, which must not exist yet.

    A NULL or empty text is stored as its end token alone.  Documents without an id come first, and repeated
    rows are stored as often as they occur.  An empty table gives files without rows.
    """
    spark = docs.sparkSession
    # Rows with one id are spread by their arrival, so that even a very common id fills no task.
    dealt = (docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("doc_id").cast("long").alias("place"),
                         text_or_empty().alias("text"), F.monotonically_increasing_id().alias("arrival"))
             .repartitionByRange("place", "arrival").sortWithinPartitions("place", "arrival"))
    with new_folder(spark, path) as made:
        dealt.select("doc_id", "text").mapInPandas(_write_chunks(definition, end_id), CHUNKS).write.option(
            "compression", "none").parquet(f"{made}/chunks")
        chunks = spark.read.schema(CHUNKS).parquet(f"{made}/chunks").select(
            "shard", "chunk", "first", "n_ids", F.col("_metadata.file_name").alias("file"))
        # One row for each written partition.
        sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).orderBy("shard").collect()
        starts = spark.createDataFrame([(r.shard, at) for r, at in zip(sizes, accumulate((r.n_ids for r in sizes), initial=0))],
                                       "shard int, shard_start long")
        (chunks.join(starts, "shard").select("shard", "chunk", (F.col("shard_start") + F.col("first")).alias("start"), "n_ids", "file")
         .write.parquet(f"{made}/index"))


def _read_chunks(shard_starts: dict[int, int]) -> Callable:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for c in batch.itertuples():
                ids, sizes = unpack(c.blocks).tobytes(), np.asarray(c.sizes, np.int64)
                ends = np.cumsum(sizes)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if i is None or i != i else int(i) for i in c.doc_ids], "Int64"),
                    "start": shard_starts[c.shard] + c.first + ends - sizes, "n_tokens": sizes,
                    "ids": [ids[4 * (end - size):4 * end] for size, end in zip(sizes, ends)]})
    return read


def read_token_files(spark: SparkSession, path: str, first: int = 0, last: int | None = None) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` in the corpus, ``n_tokens`` and the ``ids`` as 32-bit integers.

    With ``first`` and ``last``, only documents that have a token from position ``first`` to before ``last``.
    """
    index, folder = spark.read.parquet(f"{path}/index"), f"{path}/chunks"
    starts = {r.shard: r.start for r in index.filter("chunk = 0").collect()}
    files = [folder]
    if first or last is not None:
        inside = F.col("start") + F.col("n_ids") > first
        inside = inside if last is None else inside & (F.col("start") < last)
        files = [f"{folder}/{r.file}" for r in index.filter(inside).select("file").distinct().collect()]
    chunks = spark.read.schema(CHUNKS).parquet(*files) if files else spark.createDataFrame([], CHUNKS)
    found = chunks.mapInPandas(_read_chunks(starts), DOCUMENTS)
    if first:
        found = found.filter(F.col("start") + F.col("n_tokens") > first)
    return found if last is None else found.filter(F.col("start") < last)


def stored_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files and return each document's place, size and checksum as read from them.

    The tokenizer's JSON definition is by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = fresh_output_dir(spark, "token-files")
    write_token_files(read_corpus(spark, tables_dir, "documents"), path, definition)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
