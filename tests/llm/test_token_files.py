"""Token files give back exactly what the tokenizer library makes of each text."""

from __future__ import annotations

import os
import random
import sys
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(__file__))
from corpus_rows import SCHEMA, documents

from shoprules.llm import token_files
from shoprules.sources.tables import TargetExists, fresh_output_dir


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _plain(definition: str, text: str) -> bytes:
    return np.array(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_texts_of_odd_pieces(definition):
    """Random mixtures, made up for the test, of blanks, control characters, parts of words and special tokens."""
    r, tokenizer, encoder = random.Random(2), Tokenizer.from_str(definition), token_files.ByteEncoder(definition)
    pieces = [" ", " ", "\n", "\t", "\r", "a", "Be", "é", "'s", "'", "17", "<|endoftext|>", "<|end", "\0", "\x1c", "\x85", "\xa0",
              "　", "​", "﻿", "!", "中", "🙂", "the"]
    for _ in range(5000):
        text = "".join(r.choice(pieces) for _ in range(r.randint(0, 12)))
        want = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode(text) == want, repr(text)


@pytest.mark.parametrize("n", [1, token_files.BLOCK - 1, token_files.BLOCK, 2 * token_files.BLOCK + 3])
def test_planes_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert (token_files.unpack(token_files.pack(ids)) == ids).all()


@pytest.mark.parametrize("chunk", [token_files.CHUNK, 500])
def test_files_round_trip(spark, monkeypatch, definition, chunk):
    monkeypatch.setattr(token_files, "CHUNK", chunk)
    rows, path = documents(), fresh_output_dir(spark, "token-files")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    token_files.write_token_files(docs, path, definition)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    end = np.array([token_files.END_ID], "<u4").tobytes()
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == Counter((i, _plain(definition, t or "") + end) for i, t, *_ in rows)
    assert [r.doc_id is not None and r.doc_id for r in got] == sorted(i is not None and i for i, *_ in rows)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert all(len(r.ids) == 4 * r.n_tokens for r in got)

    first, last = got[9].start + 1, got[30].start + 1
    part = token_files.read_token_files(spark, path, first, last).collect()
    assert {r.start for r in part} == {r.start for r in got[9:31]}
    with pytest.raises(TargetExists):
        token_files.write_token_files(docs, path, definition)


def test_no_documents(spark, definition):
    path = fresh_output_dir(spark, "token-files")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), path, definition)
    assert token_files.read_token_files(spark, path).count() == token_files.read_token_files(spark, path, 5, 9).count() == 0
