"""Each corpus job against a plain in-memory version of what it promises."""

from __future__ import annotations

import hashlib
import os
import re
import sys
from array import array
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from corpus_rows import SCHEMA, documents

from shoprules.llm import (bpe, decontaminate, language_model, licences, quality_classifier, quality_rules,
                           simhash, substring_dedup, token_counts)
from shoprules.llm.components import component_roots

ROWS = documents()


@pytest.fixture(scope="module", params=["rows", "empty"])
def docs(request, spark):
    return spark.createDataFrame(ROWS if request.param == "rows" else [], SCHEMA)


def _plain(df) -> list[tuple]:
    """The rows that the plain versions work on."""
    return [(r.doc_id, r.text) for r in df.collect()]


def _keyed(docs):
    return docs.select(F.struct("doc_id").alias("row"), "doc_id", "text")


def test_text_counts(docs):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered.update(range(i, i + 8) if often[w] > 1 else ())
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
                len(lines) - len(set(lines)), len(covered))
    got = quality_rules.with_text_counts(docs.select(F.struct("doc_id").alias("row"), "text"))
    assert Counter((r[0].doc_id, *r[1:]) for r in got.collect()) == Counter((i, *counts(t)) for i, t in _plain(docs))


def test_quality_limits_follow_the_kind(spark):
    """Symbols are common in one source and a sign of junk in the other."""
    def text(i, share):
        return " ".join(f"w{i:04}x{k:02}" + ("|" if k % 100 < share else "") for k in range(100))
    rows = [(i, text(i, 40 + i % 5 if i % 2 else 0), "en", "tables" if i % 2 else "prose", 0) for i in range(600)]
    rows += [(1000, text(1000, 42), "en", "prose", 0), (1001, text(1001, 42), "en", "tables", 0), (1002, "short", "en", "prose", 0)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA).select(F.struct("doc_id").alias("row"), "text", "lang", "source"))
    assert {r.row.doc_id for r in judged.filter("NOT kept").collect()} == {1000, 1002}


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200)]
    got = dict(tuple(r) for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)} | {300: 200}


def test_fingerprint():
    text = "One two\tthree FOUR five"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("one two three", "two three four", "three four five")]
    assert simhash.fingerprint(text) % (1 << 64) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("a B") % (1 << 64) == xxhash.xxh64_intdigest("a b", 42)


@pytest.mark.parametrize("piece", [2000, 10])
def test_near_duplicates(spark, monkeypatch, piece):
    """Chains of fingerprints, copies, and one id under two fingerprints; also with crowded tops cut up."""
    monkeypatch.setattr(simhash, "PIECE", piece)
    r = np.random.default_rng(3)
    prints = r.integers(-(1 << 63), 1 << 63, 30).tolist()
    for _ in range(120):
        base = prints[r.integers(len(prints))]
        for b in r.choice(64, r.integers(0, 6), replace=False):
            base ^= -(1 << 63) if b == 63 else 1 << int(b)
        prints.append(base)
    rows = [*enumerate(prints), (0, prints[140]), (None, prints[1]), (None, 12345)]
    top = {i: i for i, _ in rows if i is not None}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x
    named = [x for x in rows if x[0] is not None]
    for i, (a, f) in enumerate(named):
        for b, g in named[i + 1:]:
            if a == b or ((f ^ g) % (1 << 64)).bit_count() <= 3:
                x, y = find(a), find(b)
                top[max(x, y)] = min(x, y)
    want = Counter((i, f, find(i)) for i, f in named) + Counter([(None, prints[1], find(1)), (None, 12345, None)])
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, fingerprint long"))
    assert Counter(map(tuple, got.collect())) == want


def test_one_of_each_group_stays(spark, docs):
    kept = [r.doc_id for r in simhash.keep_one_of_each_group(spark, docs, "").collect()]
    assert len(kept) == len(set(kept))
    assert not {5, 15, 16} & set(kept)
    assert not kept or {3, 4, 14, None} <= set(kept)


def _within(a: str, b: str, limit: int) -> bool:
    """Whether two lines are at most ``limit`` edits apart."""
    if abs(len(a) - len(b)) > limit:
        return False
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        low, high = max(1, i - limit), min(len(b), i + limit)
        new = [limit + 1] * (len(b) + 1)
        new[0] = i
        for j in range(low, high + 1):
            new[j] = min(row[j - 1] + (x != b[j - 1]), new[j - 1] + 1, row[j] + 1)
        row = new
        if min(row[low - 1:high + 1]) > limit:
            return False
    return row[-1] <= limit


def test_repeated_passages(docs):
    plain = [(i, (t or "").encode()) for i, t in _plain(docs)]
    n = substring_dedup.LENGTH
    often = Counter(t[k:k + n] for _, t in plain for k in range(len(t) - n + 1))
    want = Counter()
    for i, t in plain:
        cut = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - n + 1):
            if often[t[k:k + n]] > 1:
                cut[k:k + n] = True
        spans = int((cut[:-1] & ~np.r_[False, cut[:-1]][:-1]).sum())
        want[i, len(t), int(cut.sum()), spans, bytes(b for b, c in zip(t, cut) if not c)] += 1
    got = substring_dedup.without_repeated_passages(_keyed(docs)).collect()
    assert Counter((r.row.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want


def test_unique_text_longer_than_a_piece_stays_whole(spark):
    text = np.random.default_rng(6).bytes(substring_dedup.PIECE * 3 // 2).hex()
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row, = substring_dedup.without_repeated_passages(_keyed(docs)).collect()
    assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(text), 0, text.encode())


def test_suffix_family_over_many_batches():
    family, r = substring_dedup.SuffixFamily(), np.random.default_rng(5)
    keys = r.integers(0, 3000, 4000).astype(np.uint64)
    for at in range(0, 4000, 250):
        family.add(keys[at:at + 250], np.arange(at, min(4000, at + 250)))
    often = Counter(keys.tolist())
    assert set(np.concatenate(family.repeated).tolist()) == {i for i, k in enumerate(keys.tolist()) if often[k] > 1}
    assert len(family.levels) <= 5


@pytest.mark.parametrize("block_chars", [4_000_000, 300])
def test_contamination(spark, docs, block_chars):
    items = [("b", ROWS[0][1]), ("a", "river  STONE"), ("c", None), ("d", "!?"), ("e", ROWS[9][1]), (None, ROWS[30][1]), ("b", ROWS[0][1])]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = {(name, *words(t)[k:k + 10]) for name, t in items if words(t) for k in range(max(1, len(words(t)) - 9))}
    want = Counter()
    for i, text in _plain(docs):
        w, hit, names = words(text), set(), set()
        for name, *p in phrases:
            for k in range(len(w) - len(p) + 1):
                if w[k:k + len(p)] == p:
                    hit.update(range(k, k + len(p)))
                    names.add(name)
        want[i, len(w), len(hit), tuple(sorted(names - {None}))] += 1
    found = decontaminate.with_matches(docs.select("doc_id", "text"), spark.createDataFrame(items, "item_id string, text string"),
                                       block_chars=block_chars).collect()
    assert Counter((r.doc_id, r.found.n_words, sum(r.found.ends) - sum(r.found.starts), tuple(r.found.items))
                   for r in found) == want


def test_near_matches_allow_moved_words(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, item.replace("five", "and five")), (2, item.replace("five", "5"))], "doc_id long, text string")
    found = decontaminate.with_matches(docs, spark.createDataFrame([("q", item)], "item_id string, text string")).collect()
    assert [(r.doc_id, r.found.items, r.found.near_items) for r in sorted(found)] == [(1, [], ["q"]), (2, [], [])]


@pytest.fixture(scope="module")
def definition():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_definition(None)


def test_tokens_equal_the_tokenizers_library(definition):
    from tokenizers import Tokenizer
    theirs, ours = Tokenizer.from_str(definition), bpe.Tokenizer(definition)
    odd = ["a" * 300, "<|endoftext|>x<|startoftext|>", "İΣ ΑΣ é\x1cb\x85c", "don't 'LL 12 ½ 日本語 🎉!!", "　 \x00"]
    for text in [*odd, *(r[1] or "" for r in ROWS)]:
        want = theirs.encode(text, add_special_tokens=False).ids
        assert list(array("I", ours.encode(text))) == want
        assert ours.decode(ours.encode(text)) == theirs.decode(want, skip_special_tokens=False)


def test_token_columns(docs, definition):
    out = docs.select("text", bpe.encode_column(definition)("text").alias("ids"), bpe.digest_column(definition)("text").alias("d"))
    for r in out.withColumn("decoded", bpe.decode_column(definition)("ids")).collect():
        assert (len(r.ids), hashlib.sha256(r.decoded.encode()).hexdigest()) == (r.d.n_tokens, r.d.decoded_sha256)


def test_language_model(docs):
    marked = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False)))
    plain = [(r.doc_id, (r.text or "").encode().lower().split() + [b""], r.held_out) for r in marked.collect()]
    counts = Counter(w for _, words, held in plain if not held for w in words)
    n, v = sum(counts.values()), len(counts)
    want = Counter((i, held, len(w), sum(x in counts for x in w), round(sum(np.log10((counts[x] + 1) / (n + v + 1)) for x in w), 3))
                   for i, w, held in plain)
    for chunk_bytes in (4_000_000, 3000):
        got = language_model.score_texts(marked, chunk_bytes=chunk_bytes).collect()
        assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got) == want
        assert all(r.score <= 0 for r in got)


def test_pair_trie_finds_every_pair():
    pairs = np.unique(np.random.default_rng(2).integers(0, 1 << 48, 5000).astype(np.uint64) & np.uint64(0xFF0000FFFFFF))
    trie = language_model.PairTrie(pairs[::2], np.full(len(pairs[::2]), 4))
    assert (trie.find(pairs[::2]) == 1 + 2 * language_model.STEPS).all() and not trie.find(pairs[1::2]).any()


def test_token_rollup(spark, docs, definition, tmp_path):
    """Committing twice, deleting and revising documents keeps totals equal to a recount."""
    counted = token_counts.count_tokens(docs, definition, "v1")
    log = str(tmp_path / "rollup")
    for _ in range(2):
        token_counts.commit_batch(token_counts.signed_changes(inserted=counted), log, "load")
    revised = docs.filter("doc_id = 1")
    longer = revised.withColumn("text", F.concat("text", F.lit(" more words")))
    token_counts.commit_batch(token_counts.signed_changes(
        inserted=token_counts.count_tokens(longer, definition, "v1"),
        deleted=token_counts.count_tokens(revised.union(docs.filter("doc_id = 2")), definition, "v1")), log, "revision")
    now = docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 2)").union(longer)
    recount = token_counts.signed_changes(inserted=token_counts.count_tokens(now, definition, "v1"))
    assert Counter(map(tuple, token_counts.totals(spark, log).collect())) == Counter(map(tuple, recount.collect()))


def test_licences(spark):
    rows = [(r[0], r[1]) for r in ROWS] + [(500, "some prose here\nReleased under the MIT License."), (501, "Licensed under CC BY-NC 4.0.")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(500, 1, "mit"), (501, 0, "cc")}


def test_committing_again_replaces_the_batch(spark, tmp_path):
    log, schema = str(tmp_path / "rollup"), "source string, lang string, tokenizer string, n_tokens long"
    for tokens in (5, 7):
        token_counts.commit_batch(token_counts.signed_changes(spark.createDataFrame([("web", None, "v1", tokens)], schema)), log, "1")
    assert [tuple(r) for r in token_counts.totals(spark, log).collect()] == [("web", None, "v1", 1, 7)]


NOTICES = {  # made up for the test from the usual wordings; the last licence does not exist
    "epl": "Released under the Eclipse Public License 2.0",
    "reserved": "All rights reserved.",
    "zlib": "Distributed under the zlib license",
    "mit": "Permission is hereby granted, free of charge,\nto any person obtaining\na copy of this software\nand its documentation.",
    "unknown": "Licensed under the Harbour Community License",
}


def test_frequent_wrapped_and_unlisted_notices(spark):
    """Notices are found however often they occur, also over several lines; ordinary text is left alone."""
    r = np.random.default_rng(5)
    words = ["the", "river", "of", "stone", "walks", "under", "and", "this", "free", "home", "to", "person", "work", "public"]
    prose = [f"The {' '.join(r.choice(words, 12))}." for _ in range(600)]
    kinds = list(NOTICES)
    rows = [(i, f"{p}\n{NOTICES[kinds[i % 10]]}" if i % 10 < len(kinds) else p) for i, p in enumerate(prose)]
    found = licences.scan_licences(spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")).collect()
    wanted = {(i, 1, kinds[i % 10]) for i, _ in rows if i % 10 < len(kinds)}
    got = {(f.doc_id, f.paragraph, f.family) for f in found}
    assert wanted <= got and len(got - wanted) <= 6


def test_every_ordinary_paragraph_is_learned(spark):
    """A phrase that is somewhat like a notice is ordinary where many documents hold it, whichever these are."""
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(
        F.xxhash64("id") > 1 << 61, "This software is provided by the northern shop").otherwise("The river walks home").alias("text"))
    notice = spark.createDataFrame([(9000, "Released under the MIT License")], "doc_id long, text string")
    assert [(f.doc_id, f.family) for f in licences.scan_licences(docs.union(notice)).collect()] == [(9000, "mit")]


def test_licences_of_no_documents(spark):
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_quality_classifier_on_unseen_documents(spark):
    """Junk made of bars and digits against prose; every second document has a label."""
    r = np.random.default_rng(4)
    prose, junk = ["the", "river", "walks", "home", "stone"], ["|", "||", "404", "x", "the"]
    rows = [(i, " ".join(r.choice(junk if i % 4 < 2 else prose, 50)), "en", "web" if i % 4 < 2 else "books", 200) for i in range(400)]
    labels = [(i, int(i % 4 >= 2)) for i in range(0, 400, 2)] + [(0, None)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA)
    scored = quality_classifier.score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    right = [s.kept == (s.doc_id % 4 >= 2) for s in scored if s.doc_id is not None and s.doc_id % 2]
    assert len(scored) == 401 and np.mean(right) > 0.95
