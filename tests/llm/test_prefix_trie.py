"""The conversation trie against one built in memory.  All conversations here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from shoprules.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, node int"


def plain_trie(conversations: list[tuple]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    nodes: dict[tuple, tuple] = {}
    for path in sorted(members, key=len, reverse=True):
        below = [nodes[c] for c in children[path]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        nodes[path] = (len(members[path]), len(below), sum(b[2] for b in below) or 1,
                       (len(members[path]) - 1) * words + sum(b[3] for b in below), digest)
    return sorted((min(members[p]), len(p), min(members[p[:-1]]) if p else -1, *figures) for p, figures in nodes.items())


@pytest.mark.parametrize("range_turns", [500_000, 40, 3])
@pytest.mark.parametrize("common", [0, 300])
def test_trie(spark, range_turns, common):
    """Shared openings, one conversation that most rows copy, and a very long one, over few and many ranges."""
    r = random.Random(range_turns + common)
    says = [("user", "Hello  there"), ("user", "Hello there"), ("assistant", "Hello there"), (None, "hm"), ("", "hm"), ("user", None),
            ("user", ""), ("user1", ":x"), ("user", "1:x"), ("assistant", "one\ttwo\nthree")]
    rows = [(i, [r.choice(says[:r.randint(1, 10)]) for _ in range(r.randint(0, 6))]) for i in range(250)]
    rows += [(1000 + i, says[:4]) for i in range(common)]
    rows += [(5000, says * 60), (5001, says * 60), (5002, [*says * 59, says[0]]), (5003, None), (17, says[:2]), (-4, says[:3])]
    table = spark.createDataFrame([*[(*x, 0) for x in rows], (None, says, 0)], SCHEMA).repartition(5)
    got = [tuple(g) for g in prefix_trie(table, range_turns).collect()]
    assert sorted((a, b, -1 if c is None else c, *rest) for a, b, c, *rest in got) == plain_trie(rows)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
