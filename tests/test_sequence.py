"""Running totals and ranks, including sparse and huge ordering ids."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoprules.operators.sequence import in_pieces, latest_before, rank_in_order, running_total


def test_pieces_are_even_with_a_far_off_id_and_a_hot_group(spark):
    rows = spark.range(20_000).selectExpr("IF(id = 7, 1000000000000000, id) AS id", "IF(id % 3 = 0, 1, id) AS g")
    for by in ([], ["g"]):
        dealt = in_pieces(rows, by, "id", 10)
        sizes = [r["count"] for r in dealt.groupBy("piece").count().collect()]
        assert len(sizes) == 10 and max(sizes) < 3 * 20_000 / 10
    spanning = dealt.groupBy("g").agg(F.countDistinct("piece").alias("n")).filter("n > 1").collect()
    assert [r["g"] for r in spanning] == [1]


def test_running_totals_over_sparse_ids_match_a_plain_loop(spark):
    rng = random.Random(5)
    ids = rng.sample(range(-(10 ** 12), 10 ** 12), 300)
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), rng.randint(-3, 9)) for i in ids]  # group 1 is hot
    df = spark.createDataFrame(rows, "id long, g int, v int")
    expected, sums = {}, {}
    for i, g, v in sorted(rows):
        sums[g] = sums.get(g, 0) + v
        expected[i] = sums[g]
    for pieces in (None, 1, 40):
        got = {r["id"]: r["running"] for r in running_total(df, "id", ["g"], "v", "running", pieces).collect()}
        assert got == expected
    ranks = {r["id"]: r["rank"] for r in rank_in_order(df, "id", "rank", 20).collect()}
    assert ranks == {i: n for n, i in enumerate(sorted(ids), start=1)}


def test_latest_earlier_value_over_many_pieces(spark):
    rng = random.Random(9)
    ids = rng.sample(range(10 ** 9), 200)
    rows = [(i, rng.choice([None, rng.randint(0, 1000)])) for i in ids]
    df = spark.createDataFrame(rows, "id long, t int")
    expected, best = {}, None
    for i, t in sorted(rows):
        expected[i] = best
        if t is not None:
            best = t if best is None else max(best, t)
    got = {r["id"]: r["before"] for r in latest_before(df, "id", "t", "before", 20).collect()}
    assert got == expected
