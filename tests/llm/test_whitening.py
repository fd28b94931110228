"""Whitened embeddings against a plain computation in memory, and eigenvectors that are hard to tell apart."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoprules.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, first_id int"


def test_eigenvectors_of_close_eigenvalues():
    """Eigenvalues a billionth apart still get their own vectors; equal ones get some basis of their space."""
    r = np.random.default_rng(5)
    axes = np.linalg.qr(r.normal(size=(20, 20)))[0].astype(np.longdouble)
    for _ in range(3):  # to orthogonality beyond double precision
        axes = axes @ (3 * np.eye(20) - axes.T @ axes) / 2
    values = np.r_[5, 5 - 1e-9, 5 - 2e-9, 3, 3, 2, 1 + 1e-5, 1, np.linspace(.9, .1, 12)]
    matrix = (axes * values) @ axes.T
    got, vectors = whitening.refined_eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(got, values, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(20), atol=1e-14)
    single = [i for i in range(20) if i not in (3, 4)]
    assert np.allclose(np.abs((axes * vectors).sum(axis=0))[single], 1, atol=1e-12)
    assert np.allclose(np.abs(matrix @ vectors - vectors * got), 0, atol=1e-14)


@pytest.mark.parametrize("kind", ["usual", "few dimensions", "flat", "large"])
def test_whitened_rows(spark, kind):
    r = np.random.default_rng(6)
    size = 5 if kind == "few dimensions" else 24
    rows = r.normal(size=(300, size)) * np.linspace(3, .5, size) * (1e7 if kind == "large" else 1)
    if kind == "flat":  # one entry never changes, and two are equal
        rows[:, 3], rows[:, 4] = .25, rows[:, 5]
    rows = rows.astype(np.float32)
    vectors = [(i, x.tolist(), 0) for i, x in enumerate(rows)]
    odd = [(900, None, 0), (901, [None] * size, 0), (902, [float("nan")] + [1.0] * (size - 1), 0), (903, [], 0),
           (904, [float("inf")] * size, 0), (905, [1.0, 2.0], 0)]
    table = spark.createDataFrame([*vectors, *odd, vectors[7], vectors[7], (None, vectors[8][1], None)], SCHEMA).repartition(4)
    got = whitening.whiten_embeddings(table.select(F.struct("vec_id", "first_id").alias("row"), "embedding")).collect()

    x = np.floor(64 * rows.astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    white = centred @ axes / np.sqrt(values)
    assert len(got) == (300 + 3) * min(16, size)
    by_place = {(g.row.vec_id, g.component): g for g in got}
    for c in range(len(values)):
        mine = np.array([by_place[i, c + 1].whitened for i in range(300)])
        assert np.allclose(mine * np.sign(mine @ white[:, c]), white[:, c], atol=1e-8)
        assert np.isclose(by_place[0, c + 1].explained, values[c] / np.trace(centred.T @ centred / n))
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]
    assert [by_place[i, 1].deviation for i in range(300)] == [e if e < 1 << 63 else None for e in exact]
    assert {g.n for g in got} == {300} and all(g.identity_error < 1e-9 for g in got)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (3, None, 0)]])
def test_nothing_to_whiten(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).select(F.struct("vec_id").alias("row"), "embedding")
    assert whitening.whiten_embeddings(table).count() == 0
