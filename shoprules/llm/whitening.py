"""Whitening of embeddings: principal components with unit variance.

Entries are put on a grid of 1/64 first, so that counts and sums are exact integers
and the result does not depend on how rows are dealt over tasks.

1. Each distinct vector counts once.  Its covariance is summed up on the
   cluster, every task giving one matrix of partial sums.
2. Eigenvectors are found in single precision and then corrected by a few
   matrix multiplications in extended precision (the iteration of Ogita and Aishima), which
   doubles the number of right digits each time.  Eigenvalues that lie too close together for
   the correction are separated by solving the small problem within their subspace.
3. Every vector is projected on the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .corpus import read_corpus, stored

GRID = 64  # steps per unit
OFFSET = 1_000_000
COMPONENTS = 16
ROUNDS = 12

ship_with_tasks(__name__)


@dataclass(frozen=True)
class Whitening:
    """A fitted transform; ``components`` has one unit eigenvector per column, by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Rows of grid values -> rows of whitened components."""
        middle = np.rint(self.sums / self.n).astype(np.int64)
        rest = (self.sums - self.n * middle) / self.n  # taken off last, when the values are small
        return ((x - middle) - rest) @ self.components / np.sqrt(self.variances)


def grid_values(name: str) -> Column:
    """The entries of a vector as whole steps of the grid."""
    return F.transform(name, lambda c: F.floor(GRID * c.cast("double")) + OFFSET)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``(row, embedding)`` -> ``(row, x)`` with grid values, for vectors without NULL or non-finite entries.

    Vectors with another number of entries than most belong to no common space and are left out too, as
    are empty ones.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = stored(embeddings.filter(finite & (F.size("embedding") > 0)).select("row", grid_values("embedding").alias("x")),
                     "vectors")
    most = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return vectors.filter(F.size("x") == (most.size if most else 0))


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` of all rows; ``part`` turns a batch of vectors into a matrix of sums.

    Tasks send one matrix each, and its lines are added up separately.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                here = part(np.stack(batch.x))
                total = here if total is None else total + here
        if total is not None:
            yield pd.DataFrame({"line": np.arange(len(total)), "sums": list(total)})

    def unite(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines.line[:1], "sums": [np.stack(lines.sums).sum(axis=0)]})
    schema = f"line int, sums array<{kind}>"
    rows = vectors.select("x").mapInPandas(add, schema).groupBy("line").applyInPandas(unite, schema)
    return np.stack([r.sums for r in rows.orderBy("line").collect()])


def separate(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, near: float) -> np.ndarray:
    """Turn the vectors of eigenvalues closer than ``near`` to each other within the subspace that they span."""
    vectors, order = vectors.copy(), np.argsort(values)
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > near) + 1):
        if len(cluster) > 1:
            inside = vectors[:, cluster].T @ matrix @ vectors[:, cluster]
            # Without their common part, the small differences get all digits.
            inside -= np.eye(len(cluster)) * values[cluster].mean()
            size = np.abs(inside).max() or 1
            turn = np.linalg.eigh((inside / size).astype(np.float64))[1].astype(vectors.dtype)
            vectors[:, cluster] = vectors[:, cluster] @ turn
    return vectors


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns, right to double precision."""
    scale = np.abs(matrix).max() or 1
    a, one = (matrix / scale).astype(np.longdouble), np.eye(len(matrix), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(ROUNDS):
        apart, inside = one - x.T @ x, x.T @ a @ x
        values = np.diag(inside) / (1 - np.diag(apart))
        near = 2 * (np.linalg.norm(inside - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(apart))
        gaps = values[None, :] - values[:, None]
        clear = np.abs(gaps) > near
        step = np.where(clear, (inside + values * apart) / np.where(clear, gaps, 1), apart / 2)
        x = x + x @ step
        if np.abs(step).max() < 1e-18 and near < 1e-17:
            break
        x = separate(a, x, values, near)
    x = x / np.sqrt((x * x).sum(axis=0))
    values = np.einsum("ij,ij->j", x, a @ x) * scale
    order = np.argsort(-values, kind="stable")
    return values[order].astype(np.float64), x[:, order].astype(np.float64)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit ``(x)`` with each row counted once; None for an empty table.

    Components without variance cannot be scaled to one and are left out.
    """
    if vectors.isEmpty():
        return None
    counted = summed(vectors, lambda x: np.vstack([np.full(x.shape[1], len(x)), x.sum(axis=0)]), "long")
    n, sums = int(counted[0][0]), counted[1]
    middle = np.rint(sums / n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - middle).astype(np.float64)
        return centred.T @ centred
    rest = (sums - n * middle).astype(np.longdouble) / n  # what rounding the centre left, under half a step
    covariance = summed(vectors, products, "double").astype(np.longdouble) / n - np.outer(rest, rest)
    values, axes = refined_eigenvectors(covariance)
    total = float(np.trace(covariance))
    kept = np.flatnonzero(values > total * 1e-13)[:components]
    axes = axes[:, kept] * np.where(axes[np.abs(axes[:, kept]).argmax(axis=0), kept] < 0, -1, 1)
    return Whitening(n, sums, axes, values[kept], values[kept] / (total or 1))


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, measured on the rows themselves."""
    def products(x: np.ndarray) -> np.ndarray:
        white = fit.apply(x)
        return np.vstack([white.sum(axis=0), white.T @ white])
    if not len(fit.variances):
        return 0.0
    means, *squares = summed(vectors, products, "double") / fit.n
    return float(np.abs(np.stack(squares) - np.outer(means, means) - np.eye(len(means))).max())


def whiten_column(fit: Whitening) -> Callable:
    """Column function: grid values -> squared distance from the mean in steps of 1/n, and whitened components.

    The distance is exact, and NULL where it exceeds a long.
    """
    def whiten(x: pd.Series) -> pd.DataFrame:
        values = np.stack(x)
        distance = fit.n * values - fit.sums
        if (np.abs(distance.astype(np.float64)).max(initial=0) ** 2) * values.shape[1] < 2 ** 62:
            squares = pd.array((distance * distance).sum(axis=1), "Int64")
        else:
            exact = [sum((fit.n * int(v) - int(s)) ** 2 for v, s in zip(row, fit.sums)) for row in values]
            squares = pd.array([d if d < 2 ** 63 else None for d in exact], "Int64")
        return pd.DataFrame({"deviation": squares, "whitened": list(fit.apply(values))})
    return F.pandas_udf(whiten, "deviation long, whitened array<double>")


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(row, embedding)`` -> for each usable vector and component its ``whitened`` value and figures of the fit.

    Repeated rows and vectors are all returned but fitted once.  An empty table, or one whose vectors are all
    equal, has no components and gives no rows.
    """
    vectors = whole_vectors(embeddings)
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    fit = fit_whitening(distinct, components)
    if fit is None or not len(fit.variances):
        fit = Whitening(1, np.zeros(1, np.int64), np.zeros((1, 0)), np.zeros(0), np.zeros(0))
        vectors = vectors.filter(F.lit(False))
    explained = F.array(*map(F.lit, map(float, fit.explained))).cast("array<double>")
    return (vectors.select("row", whiten_column(fit)("x").alias("fitted"))
            .select("row", "fitted.deviation", F.posexplode("fitted.whitened").alias("at", "whitened"))
            .select("row", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"),
                    F.lit(identity_error(distinct, fit)).alias("identity_error")))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of every embedding, with the exactness of the fit."""
    embeddings = read_corpus(spark, tables_dir, "embeddings")
    return whiten_embeddings(embeddings.select(F.struct("vec_id").alias("row"), "embedding")).select("row.vec_id", "component", "n",
                                                                                                     "deviation", "whitened",
                                                                                                     "explained", "identity_error")
