"""A quality classifier that learns from few labels by co-training.

Two classifiers look at different views of a document: one at its words, one
at its metadata.  Each labels the unlabelled documents it is surest about for the
other to learn from, for several rounds.  Both are then calibrated on labelled
documents kept aside, and their log-odds are added to score every document.

Training uses at most ``LABELLED`` labelled and ``UNLABELLED`` other documents,
chosen by a hash of their id; scoring covers all.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .corpus import read_corpus, sample_by_hash

LABELLED = 6000
UNLABELLED = 6000
ROUNDS = 5
TEACH = 200  # documents each view labels for the other in a round
SURE = 0.95
BUCKETS = 1024
META = 64

ship_with_tasks(__name__)


def text_view(text: str | None) -> np.ndarray:
    """Hashed word frequencies of a whole text, of length one."""
    words = (text or "").encode().lower().split()
    counts = np.sqrt(np.bincount(np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS, minlength=BUCKETS))
    return np.r_[counts / max(1.0, float(np.linalg.norm(counts))), 1.0].astype(np.float32)


def metadata_view(lang: str | None, source: str | None, n_chars: float | None) -> np.ndarray:
    """Hashed language and source, and the length on a logarithmic scale."""
    out = np.zeros(META + 3, np.float32)
    out[crc32(f"lang {lang}".encode()) % META] += 1
    out[crc32(f"source {source}".encode()) % META] += 1
    size = 0.0 if n_chars is None or n_chars != n_chars else np.log1p(max(0.0, float(n_chars))) / 10
    out[META:] = size, size * size, 1.0
    return out


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights of a logistic regression in which both classes weigh the same, by accelerated gradient descent."""
    # In single precision throughout: a mixed product would copy all of x in every step.
    x, y = x.astype(np.float32, copy=False), y.astype(np.float32)
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())).astype(np.float32)
    rate = 1 / (0.25 * float(share @ np.einsum("ij,ij->i", x, x)) + ridge)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        p = 1 / (1 + np.exp(-(x @ ahead)))
        new = ahead - rate * (x.T @ (share * (p - y)) + ridge * ahead)
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w


def co_train(views: list[np.ndarray], y: np.ndarray, pool: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per view, its weights and its calibration (slope, offset)."""
    aside = np.arange(len(y)) % 4 == 0
    known = [(v[~aside], y[~aside]) for v in views]
    free = [np.ones(len(pool[0]), bool) for _ in views]
    for _ in range(ROUNDS):
        taught = []
        for k, (x, labels) in enumerate(known):
            p = 1 / (1 + np.exp(-(pool[k] @ fit(x, labels))))
            other = 1 - k
            good = np.argsort(-p, kind="stable")
            picks = [[i for i in order if free[other][i] and sure[i]][:TEACH]
                     for order, sure in ((good, p >= SURE), (good[::-1], p <= 1 - SURE))]
            taught.append((other, np.array(picks[0] + picks[1], int), np.r_[np.ones(len(picks[0])), np.zeros(len(picks[1]))]))
        for other, rows, labels in taught:
            free[other][rows] = False
            known[other] = (np.concatenate([known[other][0], pool[other][rows]]), np.r_[known[other][1], labels])
    out = []
    for (x, labels), view in zip(known, views):
        w = fit(x, labels)
        odds = np.stack([view[aside] @ w, np.ones(aside.sum())], axis=1)
        out.append((w, fit(odds, y[aside])))
    return out


def _scorer(models: list[tuple[np.ndarray, np.ndarray]], prior: float) -> Callable[..., pd.DataFrame]:
    def score(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        views = (map(text_view, text), map(metadata_view, lang, source, n_chars))
        odds = [np.array([v @ w for v in view]) * slope + offset for view, (w, (slope, offset)) in zip(views, models)]
        return pd.DataFrame({"text_score": 1 / (1 + np.exp(-odds[0])), "metadata_score": 1 / (1 + np.exp(-odds[1])),
                             "score": 1 / (1 + np.exp(-(odds[0] + odds[1] + prior)))})
    return score


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents and ``(doc_id, quality)`` -> ``doc_id``, the score of each view and of both, and ``kept``.

    Each view's score takes both classes as equally likely; ``score`` also weighs
    in how common good documents are among the labelled.
    Missing texts and metadata are features like any other.  Labels that are NULL
    or contradict each other are ignored.  Without labels of both classes every
    score is one half, and every document is kept.
    """
    clear = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("top")).filter(
        "quality = top AND doc_id IS NOT NULL").select("doc_id", "quality")
    order = F.xxhash64("doc_id")
    columns = ["doc_id", "text", "lang", "source", "n_chars"]

    def sample(ids: DataFrame, limit: int) -> pd.DataFrame:
        some = sample_by_hash(ids, "doc_id", 2 * limit).orderBy(order, "doc_id").limit(limit)
        # As bytes, a view costs the driver four bytes a number; as a list of numbers it would cost tens.
        view = F.pandas_udf(lambda t: pd.Series([text_view(x).tobytes() for x in t], dtype=object), "binary")
        return (docs.select(*columns).join(F.broadcast(some), "doc_id").select("doc_id", *some.columns[1:], "lang", "source",
                                                                  "n_chars", view("text").alias("words")).toPandas())

    taught = sample(clear, LABELLED)
    pool = sample(docs.select("doc_id").join(clear, "doc_id", "left_anti").distinct(), UNLABELLED)

    def views(rows: pd.DataFrame) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(rows.words), np.float32).reshape(-1, BUCKETS + 1),
                np.array(list(map(metadata_view, rows.lang, rows.source, rows.n_chars)), np.float32).reshape(-1, META + 3)]

    if taught.quality.nunique() < 2:
        models, prior = [(np.zeros(BUCKETS + 1), np.zeros(2)), (np.zeros(META + 3), np.zeros(2))], 0.0
    else:
        models = co_train(views(taught), taught.quality.to_numpy(float), views(pool))
        prior = float(np.log((taught.quality == 1).sum() / (taught.quality == 0).sum()))
    score = F.pandas_udf(_scorer(models, prior), "text_score double, metadata_score double, score double")
    return docs.select("doc_id", score("text", "lang", "source", "n_chars").alias("s")).select(
        "doc_id", "s.*", (F.col("s.score") >= 0.5).alias("kept"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return score_quality(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))
