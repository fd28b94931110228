"""Token totals per source, language and tokenizer version, kept up to date by changes.

Recounting a corpus after every delivery is wasteful.  Here each batch of
inserted, deleted or revised documents is turned into signed changes of the
totals, and only those are stored.  Totals are sums of changes.  A batch may be
committed again after a failure or with corrected figures: its last commit counts.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .bpe import tokenizer

GROUP = ["source", "lang", "tokenizer"]
LOG = "source string, lang string, tokenizer string, n_docs long, n_tokens long, batch string"

ship_with_tasks(__name__)


def count_column(definition: str) -> Callable:
    """Column function: text -> number of tokens; NULL and empty texts have none."""
    def count(texts: pd.Series) -> pd.Series:
        t = tokenizer(definition)
        return pd.Series([len(t.encode(x or "")) // 4 for x in texts], dtype="int64")
    return F.pandas_udf(count, "long")


def count_tokens(docs: DataFrame, definition: str, version: str) -> DataFrame:
    """``(source, lang, text)`` -> the group of each document and its ``n_tokens``."""
    return docs.select("source", "lang", F.lit(version).alias("tokenizer"), count_column(definition)("text").alias("n_tokens"))


def signed_changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Counted documents that came and went -> change of ``n_docs`` and ``n_tokens`` per group.

    A revised document is deleted with its old count and inserted with its new
    one.  NULL sources and languages are groups of their own.
    """
    parts = [df.select(*GROUP, F.lit(sign).alias("n_docs"), (sign * F.col("n_tokens")).alias("n_tokens"))
             for df, sign in ((inserted, 1), (deleted, -1)) if df is not None]
    both = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
    return both.groupBy(*GROUP).agg(F.sum("n_docs").cast("long").alias("n_docs"),
                                    F.sum("n_tokens").cast("long").alias("n_tokens"))


def commit_batch(changes: DataFrame, rollup_dir: str, batch: str) -> None:
    """Add a batch's changes to the log, in place of those that it had before.

    Only that batch's partition is replaced.  A batch without any changes leaves the log as it is.
    """
    (changes.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(rollup_dir))


def totals(spark: SparkSession, rollup_dir: str) -> DataFrame:
    """Current ``n_docs`` and ``n_tokens`` of every group that has documents; none for an empty log."""
    return (spark.read.schema(LOG).parquet(rollup_dir)
            .groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .filter("n_docs <> 0 OR n_tokens <> 0"))
