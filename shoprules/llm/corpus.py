"""Shared pieces of the corpus jobs: reading tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import fresh_output_dir

#: The six ASCII white-space characters that separate words.
SPACES = " \t\n\x0b\f\r"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result once to the cluster's shared folder and read it back.

    Later steps then neither repeat the work nor depend on executors that held
    parts of it, and Spark knows the table's size when it plans joins.
    """
    path = fresh_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def sample_by_hash(rows: DataFrame, key: str, about: int) -> DataFrame:
    """About ``about`` rows, or all if there are fewer: those whose ``key`` hashes lowest, the same in every run.

    Rows are chosen where they stand, so no task sees more than its share of them.
    """
    share = about / max(about, rows.count())
    return rows.filter(F.xxhash64(key) <= F.lit(min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))))
