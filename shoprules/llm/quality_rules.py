"""Quality rules whose limits follow the corpus.

A fixed limit on, say, symbols per word suits one language and source and
misjudges another.  Here the limits come from the data: each text is measured,
quantile sketches of the measures are built per language and source, and a
document is rejected when a measure lies far outside the middle half of its
own kind.  Sketches merge, so kinds with few documents borrow the sketch of
their language, and then of the whole corpus, without another pass over texts.

Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import SPACES, read_corpus, stored, text_or_empty

WINDOW = 8  # words in a repeated passage: hashes are paired three times
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Measure -> (expression over the counts, least spread that counts as a deviation, both tails?).
MEASURES: dict[str, tuple[str, float, bool]] = {
    "word_length": ("word_chars / n_words", 0.5, True),
    "symbol_share": ("n_symbols / n_words", 0.02, False),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1, False),
    "repeated_words": ("n_repeat_words / n_words", 0.1, False),
}


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Rows ``(row, text)`` -> ``row`` and the counts of each whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (such lines equal to an
    earlier one) and ``n_repeat_words`` (words inside windows of eight words
    that occur twice or more in the text).  A NULL text has no words.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    cut = docs.select(
        "row",
        F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != "").alias("words"),
        lines.alias("lines"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
    )
    hashed = cut.select(
        "row", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("windows"),
    )
    # Hashes of one word become hashes of 2, 4 and then 8 words; the last seven lack words to their right.
    for step in (1, 2, 4):
        hashed = hashed.withColumn("windows", F.zip_with(
            "windows", F.slice("windows", step + 1, F.greatest(F.size("windows"), F.lit(1))),
            lambda left, right: F.xxhash64(left, right)))
    hashed = hashed.withColumn("windows", F.slice("windows", 1, F.greatest(F.size("windows") - (WINDOW - 1), F.lit(0))))
    # Texts without a repeated window, the great majority, skip the sorting below.
    ordered = hashed.withColumn(
        "windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                          F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    starts = ordered.withColumn(
        "windows", F.sort_array(F.transform(
            F.filter("windows", lambda w, k: (w["h"] == F.get("windows", k + 1)["h"])
                     | ((k > 0) & (w["h"] == F.get("windows", F.greatest(k - 1, F.lit(0)))["h"]))),
            lambda w: w["i"])))
    covered = F.aggregate(
        F.transform("windows", lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get("windows", k + 1) - s,
                                                                              F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda a, x: a + x)
    return starts.select("row", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                         F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def adaptive_limits(measured: DataFrame, min_docs: int, reach: float) -> DataFrame:
    """Per language and source, the lowest and highest accepted value of each measure.

    The limits lie ``reach`` interquartile ranges outside the quartiles.  A kind
    with fewer than ``min_docs`` documents uses the merged sketches of its
    language or, if that has too few as well, of the corpus.
    """
    kinds = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])

    def merged(*keys: str) -> DataFrame:
        tag = keys[0] if keys else "all"
        return kinds.groupBy(*keys).agg(F.sum("n").alias(f"n_{tag}"),
                                        *[F.kll_merge_agg_double(m).alias(f"{m}_{tag}") for m in MEASURES])

    by_lang = merged("lang").withColumnRenamed("lang", "lang_key")
    tried = (kinds.join(by_lang, F.col("lang").eqNullSafe(F.col("lang_key")))
             .join(merged().withColumn("one", F.lit(1)), F.lit(1) == F.col("one")))

    def limits(m: str) -> list[Column]:
        _, least, both = MEASURES[m]
        sketch = (F.when(F.col("n") >= min_docs, F.col(m)).when(F.col("n_lang") >= min_docs, F.col(f"{m}_lang"))
                  .otherwise(F.col(f"{m}_all")))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = F.greatest(high - low, F.lit(least)) * reach
        return [(low - spread if both else F.lit(float("-inf"))).alias(f"{m}_low"), (high + spread).alias(f"{m}_high")]

    return tried.select(F.col("lang").alias("kind_lang"), F.col("source").alias("kind_source"),
                        *[c for m in MEASURES for c in limits(m)])


def judge_quality(docs: DataFrame, min_docs: int = 200, reach: float = 3.0) -> DataFrame:
    """Judge every document: ``(row, text, lang, source)`` -> ``row``, counts, ``base_failed``, ``kept``.

    ``row`` is any struct the caller wants back.  ``base_failed`` marks texts
    under 20 words or with over 30 % of their words in repeated passages;
    those are rejected and do not shape the limits.  A document with NULL
    language or source belongs to the kind of such documents.  Repeated rows
    are judged one by one, alike.  An empty table gives an empty result.
    """
    counts = with_text_counts(docs.select(F.struct("row", "lang", "source").alias("row"), "text"))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    counted = stored(counts.select("row.*", *counts.columns[1:]).withColumn("base_failed", base_failed),
                     "text-counts")
    with_measures = counted.withColumns({m: F.expr(f"CASE WHEN NOT base_failed THEN {e} END")
                                         for m, (e, _, _) in MEASURES.items()})
    limits = adaptive_limits(with_measures.filter(~F.col("base_failed")), min_docs, reach)
    inside = reduce(lambda a, b: a & b, [F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")) for m in MEASURES])
    joined = with_measures.join(limits, F.col("lang").eqNullSafe(F.col("kind_lang"))
                                & F.col("source").eqNullSafe(F.col("kind_source")), "left")
    return joined.select("row", *counts.columns[1:], "base_failed", *MEASURES,
                         (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_corpus(spark, tables_dir, "documents")
    judged = judge_quality(docs.select(F.struct("doc_id").alias("row"), "text", "lang", "source"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    judged = judge_quality(docs.select(F.struct(*docs.columns).alias("row"), "text", "lang", "source"))
    return judged.filter("kept").select("row.*")
