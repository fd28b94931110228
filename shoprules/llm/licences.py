"""Find licence notices in texts and name the licence family.

Every paragraph goes through a logistic regression over those of its words and
word pairs that occur in licence notices.  It is trained on short notices of each family
and on all ordinary paragraphs of the corpus.  A prediction counts only if it is surer than
nearly all predictions on ordinary paragraphs, and if the paragraph also holds most words of
one of the family's notices.  Surely licence-like paragraphs that match no
notice are reported as ``unknown``.

The texts are read once.  What is kept of a paragraph are its terms, and paragraphs with
the same terms are learned as one row that weighs as much as all of them.

Everything runs as DataFrame operations and Spark's own machine learning.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus, stored

#: Common wordings of licence notices by family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0", "This project is released under the Apache 2.0 license",
               "you may not use this file except in compliance with the License"],
    "boost": ["Distributed under the Boost Software License, Version 1.0"],
    "bsd": ["Licensed under the BSD 3-Clause License", "Released under the BSD license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc": ["Licensed under CC BY 4.0", "Licensed under CC BY-NC 4.0", "Licensed under CC BY-SA 4.0",
           "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "epl": ["Released under the Eclipse Public License 2.0",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it under the terms of the GNU General Public License",
            "Licensed under the GPL version 2", "Licensed under the GNU Lesser General Public License"],
    "isc": ["Licensed under the ISC License",
            "Permission to use, copy, modify, and or distribute this software for any purpose with or without fee is hereby granted"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "Licensed under the Mozilla Public License 2.0"],
    "public domain": ["This is free and unencumbered software released into the public domain",
                      "This work has been dedicated to the public domain under CC0 1.0"],
    "reserved": ["All rights reserved.", "No part of this work may be reproduced without written permission"],
    "zlib": ["Distributed under the zlib license",
             "This software is provided as-is, without any express or implied warranty"],
}
FAMILIES = ["none", *NOTICES]
#: Wording that is no sign of an ordinary paragraph, even if the notice is not listed above.
RIGHTS = r"(?i)licen[cs]|copyright|rights reserved|permission|permitted|redistribut|public domain|warrant"
WORDS = r"[^a-z0-9.]+"
CONFIRMED = 0.8  # share of a notice's words that a paragraph must hold


def _words(text: str):
    plain = F.regexp_replace(F.lower(F.col(text)), r"\.(\s|$)", " ")
    return F.filter(F.split(plain, WORDS, -1), lambda w: w != "")


def paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` -> one row per paragraph that has a word, with its words.

    A line that begins with a small letter goes on with the paragraph above.
    """
    unwrapped = F.regexp_replace("text", r"\r?\n(?=[ \t]*[a-z])", " ")
    lines = docs.select("doc_id", F.posexplode(F.split(unwrapped, "\n", -1)).alias("paragraph", "line"))
    return lines.withColumn("words", _words("line")).filter(F.size("words") > 0)


def _terms(words: Column) -> Column:
    """The words, and each word with the next."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, F.filter(pairs, lambda p: p.isNotNull()))


def notice_table(spark: SparkSession) -> DataFrame:
    rows = [(FAMILIES.index(f), f, n) for f, notices in NOTICES.items() for n in notices]
    return spark.createDataFrame(rows, "label int, family string, line string").withColumn("words", _words("line"))


def _best_share(notices: list) -> dict:
    """Per family, an expression for the largest share of a notice's words found in ``terms``.

    Notices of different families often differ by a name only.  So a notice counts only if the paragraph also
    holds half of the words that no other family uses.
    """
    families: dict = {}
    for row in notices:
        for w in row["words"]:
            families.setdefault(w, set()).add(row["family"])

    def share(words: list):
        return F.size(F.array_intersect("terms", F.array(*map(F.lit, words)))) / len(words)

    shares: dict = {}
    for row in notices:
        words = list(dict.fromkeys(row["words"]))
        own = [w for w in words if len(families[w]) == 1]
        named = share(own) >= 0.5 if own else F.lit(True)
        shares.setdefault(row["family"], []).append(F.when(named, share(words)).otherwise(0.0))
    return {f: F.greatest(*s) if len(s) > 1 else s[0] for f, s in shares.items()}


def train(marked: DataFrame, notices: DataFrame, vocabulary: list[str], shares: dict) -> tuple[PipelineModel, float]:
    """The classifier, and the licence probability that 999 in 1000 ordinary paragraphs stay under.

    ``marked`` has the ``terms`` of every paragraph, and whether it holds wording about ``rights``.  Ordinary
    paragraphs hold none and are like no notice; all of them are learned and count for the limit.
    """
    ordinary = stored(marked.filter("NOT rights").groupBy("terms").agg(F.count("*").alias("times"))
                      .filter(F.greatest(*shares.values()) < 0.5), "ordinary-terms")
    # Notices also appear inside longer lines: each is learned alone and after an ordinary beginning.
    led = F.concat(F.array(*map(F.lit, ("the", "of", "and"))), "words")
    learned = notices.select("label", F.explode(F.array("words", led)).alias("words")).select("label", _terms(F.col("words")).alias("terms"))
    # However large the corpus, ordinary paragraphs together weigh as much as the notices of one family.
    share = learned.count() / len(NOTICES) / max(1, ordinary.agg(F.sum("times")).first()[0] or 0)
    rows = (learned.withColumn("weight", F.lit(1.0))
            .union(ordinary.select(F.lit(0).alias("label"), "terms", F.col("times") * share)))
    features = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features").setBinary(True)
    regression = LogisticRegression(family="multinomial", maxIter=50, regParam=0.001, weightCol="weight").fit(features.transform(rows))
    model = PipelineModel([features, regression])
    licence = 1 - vector_to_array("probability")[0]
    # Rounded odds take few values, so their exact distribution is small.
    odds = F.round(F.log((licence + 1e-15) / (1 - licence + 1e-15)), 2)
    limit = model.transform(ordinary).agg(F.percentile(odds, F.lit(0.999), F.col("times"))).first()[0]
    return model, max(0.5, 1 / (1 + math.exp(-limit))) if limit is not None else 0.5


def scan_licences(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` -> ``doc_id, paragraph, family, probability, notice_share`` for every licence notice.

    Paragraphs are numbered from 0.  NULL and empty texts have none.  Repeated
    rows are reported alike.
    """
    notices = notice_table(docs.sparkSession)
    listed = notices.select("family", "words", _terms(F.col("words")).alias("terms")).collect()
    vocabulary = sorted({t for row in listed for t in row["terms"]})
    shares = _best_share(listed)
    marked = stored(paragraphs(docs).select(
        "doc_id", "paragraph", F.array_intersect(F.array(*map(F.lit, vocabulary)), _terms(F.col("words"))).alias("terms"),
        F.col("line").rlike(RIGHTS).alias("rights")), "paragraph-terms")
    model, limit = train(marked, notices, vocabulary, shares)
    scored = model.transform(marked).withColumn("p", vector_to_array("probability"))
    sure = scored.select("doc_id", "paragraph", "terms", (1 - F.col("p")[0]).alias("probability"),
                         F.slice("p", 2, len(NOTICES)).alias("p")).filter(F.col("probability") > limit)
    named = sure.withColumn("family", F.get(F.array(*map(F.lit, NOTICES)), F.array_position(
        "p", F.array_max("p")).cast("int") - 1))
    share = F.coalesce(*[F.when(F.col("family") == f, s) for f, s in shares.items()])
    return named.withColumn("notice_share", share).select(
        "doc_id", "paragraph", F.when(F.col("notice_share") >= CONFIRMED, F.col("family")).otherwise("unknown").alias("family"),
        "probability", "notice_share")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licences(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
