"""Licence notices in text: a word n-gram classifier, confirmed by templates.

Paragraphs that speak of licensing are classified by logistic regression
over their words and word pairs.  The classifier learns from the notices
below, from parts of them, and from ordinary paragraphs of the corpus.
A licence family is reported if its probability passes the calibrated
limit and the paragraph holds most words of one of its notices; other
licence paragraphs are unknown.  A paragraph is a line, or neighbouring
lines over which a notice is wrapped.  All steps are Spark SQL and MLlib.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.sources.storage import materialize

#: Short notices by which texts name their licence.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    ("lgpl", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("bsd", "Released under the BSD 3-Clause License."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("reserved", "Copyright. All rights reserved."),
    ("reserved", "No part of this publication may be reproduced or transmitted in any form without the prior written permission of the publisher."),
]
FAMILIES = ["none", *dict.fromkeys(family for family, _ in NOTICES)]
#: Every notice has one of these; a paragraph without them can't be confirmed.
MENTIONS = r"(?i)licen[cs]|copyright|redistribut|permission|all rights reserved"
#: Words of the longest notice.
LONGEST = max(len(re.findall("[A-Za-z0-9]+", notice)) for _, notice in NOTICES)
BUCKETS = 1 << 13
MIN_OVERLAP = 0.7


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}0-9]+"), lambda w: w != "")


def grams(text: Column) -> Column:
    """Words and pairs of neighbouring words."""
    w = words(text)
    return F.concat(w, F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b)))


def hashed(df: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_grams", outputCol="features").transform(df.withColumn("_grams", grams(F.col("paragraph")))).drop("_grams")


def fit_families(spark: SparkSession, paragraphs: DataFrame, max_plain: int = 2000) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the lowest probability at which a family counts.

    Learns from every notice, whole and without each fifth of its words,
    and from at most ``max_plain`` paragraphs that mention no licence.
    The limit is the probability that nine tenths of the shortened notices
    reach for their own family, a half at least.
    """
    notices = spark.createDataFrame(NOTICES, "family string, notice string")
    w = F.split("notice", " ")
    left = notices.select("family", F.explode(F.concat(F.array("notice"), F.transform(F.sequence(F.lit(0), F.lit(4)), lambda k: F.array_join(
        F.filter(w, lambda x, i: i % 5 != k), " ")))).alias("paragraph"))
    label = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")).cast("double") - 1
    plain = paragraphs.where(~F.col("paragraph").rlike(MENTIONS)).select(F.lit("none").alias("family"), F.substring("paragraph", 1, 400).alias("paragraph"))
    plain = plain.orderBy(F.xxhash64("paragraph")).limit(max_plain)
    known = materialize(hashed(left.union(plain).union(spark.createDataFrame([("none", "")], "a string, b string"))).withColumn("label", label), spark, "notices")
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60, probabilityCol="p").fit(known)
    own = model.transform(known.where("label > 0")).select(F.get(vector_to_array("p"), F.col("label").cast("int")).alias("own"))
    return model, max(0.5, own.agg(F.percentile("own", F.lit(0.1))).first()[0])


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph_no from 0, paragraph): lines of the text that are not empty."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph_no", "paragraph")).where("paragraph <> ''")


def runs_of_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_no, line_no, first, last, paragraph) for each line that speaks of licensing.

    One row has the line alone, the others have it joined with its
    neighbours, up to the next empty line.  A notice of LONGEST words that
    has the line is inside one of the runs, however it is wrapped: the
    lines between a run's first and last have fewer words than that.
    Neither array of ends is ever empty; explode_outer spares Spark the
    test for it, which would count all words again for every run.
    ``text_no`` tells rows of ``docs`` apart.
    """
    texts = docs.where(F.col("text").rlike(MENTIONS)).select("doc_id", F.monotonically_increasing_id().alias("text_no"), F.split("text", "\n").alias("lines"))
    at = texts.select("*", F.posexplode("lines").alias("line_no", "line")).where(F.col("line").rlike(MENTIONS))
    base = F.greatest(F.col("line_no") - LONGEST, F.lit(0))
    near = at.select("doc_id", "text_no", "line_no", base.alias("base"), F.slice("lines", base + 1, F.lit(2 * LONGEST + 1)).alias("near"))
    near = near.withColumn("sizes", F.transform("near", lambda x: F.when(x == "", LONGEST).otherwise(F.greatest(F.size(words(x)), F.lit(1)))))
    own = F.col("line_no") - F.col("base")
    inner = lambda a, b: F.aggregate(F.slice("sizes", a + 2, F.greatest(b - a - 1, F.lit(0))), F.lit(0), lambda s, x: s + x)
    starts = F.filter(F.sequence(F.lit(0), own), lambda a: inner(a, own) < LONGEST)
    ends = F.filter(F.sequence(own, F.size("near") - 1), lambda b: inner(own, b) < LONGEST)
    spans = near.select("*", F.explode_outer(starts).alias("a"), ends.alias("ends")).select("*", F.explode_outer("ends").alias("b"))
    lines = F.slice("near", F.col("a") + 1, F.col("b") - F.col("a") + 1)
    spans = spans.where((inner(F.col("a"), F.col("b")) < LONGEST) & ~F.array_contains(lines, ""))
    return spans.select("doc_id", "text_no", "line_no", (F.col("base") + F.col("a")).alias("first"), (F.col("base") + F.col("b")).alias("last"), F.array_join(lines, " ").alias("paragraph"))


def find_licenses(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph_no, family, probability, overlap) of each licence paragraph.

    ``paragraph_no`` is the number of its first line.  Lines are joined
    only where none of them is confirmed by itself; of the runs that
    confirm a line, the one with most of a notice in fewest lines counts.
    ``family`` is ``unknown`` where the classifier is unsure or no notice
    of the family confirms it.  ``overlap`` is the largest share of a
    notice's words found in the paragraph.  Null and empty texts have no
    paragraphs.
    """
    mentions = materialize(runs_of_lines(docs), spark, "mentions")
    model, limit = fit_families(spark, paragraphs_of(docs))
    scored = model.transform(hashed(mentions)).withColumn("family", F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1))
    own = words(F.col("paragraph"))

    def share(notice: str) -> Column:
        need = sorted(set(re.findall("[a-z0-9]+", notice.lower())))
        return F.size(F.array_intersect(own, F.array(*map(F.lit, need)))) / len(need)

    overlap = F.lit(0.0)
    for family in FAMILIES[1:]:
        overlap = F.when(F.col("family") == family, F.greatest(*[share(n) for f, n in NOTICES if f == family], F.lit(0.0))).otherwise(overlap)
    scored = scored.select("doc_id", "text_no", "line_no", "first", "last", "family", F.array_max(vector_to_array("p")).alias("probability"), overlap.alias("overlap"))
    sure = (F.col("family") != "none") & (F.col("probability") >= limit) & (F.col("overlap") >= MIN_OVERLAP)
    alone = F.col("first") == F.col("last")
    scored = scored.withColumn("family", F.when(sure, F.col("family")).otherwise("unknown")).where(alone | (F.col("family") != "unknown"))
    by_itself = F.collect_set(F.when(alone & (F.col("family") != "unknown"), F.col("line_no"))).over(Window.partitionBy("text_no"))
    scored = scored.withColumn("_sure", by_itself).where(alone | ~F.exists("_sure", lambda x: x.between(F.col("first"), F.col("last"))))
    rank = F.struct(F.col("family") != "unknown", "overlap", F.col("first") - F.col("last"), "probability", -F.col("first"))
    best = scored.groupBy("text_no", "line_no").agg(F.max_by(F.struct("doc_id", F.col("first").alias("paragraph_no"), "family", "probability", "overlap"), rank).alias("best"))
    once = best.select("text_no", "best.*").groupBy("text_no", "paragraph_no", "family").agg(F.max(F.struct("overlap", "probability", "doc_id")).alias("x"))
    return once.select("x.doc_id", "paragraph_no", "family", "x.probability", "x.overlap")
