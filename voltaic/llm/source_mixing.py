"""Mixing a corpus to target weights when documents belong to domains softly.

A classifier trained on labelled documents gives each document a
probability for every domain.  Each document then gets a nonnegative
rate, the number of times it should be read on average, such that the
expected tokens of every domain meet its target.  The rates solve a
least-squares problem by projected gradient steps; a step needs a few
sums over the corpus and nothing else leaves the executors.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.sources.storage import materialize

log = logging.getLogger(__name__)

#: Share of all tokens that documents of each kind should have.
TARGETS = {"good": 0.97, "junk": 0.02, "toxic": 0.01}
WORD_BUCKETS = 1 << 14


def features(docs: DataFrame) -> DataFrame:
    """``docs`` with n_tokens (words between white space) and a sparse vector of words, character shares and repetition.

    A null text is an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.greatest(F.char_length(text), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")
    shown = docs.select(
        "*", F.size(F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")).cast("long").alias("n_tokens"),
        share(r"[#*$%&|<>!]").alias("_symbols"), share("[A-Z]").alias("_upper"), words.alias("_words")).withColumn(
        "_repeats", 1 - F.size(F.array_distinct("_words")) / F.greatest(F.size("_words"), F.lit(1)))
    counted = HashingTF(numFeatures=WORD_BUCKETS, binary=True, inputCol="_words", outputCol="_hashed").transform(shown)
    return VectorAssembler(inputCols=["_symbols", "_upper", "_repeats", "_hashed"], outputCol="_features").transform(counted).drop("_words", "_hashed", "_symbols", "_upper", "_repeats")


def domain_posteriors(spark: SparkSession, docs: DataFrame, labelled: DataFrame, domains: list[str], max_labelled: int = 10_000) -> DataFrame:
    """(doc_id, n_tokens, posterior: one probability per domain) of each document.

    ``labelled`` (doc_id, domain) teaches the classifier, with at most
    ``max_labelled`` documents chosen by a hash of their id.  Without any
    label all domains are equally likely; with labels of one domain only,
    that domain is certain.
    """
    known = labelled.where(F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).select(
        F.col("doc_id").alias("_id"), F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("double").alias("_label"))
    seen = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_id"))
    seen = materialize(features(seen).select("_features", (F.col("_label") - 1).alias("_label")), spark, "labelled")
    classes = [int(r[0]) for r in seen.select("_label").distinct().collect()]
    if len(classes) < 2:
        certain = F.array(*[F.lit(1.0 if classes == [k] else 0.0 if classes else 1 / len(domains)) for k in range(len(domains))])
        return features(docs.select("doc_id", "text")).select("doc_id", "n_tokens", certain.alias("posterior"))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_p", family="multinomial", regParam=0.003, elasticNetParam=1.0, maxIter=30).fit(seen)
    scored = model.transform(features(docs.select("doc_id", "text")))
    p = vector_to_array("_p")
    known_classes = model.numClasses
    return scored.select("doc_id", "n_tokens", F.concat(p, F.array(*[F.lit(0.0)] * (len(domains) - known_classes)).cast("array<double>")).alias("posterior"))


def rate(posterior: Column, steps: list[list[float]]) -> Column:
    """The rate after the given gradient steps, starting from one pass."""
    if not steps:
        return F.lit(1.0)
    each = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    down = lambda g: sum((posterior[k] * g[k] for k in range(1, len(steps[0]))), posterior[0] * g[0])
    return F.aggregate(each, F.lit(1.0), lambda r, g: F.greatest(F.lit(0.0), r - down(g)))


def fit_rates(scored: DataFrame, targets: list[float], tolerance: float = 2e-3, max_steps: int = 40) -> list[list[float]]:
    """Gradient steps that bring each domain's expected tokens to its target share.

    ``scored`` has n_tokens and posterior.  A step lowers each document's
    rate by the sum of its posteriors times one number per domain, chosen
    such that all surplus would go if no rate fell below zero; rates that
    would are set to zero.  The numbers solve a small system made of the
    token sums by pairs of domains, so a few steps suffice, each one pass
    over the corpus.  Ends when no domain is off by more than
    ``tolerance`` of all tokens, when no step helps, which means that the
    targets can't be met, or after ``max_steps`` steps.
    """
    n, steps = len(targets), []
    total = scored.agg(F.sum("n_tokens")).first()[0]
    p = [F.col("posterior")[k] for k in range(n)]
    pairs = [(j, k) for j in range(n) for k in range(n)]
    while total and len(steps) <= max_steps:
        now = scored.withColumn("rate", rate(F.col("posterior"), steps))
        sums = now.agg(*[F.sum(F.col("rate") * F.col("n_tokens") * p[k]) for k in range(n)],
                       *[F.sum(F.when(F.col("rate") > 0, F.col("n_tokens") * p[j] * p[k])) for j, k in pairs]).first()
        surplus = np.array([sums[k] / total - targets[k] for k in range(n)])
        if np.abs(surplus).max() <= tolerance:
            break
        free = np.array([(x or 0.0) / total for x in sums[n:]]).reshape(n, n)
        step = np.linalg.lstsq(free, surplus, rcond=1e-9)[0]
        if np.abs(step).max() < 1e-9:
            break
        steps.append(step.tolist())
    else:
        if total:
            log.warning("mixing rates miss their targets after %d steps, by up to %.4f of all tokens", max_steps, np.abs(surplus).max())
    return steps


def kinds(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from the labels quality and toxic, each 0 or 1."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", kind.alias("domain")).where("domain is not null")


def mixing_rates(spark: SparkSession, docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """(doc_id, n_tokens, posterior, rate) of each document, for target shares that add up to one.

    Documents without words get the rate of their domains and add nothing.
    """
    scored = materialize(domain_posteriors(spark, docs, labelled, list(targets)), spark, "posteriors")
    return scored.withColumn("rate", rate(F.col("posterior"), fit_rates(scored, list(targets.values()))))


def mix(spark: SparkSession, docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """``docs`` with the column mixing_rate.

    Documents with rate zero go, unless they more likely than not belong
    to the domain with the largest target: those stay, with rate zero.
    """
    wanted = F.col("posterior")[list(targets.values()).index(max(targets.values()))]
    found = mixing_rates(spark, docs, labelled, targets).groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("rate").alias("mixing_rate"), F.max(wanted).alias("_wanted"))
    joined = docs.drop("mixing_rate").select(F.struct("*").alias("row")).join(found, F.col("row.doc_id").eqNullSafe(F.col("_id")))
    return joined.where("mixing_rate > 0 or _wanted >= 0.5").select("row.*", "mixing_rate")
