"""The operators applied to the tables of a data folder.

Each job takes (spark, data_dir) and works on every row of its tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import decontamination, license_scan, line_dedup, line_quality, private_data, repeated_passages, simhash, source_mixing, token_alignment


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether it stays."""
    docs = table(spark, data_dir, "documents")
    return line_quality.judge(docs, line_quality.fit_field(docs, table(spark, data_dir, "labels")))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of each document, by 4-word shingles and 4 bits."""
    found = simhash.near_duplicates(spark, table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of test items, and of which items."""
    found = decontamination.find_items(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    hit = decontamination.hit_words(F.col("spans"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def near_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line, up to small changes."""
    docs = table(spark, data_dir, "documents")
    found = line_dedup.repeated_lines(spark, docs).withColumnRenamed("doc_id", "_id")
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long")
    counts = docs.select("doc_id", n_lines.alias("n_lines"))  # the join then moves no text
    return counts.join(found, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "n_lines",
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings that earlier documents have."""
    return repeated_passages.without_repeats(table(spark, data_dir, "documents"))


def domain_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to read each document so that good, junk and toxic text meet their shares."""
    return source_mixing.mixing_rates(spark, table(spark, data_dir, "documents"), source_mixing.kinds(table(spark, data_dir, "labels")))


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by the plain rules and all spans, added ones included."""
    found = private_data.find_private_data(spark, table(spark, data_dir, "documents"))
    spans = found.select("doc_id", "plain", "added", private_data.in_order(F.concat("plain", "added")).alias("all"))
    return spans.select(
        "doc_id", *[F.size(private_data.of_kind(F.col("plain"), k)).cast("long").alias(f"n_{k}") for k in private_data.KINDS],
        F.sha2(private_data.as_text(F.col("plain")), 256).alias("base_sha256"), private_data.as_text(F.col("all")).alias("spans"), F.size("added").cast("long").alias("n_added"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence family of every paragraph that speaks of one."""
    return license_scan.find_licenses(spark, table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of each document by a byte-level and a sentence-piece tokenizer line up.

    The vocabulary files lie in ``tokenizer_dir``, by default the folder
    that TOKENIZER_DIR names.
    """
    files = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.token_links(spark, table(spark, data_dir, "documents"), *files)
