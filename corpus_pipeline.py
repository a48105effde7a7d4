"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it
keeps; ``run`` writes each stage's result to the shared checkpoint
folder and reads it back as input of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic.llm import decontamination, line_dedup, line_quality, simhash, source_mixing
from voltaic.llm.jobs import table
from voltaic.sources.storage import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of enough content; the others go."""
    return line_quality.keep_content(docs, line_quality.fit_field(docs, table(spark, data_dir, "labels")))


def line_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without lines that stand in an earlier place too."""
    return line_dedup.drop_repeated_lines(spark, docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_first(spark, docs)


def benchmark_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages of test items."""
    return decontamination.remove_items(spark, docs, table(spark, data_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the rate at which to read them."""
    return source_mixing.mix(spark, docs, source_mixing.kinds(table(spark, data_dir, "labels")))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_deduplication", line_deduplication),
    ("near_deduplication", near_deduplication),
    ("benchmark_removal", benchmark_removal),
    ("mixing", mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), spark, name)
    return docs
