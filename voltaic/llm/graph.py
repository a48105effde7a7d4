"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.sources.storage import materialize


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcasting if it has few rows; otherwise the join shuffles.

    For keys and other narrow rows only.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b: bigint).

    The component is named for its smallest node.  Alternates the
    large-star and small-star steps: each links a node's neighbours to
    the smallest of them, until every component is a star around its
    smallest node.  Both steps are joins and minimum aggregates, so no
    component is ever held in one task.  Each turn is written to the
    shared folder, which survives lost executors.  Nulls and loops are
    left out; an empty graph gives an empty result.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, spark, "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        links = materialize(small.union(least.select("a", "m")).distinct(), spark, "links")
