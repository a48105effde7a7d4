"""Exact percentiles of columns with any number of different values.

Values are counted, the counts are dealt by range over the tasks, and a
rank is looked up in the one range that holds it.  Spark's own exact
percentile keeps all different values of a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.sources.storage import materialize

QUARTILES = (0.25, 0.5, 0.75)


def exact_percentiles(values: DataFrame, by: str, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """(``by``, q) with the percentiles of ``value`` in each group, in the order of ``probs``.

    ``values`` has the columns ``by`` and ``value``.  NULL values count
    for nothing, and groups without others have no row.  A percentile
    lies at position p * (n - 1) of the sorted values, repeats counted,
    and is interpolated linearly.  The ranges are written before they
    are used, as their borders come from a sample.
    """
    counts = values.where("value is not null").groupBy(by, "value").agg(F.count("*").alias("n"))
    ranged = counts.repartitionByRange(by, "value").withColumn("part", F.spark_partition_id())
    placed = materialize(ranged, values.sparkSession, "value_counts")
    # One row per group and range: where it starts, and which positions fall into it.
    sizes = placed.groupBy(by, "part").agg(F.sum("n").alias("size"))
    group = Window.partitionBy(by)
    sizes = sizes.withColumns({"start": F.sum("size").over(group.orderBy("part")) - F.col("size"), "total": F.sum("size").over(group)})
    holds = lambda at, start, size: (at >= start) & (at < start + size)
    ends = F.array(*[F.struct(F.lit(k).alias("k"), (F.lit(p) * (F.col("total") - 1)).alias("at")) for k, p in enumerate(probs)])
    inside = lambda start, size: lambda e: holds(F.floor(e["at"]), start, size) | holds(F.ceil(e["at"]), start, size)
    wanted = sizes.select(by, "part", "start", F.filter(ends, inside(F.col("start"), F.col("size"))).alias("ends")).where(F.size("ends") > 0)
    rows = placed.join(wanted, [by, "part"])
    rows = rows.withColumn("start", F.col("start") + F.sum("n").over(Window.partitionBy(by, "part").orderBy("value")) - F.col("n"))
    found = rows.select(by, "value", "start", "n", F.explode(F.filter("ends", inside(F.col("start"), F.col("n")))).alias("e"))
    value_at = lambda side: F.max(F.when(holds(side("e.at"), F.col("start"), F.col("n")), F.col("value")))
    pairs = found.groupBy(by, "e.k", "e.at").agg(value_at(F.floor).alias("low"), value_at(F.ceil).alias("high"))
    share = F.col("at") - F.floor("at")
    exact = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise((1 - share) * F.col("low") + share * F.col("high"))
    each = pairs.groupBy(by).agg(F.array_sort(F.collect_list(F.struct("k", exact.alias("v")))).alias("q"))
    return each.select(by, F.col("q.v").alias("q"))
