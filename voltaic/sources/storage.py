"""Where jobs write, and how.

Jobs never pick a machine-local folder.  Their output root is the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only when the
session has none (a laptop or a test) is one derived from Spark's own
warehouse directory and registered as the checkpoint folder.

Every run writes below a fresh run folder, and every table version goes
to a new location, so a rerun or a replay never overwrites what another
reader may still be reading and nothing has to be deleted.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/voltaic/{job}/{uuid.uuid4().hex}"


def new_version_path(base: str, name: str) -> str:
    """A new location for the next version of a table."""
    return f"{base.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, **options: str) -> str:
    """Overwrite one Parquet table at ``path``."""
    w = df.write.mode("overwrite").options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


CSV_TEXT_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> str:
    """Headered CSV report written as one file (reports are small).

    Text is written as is: Spark's default would trim padded names.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).options(**CSV_TEXT_OPTIONS).csv(path)
    return path


def write_json(df: DataFrame, path: str, single_file: bool = True) -> str:
    """JSON lines; one record per row."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").json(path)
    return path


def materialize(df: DataFrame, spark: SparkSession, name: str, base: str | None = None, **options: str) -> DataFrame:
    """Write ``df`` to a new location and read it back.

    Cuts lineage through the shared folder, which survives the loss of
    any executor, unlike a local checkpoint.
    """
    path = new_version_path(base or new_run_dir(spark, "stage"), name)
    write_parquet(df, path, **options)
    return spark.read.parquet(path)


def rewrite_compacted(df: DataFrame, target: str, rows_per_file: int) -> str | None:
    """Write ``df`` as at most ceil(rows / rows_per_file) files at ``target``.

    ``df`` should be a scan of a written table, so that row positions are
    stable if a task is retried.  Each row gets its global position from
    per-partition counts, kept as a small table with one row per input
    partition; position // rows_per_file names its file.  Rows are then
    shuffled so that each output partition holds whole file groups, and
    ``maxRecordsPerFile`` keeps every file at or under the cap.  A failure
    only warns and returns None, so the caller keeps using its source.
    """
    try:
        cap = max(1, int(rows_per_file))
        ided = df.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        )
        counts = ided.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        before = F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")
        files = max(1, -(-df.count() // cap))
        placed = ided.join(F.broadcast(counts.select("_pid", before.alias("_before"))), "_pid")
        placed = placed.withColumn("_file", F.floor((F.col("_before") + F.col("_pos")) / F.lit(cap))).select(*df.columns, "_pid", "_pos", "_file")
        (
            placed.repartition(files, "_file")
            .drop("_pid", "_pos", "_file")
            .write.mode("overwrite")
            .option("maxRecordsPerFile", cap)
            .parquet(target)
        )
        return target
    except Exception as exc:  # a failed compaction must never stop the load
        log.warning("compaction into %s failed, the source stays in use: %s", target, exc)
        return None
