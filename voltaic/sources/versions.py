"""Tables that are replaced or continued run by run.

A run writes its tables to a new folder and then adds one small record
that names the folder, the tables and the input they were built from.
That record is the commit: until it is there readers see the earlier
version, and what a stopped run left behind is never read.  Earlier
versions stay where they are.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from voltaic.sources.storage import checkpoint_root, write_parquet

COMMIT_SCHEMA = "seq bigint, source string, tables array<string>, folder string"


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when a file below ``paths`` comes, goes or is written anew.

    Only the files' names, sizes and times are read, not their content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = files.agg(F.count("*"), F.sum(each)).first()
    return f"{n} files, {total}"


class TableVersions:
    """The committed versions of a set of tables below ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")

    @classmethod
    def of_feeds(cls, spark: SparkSession, data_dir: str, name: str) -> TableVersions:
        """The versions called ``name`` that belong to the feeds in ``data_dir``."""
        place = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, f"{checkpoint_root(spark)}/voltaic/{name}/{place}")

    def commits(self) -> list[Row]:
        """One record per committed run, oldest first."""
        try:
            return sorted(self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.base}/commits").collect(), key=lambda r: (r["seq"], r["folder"]))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def path(self, table: str, source: str | None = None) -> str | None:
        """Where the latest version lies; None if there is none, or if it was built from another ``source``."""
        last = next((r for r in reversed(self.commits()) if table in r["tables"]), None)
        if last is None or source not in (None, last["source"]):
            return None
        return f"{last['folder']}/{table}"

    def current(self, table: str, source: str | None = None) -> DataFrame | None:
        """The latest version of a table, or None as for ``path``."""
        path = self.path(table, source)
        return None if path is None else self.spark.read.parquet(path)

    def all(self, table: str) -> DataFrame | None:
        """The rows that every run has added to a table; None before the first."""
        parts = [self.spark.read.parquet(f"{r['folder']}/{table}") for r in self.commits() if table in r["tables"]]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def begin(self) -> Draft:
        return Draft(self)


class Draft:
    """A version being written; nobody reads it before its commit."""

    def __init__(self, versions: TableVersions):
        self.versions, self.tables = versions, []
        self.folder = f"{versions.base}/v-{uuid.uuid4().hex}"

    def path(self, table: str) -> str:
        """The place in this version for something that is no table, such as a model."""
        self.tables.append(table)
        return f"{self.folder}/{table}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write one table and return it as written."""
        return self.versions.spark.read.parquet(write_parquet(df, self.path(table), compression="zstd"))

    def commit(self, source: str | None = None) -> None:
        """Make all tables of this version current at once."""
        spark, known = self.versions.spark, self.versions.commits()
        seq = known[-1]["seq"] + 1 if known else 1
        row = spark.createDataFrame([(seq, source, sorted(self.tables), self.folder)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.versions.base}/commits")
