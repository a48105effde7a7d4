"""Token totals kept current by signed changes.

The store is a log of batches.  A batch adds one signed row per document
version that comes or goes, and the sums of these rows by source,
language and tokenizer.  Totals are the sum over the log, so a batch
costs as much as it changes and nothing is counted twice.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-pair vocabularies split text before merging: words, numbers, marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VERSION = "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
GROUP = ["source", "lang", "tokenizer"]
_encodings: dict[str, tiktoken.Encoding] = {}


def count_tokens(spark: SparkSession, docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, n_tokens) of each text; a null text has no tokens.

    ``rank_file`` is a byte-pair rank file on the driver; the tokenizer is
    named for it.  The vocabulary, a few megabytes, goes to the executors.
    """
    name = os.path.basename(rank_file)
    with open(rank_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encodings:
            vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.value.splitlines())}
            _encodings[name] = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        encode = _encodings[name].encode_ordinary
        for batch in batches:
            n = pa.array([len(encode(t.as_py() or "")) for t in batch.column(3)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([name] * len(n), pa.string()), n], ["doc_id", "source", "lang", "tokenizer", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "source", "lang", "text").mapInArrow(run, VERSION)


class TokenTotals:
    """Token totals of a changing corpus, stored below ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")

    def _committed(self) -> dict[str, str]:
        """The folder of each committed batch.  A batch committed twice counts once."""
        try:
            rows = self.spark.read.schema("batch string, folder string").parquet(f"{self.base}/commits").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r.batch: r.folder for r in sorted(rows, reverse=True)}

    def _read(self, part: str, schema: str) -> DataFrame:
        folders = [f"{f}/{part}" for f in self._committed().values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def apply(self, batch: str, counted: DataFrame | None = None, deleted: DataFrame | None = None) -> bool:
        """Apply one batch; False if it was applied before, in which case nothing changes.

        ``counted`` (see ``count_tokens``) holds new documents and new
        versions of known ones, per tokenizer; ``deleted`` (doc_id) those
        to take out.  A document in both stays.  Of several versions in
        one batch the one with most tokens counts.  Rows without doc_id
        are ignored.  The batch takes effect with its commit record, the
        last thing written; what a failed attempt left is never read.
        """
        if batch in self._committed():
            return False
        none = self.spark.createDataFrame([], VERSION)
        new = (counted if counted is not None else none).where("doc_id is not null").groupBy("doc_id", "tokenizer").agg(
            F.max(F.struct("n_tokens", "source", "lang")).alias("v")).select("doc_id", "v.source", "v.lang", "tokenizer", "v.n_tokens")
        folder = f"{self.base}/batches/{uuid.uuid4().hex}"
        new.write.parquet(f"{folder}/new")
        new = self.spark.read.schema(VERSION).parquet(f"{folder}/new")
        gone = (deleted.select(F.col("doc_id").cast("long")) if deleted is not None else none.select("doc_id")).join(new, "doc_id", "left_anti").distinct()
        log = self._read("versions", f"{VERSION}, sign int")
        touched = log.join(new.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_semi").unionByName(log.join(gone, "doc_id", "left_semi"))
        signed = new.withColumn("sign", F.lit(1)).unionByName(touched.withColumn("sign", -F.col("sign")))
        signed = signed.groupBy(*new.columns).agg(F.sum("sign").cast("int").alias("sign")).where("sign <> 0")
        signed.write.parquet(f"{folder}/versions")
        signed = self.spark.read.schema(f"{VERSION}, sign int").parquet(f"{folder}/versions")
        signed.groupBy(*GROUP).agg(F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens")).write.parquet(f"{folder}/totals")
        self.spark.createDataFrame([(batch, folder)], "batch string, folder string").coalesce(1).write.mode("append").parquet(f"{self.base}/commits")
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, n_docs, n_tokens) of the documents there are now."""
        parts = self._read("totals", "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint")
        return parts.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs <> 0")
