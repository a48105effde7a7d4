"""All five stages over a small table with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from voltaic.sources.storage import new_run_dir


def test_stages_take_odd_rows(spark, sf_small):
    """Null and repeated ids, empty texts and a column whose name the operators use as well."""
    data = new_run_dir(spark, "pipeline_test")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("_id", F.concat(F.lit("own "), F.col("doc_id").cast("string")))
    few = docs.orderBy("doc_id").limit(5)
    odd = few.withColumn("doc_id", F.lit(None).cast("long")).union(few).union(few.withColumn("text", F.lit(None).cast("string")))
    docs.union(odd).write.parquet(f"{data}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    left = corpus_pipeline.run(spark, data)
    assert left.columns == [*docs.columns, "mixing_rate"]
    rows = left.where("doc_id is not null").collect()
    assert 0 < len(rows) < docs.count()
    assert all(r["_id"] == f"own {r['doc_id']}" and r["text"].strip() and r["mixing_rate"] >= 0 for r in rows)
