"""Keyed-table upserts, compaction and history, checked against brute force."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F
from voltaic.sources.storage import rewrite_compacted

T0 = dt.datetime(2026, 1, 1)


def _upsert_brute(candidates):
    """Latest landed_at per key, ties to the larger batch (NULL lowest); NULL keys kept."""
    best = {}
    nulls = []
    for row in candidates:
        key = row[0]
        if key is None:
            nulls.append(row)
            continue
        rank = (row[3], -1 if row[1] is None else row[1])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row)
    return sorted([r for _, r in best.values()] + nulls, key=repr)


def test_compaction_keeps_rows_and_caps_files(spark, tmp_path):
    df = spark.range(0, 1003).withColumn("v", F.col("id") % 7).repartition(13)
    src = str(tmp_path / "src")
    df.write.parquet(src)
    out = rewrite_compacted(spark.read.parquet(src), str(tmp_path / "dst"), rows_per_file=250)
    files = glob.glob(os.path.join(out, "*.parquet"))
    assert 1 <= len(files) <= 5
    back = spark.read.parquet(out)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    assert max(spark.read.parquet(f).count() for f in files) <= 250


def _scd2_brute(deliveries, business):
    """Replay deliveries (date -> {key: row}) in date order."""
    versions = {}
    for d in sorted(deliveries):
        for key, row in deliveries[d].items():
            hist = versions.setdefault(key, [])
            cur = hist[-1] if hist and hist[-1]["current_flag"] else None
            changed = cur is not None and any(
                cur[c] is not None and row[c] is not None and cur[c] != row[c] for c in business)
            if cur is None or changed:
                if cur is not None:
                    cur["valid_to"], cur["current_flag"] = d, False
                hist.append(dict(row, valid_from=d, valid_to=None, current_flag=True))
    return versions


def test_landed_csv_keeps_text_and_knows_missing_values(spark, tmp_path):
    """The lines are made up for the test."""
    from voltaic.sources.feeds import S, L, TS, _schema, read_landing

    path = tmp_path / "landed.csv"
    path.write_text(' id ,  name,at\n1, NA ,2024-01-02T03:04:05Z\n2,NA,\n3,"a, ""b""\nc",#N/A N/A\nx,None,2024\n')
    schema = _schema(("name", S), ("id", L), ("at", TS))
    rows = read_landing(spark, str(path), schema, T0).collect()
    assert [(r["id"], r["name"]) for r in rows] == [(1, " NA "), (2, None), (3, 'a, "b"\nc'), (None, None)]
    assert rows[0]["at"] == dt.datetime(2024, 1, 2, 3, 4, 5) and rows[2]["at"] is None and rows[0]["_ingest_timestamp"] == T0
    with pytest.raises(ValueError, match="lacks the columns state"):
        read_landing(spark, str(path), _schema(("state", S), ("id", L)))
