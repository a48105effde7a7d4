"""Current versions of stored tables, and jobs that read them."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from voltaic.plans import analytics
from voltaic.plans.context import Lakehouse
from voltaic.sources import feeds
from voltaic.sources.storage import new_run_dir
from voltaic.sources.versions import TableVersions


def test_versions_replace_and_continue(spark):
    versions = TableVersions(spark, new_run_dir(spark, "test_versions"))
    assert versions.current("t") is None and versions.all("t") is None
    for source, n in (("one", 3), ("two", 5)):
        draft = versions.begin()
        draft.write("t", spark.range(n))
        before = versions.current("t")
        assert (before and before.count()) == (None if n == 3 else 3)  # not current before its commit
        draft.commit(source)
    assert versions.current("t").count() == 5 and versions.all("t").count() == 8
    assert versions.current("t", "two").count() == 5 and versions.current("t", "one") is None
    versions.begin().write("t", spark.range(9))  # a stopped run
    assert TableVersions(spark, versions.base).current("t").count() == 5


def test_reports_write_master_once_and_large_feeds_go_to_more_tasks(spark, sf_small, monkeypatch):
    lh = Lakehouse(spark, sf_small)
    assert lh.master.inputFiles() and lh.master.count() == Lakehouse(spark, sf_small, stored=False).master.count()
    monkeypatch.setattr(feeds, "ROWS_PER_TASK", 10)
    assert feeds.spread(spark.range(200), ["id"]).rdd.getNumPartitions() == 20


def test_reports_write_only_the_master_columns_they_use(spark, sf_small):
    full = Lakehouse(spark, sf_small, stored=False).master
    for columns in (["state"], analytics.SLICE, analytics.NUMBERS):
        lh = Lakehouse(spark, sf_small, columns=columns)
        assert lh.master.columns == columns
        assert lh.master.exceptAll(full.select(columns)).isEmpty() and lh.master.count() == full.count()
    sales = next(f for f in Lakehouse(spark, sf_small, columns=["state"]).master.inputFiles() if "/sales/" in f)
    assert spark.read.parquet(sales).columns == ["date", "state"]
