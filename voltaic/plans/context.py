"""Lazy access to the feeds and the tables derived from them.

A ``Lakehouse`` is built per job from a data folder holding the raw
feeds as ``<name>.parquet``.  Each property returns a lazy DataFrame,
built once per job, so a job that needs master and the silver tables
shares one plan for them.

Jobs that refresh the silver tables and master store them as current
versions.  Other jobs read those as long as the feeds' files are the ones
they were built from.  Otherwise they build the tables from the feeds,
into a folder of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators import gold, silver
from voltaic.operators.features import analysis_features
from voltaic.sources.feeds import read_raw, read_table, spread, table_path
from voltaic.sources.storage import materialize
from voltaic.sources.versions import TableVersions, input_state

MASTER_FEEDS = ["ev_sales_feed", "market_metrics", "charging_sites"]


class Lakehouse:
    """``stored=False`` builds every table from the feeds.

    A report that names the ``columns`` it uses gets master with all its
    rows but only these columns, which is far less to shuffle and write.
    """

    def __init__(self, spark: SparkSession, data_dir: str, stored: bool = True, columns: Sequence[str] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.stored = stored
        self.columns = columns

    @cached_property
    def versions(self) -> TableVersions:
        return TableVersions.of_feeds(self.spark, self.data_dir, "lakehouse")

    @cached_property
    def source(self) -> str:
        """The state of the files that master is built from."""
        return input_state(self.spark, [table_path(self.data_dir, f) for f in MASTER_FEEDS])

    def _table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table if it is current, else the one ``build`` makes.

        What is built for a report is written once and read back, since
        most reports go over it several times.
        """
        if not self.stored:
            return build()
        found = self._current(name)
        return materialize(build(), self.spark, name, compression="zstd") if found is None else found

    def _current(self, name: str) -> DataFrame | None:
        """The stored table, if it was built from the feeds as they are."""
        if any(name in r["tables"] for r in self.versions.commits()):
            return self.versions.current(name, self.source)
        return None

    # raw feeds, projected onto their declared schemas
    @cached_property
    def feed(self) -> DataFrame:
        return spread(read_table(self.spark, self.data_dir, "ev_sales_feed"), by=["source_file", "line_no"])

    @cached_property
    def feed_as_given(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "ev_sales_feed")

    @cached_property
    def landing(self) -> DataFrame:
        return spread(read_table(self.spark, self.data_dir, "sales_landing"), by=["sale_id"])

    @cached_property
    def market_raw(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "market_metrics")

    @cached_property
    def charging_raw(self) -> DataFrame:
        return spread(read_table(self.spark, self.data_dir, "charging_sites"), by=["site_id"])

    @cached_property
    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "model_catalog_updates")

    # silver
    @cached_property
    def silver_sales(self) -> DataFrame:
        return self._table("silver_sales", lambda: silver.clean_sales(self.feed, self.market_raw))

    @cached_property
    def silver_market(self) -> DataFrame:
        return self._table("silver_market", lambda: silver.clean_market(self.market_raw))

    @cached_property
    def silver_charging(self) -> DataFrame:
        return self._table("silver_charging", lambda: silver.clean_charging(self.charging_raw))

    # gold
    @cached_property
    def master(self) -> DataFrame:
        if self.columns is not None:
            found = self._current("master") if self.stored else None
            return self._narrow_master() if found is None else found.select(*self.columns)
        return self._table("master", lambda: gold.master_table(self.silver_sales, self.silver_market, self.silver_charging))

    def _narrow_master(self) -> DataFrame:
        """Master with the named columns only.

        The sales columns they need are written once, prices as numbers;
        market measures and charging totals are joined as rows are read.
        """
        feed = read_table(self.spark, self.data_dir, "ev_sales_feed")
        sales = silver.clean_sales_columns(feed, self.market_raw, gold.sales_columns(self.columns))
        if "price_range" in sales.columns:
            sales = sales.withColumn("parsed_price", gold.parsed_price("price_range"))
            if "price_range" not in self.columns:
                sales = sales.drop("price_range")
        sales = materialize(sales, self.spark, "sales", compression="zstd")
        return gold.master_table(sales, self.silver_market, self.silver_charging, columns=self.columns)

    @cached_property
    def features(self) -> DataFrame:
        """Master rows with the analysis feature columns appended."""
        return analysis_features(self.master, self.silver_charging)
