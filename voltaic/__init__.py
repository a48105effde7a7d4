"""voltaic: a PySpark lakehouse for electric-vehicle market data.

Raw dealer sales, charging-site and state market feeds are cleaned into
silver tables, joined into a full-grain master table and rolled up into
gold marts, KPIs, market studies, quality reports, history tables,
forecasts and streaming views.  Every job is a lazy DataFrame plan:

* ``voltaic.functions``  column expressions (number parsing, rounding, text)
* ``voltaic.sources``    feed schemas, readers, writers and run folders
* ``voltaic.operators``  DataFrame -> DataFrame building blocks
* ``voltaic.plans``      named jobs taking ``(spark, data_dir)``
* ``voltaic.streaming``  Structured Streaming jobs over landing folders

Nothing runs on import.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
