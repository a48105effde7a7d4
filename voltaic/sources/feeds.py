"""Feed schemas and readers.

Every feed is read with a declared schema, so a malformed landing file
can never change the types the jobs see.  Text stays text: the cleaning
jobs decide what is a number or a date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, TS, DT = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Business columns of a sales report line, all as delivered text.
SALES_TEXT_COLUMNS = [
    "date", "state", "manufacturer", "vehicle_category", "vehicle_segment",
    "vehicle_type", "fuel_type", "sales_amount", "price_range",
    "battery_capacity", "charging_time", "market_share",
]

SALES_FEED_SCHEMA = _schema(
    ("sale_id", L), *[(c, S) for c in SALES_TEXT_COLUMNS],
    ("source_file", S), ("line_no", L), ("landed_at", TS),
)

SALES_LANDING_SCHEMA = _schema(
    ("batch_id", L), ("sale_id", L), *[(c, S) for c in SALES_TEXT_COLUMNS], ("landed_at", TS),
)

CHARGING_SCHEMA = _schema(
    ("site_id", L), ("state", S), ("operator", S), ("total_stations", L),
    ("fast_chargers", L), ("date_installed", S), ("utilization_rate", D),
)

MARKET_SCHEMA = _schema(
    ("date", S), ("state", S), ("ev_penetration_rate", D), ("total_population", L),
    ("gdp_per_capita", L), ("gasoline_price", D), ("incentives_available", L),
    ("state_subsidy_index", D), ("charging_infrastructure_score", D),
)

MODEL_CATALOG_SCHEMA = _schema(
    ("model_id", L), ("manufacturer", S), ("model_name", S), ("vehicle_segment", S),
    ("price_range", S), ("battery_capacity", D), ("charging_time", D), ("market_share", D),
    ("last_updated", TS), ("batch_date", DT),
)

FEED_SCHEMAS = {
    "ev_sales_feed": SALES_FEED_SCHEMA,
    "sales_landing": SALES_LANDING_SCHEMA,
    "charging_sites": CHARGING_SCHEMA,
    "market_metrics": MARKET_SCHEMA,
    "model_catalog_updates": MODEL_CATALOG_SCHEMA,
}

# The columns every sales report must carry.
EXPECTED_SALES_COLUMNS = [
    "date", "state", "manufacturer", "vehicle_category", "vehicle_segment", "fuel_type",
    "sales_amount", "price_range", "battery_capacity", "charging_time", "market_share",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet feed; known feeds are projected onto their schema.

    Parquet carries its own types, so the declared schema is applied as
    a projection with casts: extra columns are dropped and a changed
    physical type cannot leak into the jobs.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = FEED_SCHEMAS.get(name)
    if schema is None:
        return df
    require_columns(df, schema, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def require_columns(df: DataFrame, schema: T.StructType, name: str) -> None:
    """Fail if a declared column is missing; NULLs in its place would give wrong figures."""
    if missing := [c for c in schema.names if c not in df.columns]:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")


#: Rows that a task can hold in memory while it looks for repeated ones.
ROWS_PER_TASK = 250_000


def spread(df: DataFrame, by: list[str], rows: int | None = None) -> DataFrame:
    """Distribute a table by key, so that one large file is not one task's work.

    Grouping by these columns and others, as in removing repeated rows,
    needs no further shuffle.  Larger tables are dealt to more tasks, so
    that such grouping stays in memory.  ``rows`` is the number of rows,
    if it is known.
    """
    parts = -(-(df.count() if rows is None else rows) // ROWS_PER_TASK)  # Parquet files know their number of rows
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *by) if parts > usual else df.repartition(*by)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table exactly as stored (all columns, own types)."""
    return spark.read.parquet(table_path(data_dir, name))


#: Fields of a CSV feed that mean "no value".
NULL_TOKENS = ["", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
               "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]


def read_csv_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV matched to ``schema`` by header name, white space around it aside.

    Fields keep their exact text, quoted line breaks included, but for
    those in NULL_TOKENS, which are NULL.  A value that does not fit its
    declared type is NULL; a missing column is an error.
    """
    options = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": "", "nullValue": ""}
    raw = spark.read.options(**options).csv(path)
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    require_columns(raw, schema, path)
    text = lambda c: F.when(~F.col(c).isin(NULL_TOKENS), F.col(c))
    return raw.select(*[text(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_landing(spark: SparkSession, path: str, schema: T.StructType, now: _dt.datetime | None = None) -> DataFrame:
    """A landed delivery, CSV or Parquet, with the time of reading in _ingest_timestamp."""
    landed = read_csv_feed(spark, path, schema) if path.lower().rstrip("/").endswith(".csv") else spark.read.schema(schema).parquet(path)
    return landed.withColumn("_ingest_timestamp", F.current_timestamp() if now is None else F.lit(now).cast("timestamp"))


def read_json_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with a declared schema; an absent key reads as NULL."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
