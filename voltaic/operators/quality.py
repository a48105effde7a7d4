"""Data-quality reports: column profiles, scores, constraints, drift.

Each report is one aggregate over the table (one scan), turned into
rows with ``inline``; nothing is counted column by column in separate
jobs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions.expressions import round_half_even, row_hash
from voltaic.operators.percentiles import exact_percentiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type name, NULL count and NULL percent (blank text is not NULL)."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.col("_rows"), F.inline(entries)).select(
        "column_name",
        "data_type",
        F.col("null_count").cast("long").alias("null_count"),
        (F.try_divide(F.col("null_count").cast("double"), F.col("_rows").cast("double")) * F.lit(100.0)).alias(
            "null_pct"
        ),
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def numeric_profile(df: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    Exact quartiles interpolate at p * (count - 1) and cost a shuffle of
    every column's value counts.  ``approx=True`` uses bounded sketches
    (rank error under count / accuracy) in a single pass.
    """
    cols = numeric_columns(df)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs: list[Column] = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`").cast("double")
        q = F.percentile_approx(x, probs, F.lit(accuracy)) if approx else F.lit(None).cast("array<double>")
        aggs += [
            F.count(x).alias(f"_c{i}"), F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"), q.alias(f"_q{i}"), F.max(x).alias(f"_hi{i}"),
        ]
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, count bigint, mean double, stddev double, min double, "
            "q25 double, q50 double, q75 double, max double"
        )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_c{i}").cast("long").alias("count"),
                F.col(f"_m{i}").alias("mean"),
                F.col(f"_s{i}").alias("stddev"),
                F.col(f"_lo{i}").alias("min"),
                F.col(f"_q{i}")[0].alias("q25"),
                F.col(f"_q{i}")[1].alias("q50"),
                F.col(f"_q{i}")[2].alias("q75"),
                F.col(f"_hi{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    profile = df.agg(*aggs).select(F.inline(entries))
    if approx:
        return profile
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value")) for c in cols])
    exact = exact_percentiles(df.select(F.inline(values)), "column_name")
    places = {q: F.col("q")[i] for i, q in enumerate(("q25", "q50", "q75"))}
    return profile.join(exact, "column_name", "left").select(*[places[c].alias(c) if c in places else c for c in profile.columns])


def _row_nulls(df: DataFrame) -> Column:
    return sum((F.col(f"`{c}`").isNull().cast("long") for c in df.columns), F.lit(0).cast("long"))


def quality_score(df: DataFrame, name: str) -> DataFrame:
    """Rows, columns, NULL cells, repeated rows and a 0-100 quality score.

    One shuffle: rows are grouped on 128 bits of hashes of every column
    (NULLs equal), which counts repeats and, weighted by the group size,
    NULL cells.  The partial aggregate collapses repeats before the
    shuffle, so a row repeated a million times moves once per task.
    """
    ncols = len(df.columns)
    hashed = df.select(row_hash(df.columns, 1).alias("_a"), row_hash(df.columns, 2).alias("_b"), _row_nulls(df).alias("_nulls"))
    grouped = hashed.groupBy("_a", "_b", "_nulls").agg(F.count(F.lit(1)).alias("_k"))
    totals = grouped.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.col("_k") * F.col("_nulls")), F.lit(0)).cast("long").alias("null_cells"),
        F.coalesce(F.sum(F.col("_k") - F.lit(1)), F.lit(0)).cast("long").alias("duplicate_rows"),
    )
    rows = F.col("total_rows").cast("double")
    raw = (
        F.lit(100.0)
        - F.lit(100.0) * F.col("null_cells") / (rows * F.lit(float(max(ncols, 1))))
        - F.lit(100.0) * F.col("duplicate_rows") / rows
    )
    score = F.when(F.col("total_rows") == 0, F.lit(100.0)).otherwise(
        round_half_even(F.greatest(F.lit(0.0), raw), 2)
    )
    return totals.select(
        F.lit(name).alias("table_name"),
        "total_rows",
        F.lit(ncols).cast("int").alias("total_columns"),
        "null_cells",
        "duplicate_rows",
        score.alias("quality_score"),
    )


def quality_by_group(df: DataFrame, key: str) -> DataFrame:
    """Rows, NULL cells, repeated rows and quality score of each value of ``key``."""
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_k"))
    totals = grouped.select(key, "_k", _row_nulls(df).alias("_nulls")).groupBy(key).agg(
        F.sum("_k").alias("total_rows"),
        F.sum(F.col("_k") * F.col("_nulls")).alias("null_cells"),
        F.sum(F.col("_k") - 1).alias("duplicate_rows"),
    )
    lost = F.col("null_cells") / (F.col("total_rows") * F.lit(float(len(df.columns)))) + F.col("duplicate_rows") / F.col("total_rows")
    return totals.withColumn("quality_score", round_half_even(F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(100.0) * lost), 2))


def quality_scores(tables: Mapping[str, DataFrame], threshold: float = 90.0) -> DataFrame:
    """One ``quality_score`` row per named table with a pass flag."""
    parts = [quality_score(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("quality_score") >= F.lit(threshold))


def schema_drift(spark: SparkSession, columns: list[str], expected: list[str]) -> DataFrame:
    """Missing and extra column names; only missing columns fail."""
    have = {c.strip() for c in columns}
    want = {c.strip() for c in expected}
    missing = sorted(want - have)
    extra = sorted(have - want)
    ok = not missing
    rows = [(c, "missing", ok) for c in missing] + [(c, "extra", ok) for c in extra]
    return spark.createDataFrame(rows, "column_name string, status string, passed boolean")


def _violations(name: str, count: Column) -> Column:
    return F.struct(F.lit(name).alias("rule_name"), count.cast("long").alias("violations"))


def constraint_checks(sales: DataFrame, market: DataFrame, charging: DataFrame) -> DataFrame:
    """Violation counts of not-null, range and uniqueness rules.

    One aggregate per table.  A uniqueness rule counts rows whose key
    parts are all non-NULL minus the distinct such keys.
    """
    s = sales.agg(
        F.array(
            _violations("sales_date_not_null", F.count_if(F.col("date").isNull())),
            _violations("sales_state_not_null", F.count_if(F.col("state").isNull())),
            _violations("sales_manufacturer_not_null", F.count_if(F.col("manufacturer").isNull())),
            _violations("sales_units_non_negative", F.count_if(F.col("sales_amount") < 0)),
            _violations(
                "sales_share_in_range", F.count_if((F.col("market_share") < 0) | (F.col("market_share") > 1))
            ),
            _violations("sales_battery_positive", F.count_if(F.col("battery_capacity") <= 0)),
            _violations(
                "sales_id_unique",
                F.count_if(F.col("sale_id").isNotNull()) - F.count_distinct(F.col("sale_id")),
            ),
        ).alias("r")
    )
    m = market.agg(
        F.array(
            _violations(
                "market_penetration_in_range",
                F.count_if((F.col("ev_penetration_rate") < 0) | (F.col("ev_penetration_rate") > 1)),
            ),
            _violations(
                "market_key_unique",
                F.count_if(F.col("state").isNotNull() & F.col("date").isNotNull())
                - F.count_distinct(F.col("state"), F.col("date")),
            ),
        ).alias("r")
    )
    c = charging.agg(
        F.array(
            _violations(
                "charging_fast_within_total", F.count_if(F.col("fast_chargers") > F.col("total_stations"))
            ),
        ).alias("r")
    )
    rows = s.unionByName(m).unionByName(c).select(F.inline("r"))
    return rows.select("rule_name", "violations", (F.col("violations") == 0).alias("passed"))
