"""Time series over master: trends, gap-filled months, growth and CAGR.

Every window here runs on rows already aggregated to one per (key,
period), so a hot state or maker never lands whole in one task: the
heavy lifting is a partial-then-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.expressions import month_start, round_half_even


def national_sales_trend(master: DataFrame) -> DataFrame:
    return master.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.sum("sales_amount").cast("double").alias("sales_amount")
    )


def state_sales_trend(master: DataFrame) -> DataFrame:
    return (
        master.where(F.col("state").isNotNull() & F.col("date").isNotNull())
        .groupBy("state", "date")
        .agg(F.sum("sales_amount").cast("double").alias("sales_amount"))
    )


def month_spine(bounds: DataFrame, lo: str, hi: str, out: str, keys: list[str] | None = None) -> DataFrame:
    """Every month start from ``lo`` to ``hi`` inclusive, per key row."""
    keys = keys or []
    return bounds.select(
        *keys, F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("interval 1 month"))).alias(out)
    )


def monthly_series(master: DataFrame, by: list[str] | None = None, value: str = "sales_amount") -> DataFrame:
    """Units summed into month starts (``ds``, ``y``); empty months inside
    each key's range are present with 0.
    """
    by = by or []
    base = master.where(F.col("date").isNotNull())
    for k in by:
        base = base.where(F.col(k).isNotNull())
    sums = base.groupBy(*by, month_start("date").alias("ds")).agg(F.sum(value).cast("double").alias("y"))
    bounds = sums.groupBy(*by).agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    spine = month_spine(bounds, "_lo", "_hi", "ds", by)
    return spine.join(sums, [*by, "ds"], "left").select(
        *by, F.col("ds").cast("date").alias("ds"), F.coalesce(F.col("y"), F.lit(0.0)).alias("y")
    )


def monthly_state_growth(master: DataFrame) -> DataFrame:
    base = master.where(F.col("state").isNotNull() & F.col("date").isNotNull())
    sums = base.groupBy("state", month_start("date").alias("month_year")).agg(
        F.sum("sales_amount").cast("double").alias("_u"), F.sum("revenue").cast("double").alias("_r")
    )
    bounds = sums.groupBy("state").agg(F.min("month_year").alias("_lo"), F.max("month_year").alias("_hi"))
    filled = month_spine(bounds, "_lo", "_hi", "month_year", ["state"]).join(
        sums, ["state", "month_year"], "left"
    )
    filled = filled.select(
        "state",
        F.col("month_year").cast("date").alias("month_year"),
        F.coalesce(F.col("_u"), F.lit(0.0)).alias("sales_amount"),
        F.coalesce(F.col("_r"), F.lit(0.0)).alias("revenue"),
    )
    prev = F.lag("sales_amount", 1).over(Window.partitionBy("state").orderBy("month_year"))
    return filled.withColumn(
        "sales_growth_pct",
        F.try_divide(F.col("sales_amount") - prev, prev) * F.lit(100.0),
    )


def monthly_trends(state_growth: DataFrame) -> DataFrame:
    return state_growth.groupBy("month_year").agg(
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("revenue").alias("revenue"),
        F.avg("sales_growth_pct").alias("avg_growth_pct"),
    )


def earliest_arg_max(key: str, metric: str):
    """Aggregate: the ``key`` with the largest non-NULL ``metric``, ties to the smallest key."""
    m = F.col(metric)
    return F.min_by(F.col(key), F.when(m.isNotNull(), F.struct(-m, F.col(key))))


def growth_summary(trends: DataFrame) -> DataFrame:
    return trends.agg(
        F.avg("avg_growth_pct").alias("avg_monthly_growth"),
        earliest_arg_max("month_year", "avg_growth_pct").alias("highest_growth_month"),
        earliest_arg_max("month_year", "sales_amount").alias("peak_sales_month"),
    )


def lag_yoy_growth(series: DataFrame, lag: int = 12, order: str = "date", value: str = "sales_amount") -> DataFrame:
    """Each value against the value ``lag`` rows earlier (rows, not months).

    The series has one row per date, so the unpartitioned window holds
    one row per calendar date, not per sale.
    """
    prev = F.lag(value, lag).over(Window.orderBy(order))
    return series.select(
        order, value, prev.alias("last_year")
    ).withColumn("yoy_pct", F.try_divide(F.col(value) - F.col("last_year"), F.col("last_year")) * F.lit(100.0))


def trailing_cagr(state_trend: DataFrame, months: int = 12) -> DataFrame:
    """Annualised growth over each state's last ``months`` date points."""
    w = Window.partitionBy("state").orderBy(F.col("date").desc())
    ranked = state_trend.withColumn("_rn", F.row_number().over(w))
    agg = ranked.groupBy("state").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_rn") == 1, F.col("sales_amount"))).alias("_end"),
        F.max(F.when(F.col("_rn") == months + 1, F.col("sales_amount"))).alias("_start"),
    )
    growth = (F.pow(F.col("_end") / F.col("_start"), F.lit(12.0 / months)) - F.lit(1.0)) * F.lit(100.0)
    cagr = F.when((F.col("_n") < months + 1) | (F.col("_start") <= 0), F.lit(0.0)).otherwise(round_half_even(growth, 2))
    return agg.select("state", cagr.alias("cagr"))


def growth_pct(cur, prev):
    """0 when prev is 0 or NULL, else (cur - prev) * 100 / prev."""
    return F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise((cur - prev) * F.lit(100.0) / prev)


def cagr(start, end, periods):
    """0 when start <= 0 or periods <= 0, else ((end/start)^(1/periods) - 1) * 100."""
    return F.when((start <= 0) | (periods <= 0), F.lit(0.0)).otherwise(
        (F.pow(end / start, F.lit(1.0) / periods) - F.lit(1.0)) * F.lit(100.0)
    )


def manufacturer_years(master: DataFrame) -> DataFrame:
    return (
        master.where(F.col("manufacturer").isNotNull() & F.col("date").isNotNull())
        .groupBy("manufacturer", F.year("date").cast("int").alias("year"))
        .agg(F.sum("sales_amount").cast("double").alias("sales_amount"))
    )


def manufacturer_yearly_growth(master: DataFrame) -> DataFrame:
    years = manufacturer_years(master)
    prev = years.select(
        F.col("manufacturer").alias("_pm"), (F.col("year") + 1).alias("_py"), F.col("sales_amount").alias("prev_sales")
    )
    joined = years.join(prev, (F.col("manufacturer") == F.col("_pm")) & (F.col("year") == F.col("_py")), "left")
    return joined.select(
        "manufacturer", "year", "sales_amount", "prev_sales",
        growth_pct(F.col("sales_amount"), F.col("prev_sales")).alias("yoy_growth"),
    )


def manufacturer_cagr(master: DataFrame) -> DataFrame:
    years = manufacturer_years(master)
    agg = years.groupBy("manufacturer").agg(
        F.min_by("sales_amount", "year").alias("start_sales"),
        F.max_by("sales_amount", "year").alias("end_sales"),
        (F.max("year") - F.min("year")).cast("int").alias("periods"),
    )
    return agg.select(
        "manufacturer", "start_sales", "end_sales", "periods",
        cagr(F.col("start_sales"), F.col("end_sales"), F.col("periods")).alias("cagr"),
    )
