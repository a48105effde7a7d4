"""Headline KPIs over the master table.

Latest-period figures are found with joins to one-row aggregates (the
latest date, the year-ago anchor), never by collecting a date to the
driver, so each KPI is one lazy plan.  Per-date and per-state rollups
come before any join, so the only full pass over master is the first
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.functions.expressions import month_start, round_half_even

MATURITY_THRESHOLD = 0.085
MATURE_LABEL = "Leaders vs laggards widening"
EARLY_LABEL = "Mostly early-stage adoption"


def latest_date(master: DataFrame) -> DataFrame:
    """One row: ``_L``, the greatest non-NULL date (zero rows when none)."""
    return master.agg(F.max("date").alias("_L")).where(F.col("_L").isNotNull())


def at_latest(master: DataFrame) -> DataFrame:
    """Master rows at the table-wide latest date (a one-row broadcast join)."""
    L = F.broadcast(latest_date(master))
    return master.join(L, master["date"] == L["_L"], "left_semi")


def year_ago_anchor(dates: DataFrame) -> DataFrame:
    """One row (``_L``, ``_P``): latest date and greatest date <= latest - 12 months."""
    L = F.broadcast(dates.agg(F.max("date").alias("_L")).where(F.col("_L").isNotNull()))
    cand = dates.select("date").crossJoin(L).where(F.col("date") <= F.add_months(F.col("_L"), -12))
    P = cand.agg(F.max("date").alias("_P"))
    return L.crossJoin(F.broadcast(P))


def date_state_rollup(master: DataFrame) -> DataFrame:
    """One row per (dated, state) pair: units, revenue, penetration sum and
    count, and the largest station total.  The KPI and benchmark queries
    work from this rollup, so master is read once for all of them.
    """
    return master.where(F.col("date").isNotNull()).groupBy("date", "state").agg(
        F.sum("sales_amount").alias("_units"),
        F.sum("revenue").alias("_revenue"),
        F.sum("ev_penetration_rate").alias("_pen_sum"),
        F.count("ev_penetration_rate").alias("_pen_n"),
        F.max("total_stations").alias("_st"),
    )


def _with_periods(rollup: DataFrame) -> DataFrame:
    """Adds ``_L`` (latest date) and ``_P`` (greatest date <= _L - 12 months).

    The windows span the whole rollup, one row per (date, state) pair, so
    the KPI plan stays a single chain over one read of master instead of
    several branches that would each rebuild it.
    """
    whole = Window.partitionBy()
    with_l = rollup.withColumn("_L", F.max("date").over(whole))
    anchor = F.when(F.col("date") <= F.add_months(F.col("_L"), -12), F.col("date"))
    return with_l.withColumn("_P", F.max(anchor).over(whole))


def market_kpis(master: DataFrame) -> DataFrame:
    r = _with_periods(date_state_rollup(master))
    at_l = F.col("date") == F.col("_L")
    state_at_l = at_l & F.col("state").isNotNull()
    agg = r.agg(
        F.max("_L").alias("_latest"),
        F.sum(F.when(at_l, F.col("_units"))).alias("total_sales"),
        F.sum(F.when(at_l, F.col("_revenue"))).alias("total_revenue"),
        F.sum(F.when(F.col("date") == F.col("_P"), F.col("_units"))).alias("_prev_units"),
        F.avg(F.when(state_at_l, F.try_divide("_pen_sum", "_pen_n"))).alias("_m"),
        F.sum(F.when(state_at_l, F.col("_st"))).alias("_stations"),
    ).where(F.col("_latest").isNotNull())
    return agg.select(*_kpi_columns())


def _kpi_columns() -> list[Column]:
    """The KPI columns from a period's total_sales, total_revenue, _prev_units, _m and _stations."""
    yoy = F.when(
        F.col("_prev_units").isNull() | (F.col("_prev_units") <= 0), F.lit(0.0)
    ).otherwise((F.col("total_sales") - F.col("_prev_units")) / F.col("_prev_units") * F.lit(100.0))
    infra = F.when(F.col("total_sales") <= 0, F.lit(0.0)).otherwise(
        F.least(
            F.coalesce(F.col("_stations").cast("double"), F.lit(0.0)) / (F.col("total_sales") / F.lit(1000.0)),
            F.lit(250.0),
        )
    )
    return [
        F.col("total_sales").cast("double").alias("total_sales"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
        round_half_even(yoy, 2).alias("yoy_growth"),
        round_half_even(F.col("_m") * F.lit(100.0), 2).alias("avg_penetration"),
        round_half_even(infra, 2).alias("infrastructure_score"),
        F.when(F.col("_m") > F.lit(MATURITY_THRESHOLD), F.lit(MATURE_LABEL))
        .otherwise(F.lit(EARLY_LABEL))
        .alias("market_maturity"),
    ]


def kpis_by_month(master: DataFrame) -> DataFrame:
    """The market KPIs of every calendar month with dated rows, one row per ``report_month``.

    A month is compared with the latest month with rows that lies twelve
    or more months before it.  The window runs over one row per month.
    """
    states = date_state_rollup(master.withColumn("date", month_start("date")))
    named = F.col("state").isNotNull()
    months = states.groupBy(F.col("date").alias("report_month")).agg(
        F.sum("_units").alias("total_sales"),
        F.sum("_revenue").alias("total_revenue"),
        F.avg(F.when(named, F.try_divide("_pen_sum", "_pen_n"))).alias("_m"),
        F.sum(F.when(named, F.col("_st"))).alias("_stations"),
    )
    number = F.year("report_month") * 12 + F.month("report_month")
    year_ago = Window.orderBy(number).rangeBetween(Window.unboundedPreceding, -12)
    return months.withColumn("_prev_units", F.last("total_sales").over(year_ago)).select("report_month", *_kpi_columns())


def benchmark_states(master: DataFrame) -> DataFrame:
    r = _with_periods(date_state_rollup(master))
    per_state = r.where((F.col("date") == F.col("_L")) & F.col("state").isNotNull()).select(
        "state", F.try_divide("_pen_sum", "_pen_n").alias("ev_penetration_rate")
    )
    n = F.avg("ev_penetration_rate").over(Window.partitionBy())
    return per_state.select(
        "state",
        "ev_penetration_rate",
        ((F.col("ev_penetration_rate") - n) / F.greatest(n, F.lit(1e-9)) * F.lit(100.0)).alias("vs_national_avg"),
    )


def segment_mix(master: DataFrame) -> DataFrame:
    latest = at_latest(master)
    agg = latest.agg(
        F.coalesce(F.sum(F.when(F.col("vehicle_segment").isNotNull(), F.col("sales_amount"))), F.lit(0.0)).alias("_d"),
        F.coalesce(F.sum(F.when(F.col("vehicle_segment") == "2W", F.col("sales_amount"))), F.lit(0.0)).alias("_2w"),
        F.coalesce(F.sum(F.when(F.col("vehicle_segment") == "4W", F.col("sales_amount"))), F.lit(0.0)).alias("_4w"),
    )
    d = F.when(F.col("_d") == 0, F.lit(1.0)).otherwise(F.col("_d"))
    return agg.crossJoin(F.broadcast(latest_date(master))).select(
        round_half_even(F.col("_2w") / d, 3).alias("two_wheeler_share"),
        round_half_even(F.col("_4w") / d, 3).alias("four_wheeler_share"),
    )


def scenario_projection(master: DataFrame, multipliers: Sequence[float] = (1.2,)) -> DataFrame:
    base = at_latest(master).agg(F.sum("sales_amount").cast("double").alias("base_sales"))
    mult = F.explode(F.array(*[F.lit(float(m)) for m in multipliers])).alias("multiplier")
    return base.select(mult, "base_sales").select(
        "multiplier", "base_sales", (F.col("base_sales") * F.col("multiplier")).alias("projected_sales")
    )


def kpi_alerts(kpis: DataFrame, yoy_floor: float = 5.0, infra_floor: float = 2.0, keep: Sequence[str] = ()) -> DataFrame:
    """CRITICAL when yoy_growth < 5, WARNING when infrastructure_score < 2; ``keep`` names columns to carry along."""
    candidates = F.array(
        F.struct(
            F.lit("CRITICAL").alias("level"),
            F.lit("yoy_growth").alias("metric"),
            F.col("yoy_growth").alias("value"),
            F.format_string("Year-over-year growth %.2f%% is below %.1f%%", F.col("yoy_growth"), F.lit(yoy_floor))
            .alias("message"),
            (F.col("yoy_growth") < F.lit(yoy_floor)).alias("_fire"),
        ),
        F.struct(
            F.lit("WARNING").alias("level"),
            F.lit("infrastructure_score").alias("metric"),
            F.col("infrastructure_score").alias("value"),
            F.format_string(
                "Infrastructure score %.2f is below %.1f", F.col("infrastructure_score"), F.lit(infra_floor)
            ).alias("message"),
            (F.col("infrastructure_score") < F.lit(infra_floor)).alias("_fire"),
        ),
    )
    return (
        kpis.select(*keep, F.inline(F.filter(candidates, lambda a: F.coalesce(a["_fire"], F.lit(False)))))
        .select(*keep, "level", "metric", "value", "message", F.lit("UNREAD").alias("status"))
    )


def top_benchmark_states(benchmarks: DataFrame, k: int = 3) -> DataFrame:
    """One row: ``top_states``, states by vs_national_avg (NULLs last, ties by name).

    With exactly two states the second repeats; with fewer the list is
    empty.  Works on one row per state.
    """
    order = Window.orderBy(F.col("vs_national_avg").desc_nulls_last(), F.col("state").asc())
    ranked = benchmarks.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= k)
    agg = ranked.agg(
        F.array_sort(F.collect_list(F.struct("_pos", "state"))).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    names = F.transform(F.col("_s"), lambda x: x["state"])
    top = (
        F.when(F.col("_n") >= 3, names)
        .when(F.col("_n") == 2, F.array(names[0], names[1], names[1]))
        .otherwise(F.array().cast("array<string>"))
    )
    return agg.select(top.alias("top_states"))


def executive_summary(kpis: DataFrame, benchmarks: DataFrame) -> DataFrame:
    top = top_benchmark_states(benchmarks)
    y, s = F.col("yoy_growth"), F.col("infrastructure_score")
    pace = F.when(y >= 12, "fast").when(y >= 4, "moderate").otherwise("slow")
    charger = F.when(s >= 35, "dense").when(s >= 12, "adequate").otherwise("thin")
    rows = kpis.crossJoin(F.broadcast(top))
    text = F.when(
        F.size("top_states") == 0,
        F.lit("Not enough states reported at the latest date to name leaders."),
    ).otherwise(
        F.format_string(
            "Sales are growing at a %s pace (%.2f%% year over year); charging coverage is %s "
            "(score %.2f). Mean penetration is %s and revenue is %.2f billion. Leading states: %s.",
            pace, y, charger, s,
            F.coalesce(F.format_string("%.2f%%", F.col("avg_penetration")), F.lit("not reported")),
            F.col("total_revenue") / F.lit(1e9),
            F.array_join("top_states", ", "),
        )
    )
    return rows.select(
        pace.alias("pace_band"),
        charger.alias("charger_band"),
        F.col("avg_penetration").alias("avg_penetration"),
        (F.col("total_revenue") / F.lit(1e9)).alias("revenue_billion"),
        "top_states",
        text.alias("summary"),
    )


def headline_totals(master: DataFrame) -> DataFrame:
    return master.agg(
        F.sum("sales_amount").cast("double").alias("total_sales"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        (F.avg("ev_penetration_rate") * F.lit(100.0)).alias("avg_penetration_pct"),
    )


def table_freshness(spark: SparkSession, dated: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Latest business date of each table and its age in days at ``as_of``.

    ``dated`` maps a table name to a one-column DataFrame of its dates.
    ``as_of`` is a date; None means today.
    """
    ref = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    parts = [
        df.agg(F.max(df.columns[0]).cast("date").alias("latest_date")).select(
            F.lit(name).alias("table_name"), "latest_date"
        )
        for name, df in dated.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "latest_date", F.datediff(ref, F.col("latest_date")).cast("int").alias("age_days"))
