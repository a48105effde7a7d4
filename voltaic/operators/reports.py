"""Leaderboards, named leaders, overview records and drill-downs.

Top-k cuts use a total order (metric, then name) so results never depend
on partitioning; Spark plans ``orderBy().limit()`` as a per-task top-k
followed by a merge, never a full sort.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.expressions import percent_text, round_half_even
from voltaic.operators.studies import with_share_of_total


def arg_max(name: str, metric: str):
    """Aggregate: ``name`` of the largest non-NULL ``metric``, ties to the smallest name."""
    m = F.col(metric)
    return F.min_by(F.col(name), F.when(m.isNotNull() & F.col(name).isNotNull(), F.struct(-m, F.col(name))))


def arg_min(name: str, metric: str):
    m = F.col(metric)
    return F.min_by(F.col(name), F.when(m.isNotNull() & F.col(name).isNotNull(), F.struct(m, F.col(name))))


def state_leaderboard(state_perf: DataFrame, k: int = 10) -> DataFrame:
    return (
        state_perf.orderBy(F.col("sales_amount").desc_nulls_last(), F.col("state").asc())
        .limit(k)
        .select(
            "state", "sales_amount", "revenue",
            round_half_even(F.col("ev_penetration_rate") * F.lit(100.0), 2).alias("penetration_pct"),
            "rank",
        )
    )


def manufacturer_leaderboard(maker_perf: DataFrame, k: int = 15) -> DataFrame:
    shared = with_share_of_total(maker_perf, "sales_amount", "share_pct", digits=1)
    return (
        shared.orderBy(F.col("sales_amount").desc_nulls_last(), F.col("manufacturer").asc())
        .limit(k)
        .select("manufacturer", "sales_amount", "revenue", "share_pct")
    )


def top_states_by_metric(state_perf: DataFrame, k: int = 5,
                         metrics: tuple[str, ...] = ("sales_amount", "revenue", "ev_penetration_rate")) -> DataFrame:
    long = state_perf.select(
        "state",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])),
    ).where(F.col("value").isNotNull())
    w = Window.partitionBy("metric").orderBy(F.col("value").desc(), F.col("state").asc())
    return (
        long.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("metric", "position", "state", "value")
    )


def market_leaders(landscape: DataFrame, ranking: DataFrame) -> DataFrame:
    titles = [
        ("market_leader", "total_sales"),
        ("premium_brand", "avg_price"),
        ("best_battery", "avg_battery"),
        ("widest_reach", "states_present"),
        ("tech_leader", "tech_leadership"),
    ]
    aggs = []
    for i, (_, metric) in enumerate(titles):
        aggs += [
            arg_max("manufacturer", metric).alias(f"_w{i}"),
            F.max(F.col(metric).cast("double")).alias(f"_v{i}"),
        ]
    best = landscape.agg(*aggs)
    cheapest = ranking.agg(
        arg_min("manufacturer", "avg_price_per_kwh").alias("_wc"), F.min("avg_price_per_kwh").alias("_vc")
    )
    entries = [
        F.struct(F.lit(t).alias("title"), F.col(f"_w{i}").alias("manufacturer"), F.col(f"_v{i}").alias("value"))
        for i, (t, _) in enumerate(titles)
    ] + [F.struct(F.lit("lowest_price_per_kwh").alias("title"), F.col("_wc").alias("manufacturer"), F.col("_vc").alias("value"))]
    return (
        best.crossJoin(cheapest)
        .select(F.inline(F.array(*entries)))
        .where(F.col("manufacturer").isNotNull())
    )


def study_leaders(pricing: DataFrame, impact: DataFrame, opportunity: DataFrame, growth: DataFrame, gap: DataFrame) -> DataFrame:
    """The best-value vehicle and the leading state of each study: title, name, value.

    NULL values are skipped; ties go to the smallest name.
    """
    def best(df: DataFrame, title: str, metric: str, name: Column, ties: list[str]) -> DataFrame:
        first = F.min_by(F.struct(name.alias("name"), F.col(metric).cast("double").alias("value")), F.struct(-F.col(metric), *ties))
        return df.where(F.col(metric).isNotNull()).agg(first.alias("_b")).where("_b is not null").select(F.lit(title).alias("title"), "_b.*")

    state = lambda df, title, metric: best(df, title, metric, F.col("state"), ["state"])
    vehicle = F.concat_ws(" ", "manufacturer", "vehicle_type")
    return (
        best(pricing, "best_value", "value_score", vehicle, ["manufacturer", "vehicle_category", "vehicle_type"])
        .union(state(impact, "best_infrastructure", "infrastructure_score"))
        .union(state(impact, "most_efficient", "station_efficiency"))
        .union(state(opportunity, "top_opportunity", "opportunity_score"))
        .union(state(growth, "highest_growth", "growth_potential"))
        .union(state(gap, "biggest_gap", "infrastructure_gap"))
    )


def state_scorecard(state_perf: DataFrame, infra: DataFrame, cagr: DataFrame) -> DataFrame:
    st = infra.select(F.col("state").alias("_i_state"), F.col("total_stations").alias("_st"))
    cg = cagr.select(F.col("state").alias("_c_state"), F.col("cagr").alias("_cagr"))
    return (
        state_perf.join(st, F.col("state") == F.col("_i_state"), "left")
        .join(cg, F.col("state") == F.col("_c_state"), "left")
        .select(
            "state", "sales_amount",
            F.coalesce(F.col("_st"), F.lit(0)).cast("long").alias("total_stations"),
            "rank",
            F.coalesce(F.col("_cagr"), F.lit(0.0)).alias("cagr"),
        )
    )


def category_mix_top_states(master: DataFrame, infra: DataFrame, k: int = 8) -> DataFrame:
    top = (
        infra.where(F.col("total_stations").isNotNull())
        .orderBy(F.col("total_stations").desc(), F.col("state").asc())
        .limit(k)
        .select(F.col("state").alias("_t_state"))
    )
    return (
        master.where(F.col("vehicle_category").isNotNull())
        .join(F.broadcast(top), F.col("state") == F.col("_t_state"), "left_semi")
        .groupBy("state", "vehicle_category")
        .agg(F.sum("sales_amount").cast("double").alias("sales_amount"))
    )


def state_sales_slice(master: DataFrame, state: str, start: _dt.date, end: _dt.date) -> DataFrame:
    return master.where(
        (F.col("state") == F.lit(state))
        & (F.col("date") >= F.lit(start))
        & (F.col("date") <= F.lit(end))
    ).select("sale_id", "date", "manufacturer", "vehicle_segment", "sales_amount", "price", "revenue")


def sales_anomalies(master: DataFrame) -> DataFrame:
    """Per state: the last line's units (by landing order) against the mean line."""
    agg = (
        master.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.max_by(F.col("sales_amount"), F.struct("landed_at", "source_file", "line_no")).alias("last_sales"),
            F.avg("sales_amount").alias("mean_sales"),
        )
    )
    flag = (
        F.when(F.col("last_sales") > F.lit(2.0) * F.col("mean_sales"), F.lit("high"))
        .when(F.col("last_sales") < F.lit(0.5) * F.col("mean_sales"), F.lit("soft"))
    )
    return agg.withColumn("anomaly", flag)


def market_overview(master: DataFrame, market: DataFrame, charging: DataFrame) -> DataFrame:
    m = master.agg(
        F.sum("sales_amount").cast("double").alias("total_sales"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.count_distinct("state").cast("long").alias("n_states"),
        F.count_distinct("manufacturer").cast("long").alias("n_manufacturers"),
    )
    k = market.agg(F.avg("ev_penetration_rate").alias("avg_penetration"))
    c = charging.agg(
        F.sum("total_stations").cast("long").alias("total_stations"), F.avg("utilization_rate").alias("avg_utilization")
    )
    return m.crossJoin(k).crossJoin(c).select(
        "total_sales", "total_revenue",
        F.try_divide(F.col("total_revenue"), F.col("total_sales")).alias("avg_price"),
        "n_states", "n_manufacturers", "avg_penetration", "total_stations", "avg_utilization",
    )


def overview_report(overview: DataFrame, state_perf: DataFrame, maker_perf: DataFrame,
                    growth: DataFrame, state_prof: DataFrame) -> DataFrame:
    top_state = state_perf.agg(arg_max("state", "sales_amount").alias("top_state"))
    top_maker = maker_perf.agg(arg_max("manufacturer", "sales_amount").alias("top_manufacturer"))
    prof = state_prof.agg(
        arg_max("state", "ev_penetration_rate").alias("highest_penetration_state"),
        arg_max("state", "stations_per_1000_ev").alias("best_served_state"),
    )
    row = overview.crossJoin(top_state).crossJoin(top_maker).crossJoin(growth).crossJoin(prof)
    return row.select(
        "total_sales", "total_revenue", "top_state", "top_manufacturer", "avg_monthly_growth",
        F.col("peak_sales_month").cast("date").alias("peak_sales_month"), "highest_penetration_state",
        "total_stations", "avg_utilization", "best_served_state",
    )


def state_report(state_perf: DataFrame) -> DataFrame:
    """The state mart scaled for a report: thousands, crores, billions, percent text."""
    return state_perf.select(
        "state",
        (F.col("sales_amount") / F.lit(1e3)).alias("units_thousands"),
        (F.col("revenue") / F.lit(1e7)).alias("revenue_crore"),
        (F.col("revenue") / F.lit(1e9)).alias("revenue_billion"),
        percent_text("ev_penetration_rate", 2).alias("penetration_pct"),
        "rank",
    )



def top_names(df: DataFrame, name: str, metric: str, k: int | None, ascending: bool = False) -> DataFrame:
    """One row: the ``k`` names (None: all) with the largest (or smallest) non-NULL metric, in order.

    Works on one row per name (states, makers); ties go to the smaller name.
    """
    order = F.col(metric).asc() if ascending else F.col(metric).desc()
    w = Window.orderBy(order, F.col(name).asc())
    ranked = df.where(F.col(metric).isNotNull()).withColumn("_pos", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("_pos") <= k)
    agg = ranked.agg(F.array_sort(F.collect_list(F.struct("_pos", F.col(name).alias("_n")))).alias("_s"))
    return agg.select(F.transform(F.coalesce(F.col("_s"), F.array()), lambda x: x["_n"]).alias("names"))


def strategy_report(overview: DataFrame, state_perf: DataFrame, segments: DataFrame, leaders: DataFrame,
                    landscape: DataFrame, pricing: DataFrame, incentive: DataFrame, underserved: DataFrame,
                    opportunity: DataFrame, growth: DataFrame, gap: DataFrame, tiers: DataFrame, study_winners: DataFrame) -> DataFrame:
    """One nested record in six parts: overview, competition, pricing,
    infrastructure, opportunity and templated recommendations.

    ``tiers`` holds the mean price overall and per tier, ``study_winners``
    the titles of ``study_leaders``.
    """
    seg_counts = segments.groupBy("segment_name").agg(F.count(F.lit(1)).alias("n")).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("segment_name", "n")))).alias("segment_counts")
    )
    top3 = top_names(state_perf, "state", "sales_amount", 3).withColumnRenamed("names", "top_states")
    part_overview = overview.crossJoin(seg_counts).crossJoin(top3).select(
        F.struct("total_sales", "total_revenue", "n_states", "n_manufacturers", "segment_counts", "top_states")
        .alias("overview")
    )
    titles = leaders.agg(F.map_from_entries(F.collect_list(F.struct("title", "manufacturer"))).alias("leaders"))
    positions = landscape.where(F.col("price_position").isNotNull()).groupBy("price_position").agg(
        F.count(F.lit(1)).alias("n")
    ).agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("price_position", "n")))).alias("price_positions"))
    leader_share = landscape.agg(arg_max("unit_share_pct", "total_sales").alias("leader_share_pct"))
    part_competition = titles.crossJoin(positions).crossJoin(leader_share).select(
        F.struct("leaders", "leader_share_pct", "price_positions").alias("competition"))
    winner = lambda title, name: study_winners.agg(F.max(F.when(F.col("title") == title, F.col("name"))).alias(name))
    tier_prices = tiers.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("tier", "avg_price")))).alias("tier_prices"))
    part_pricing = pricing.crossJoin(tier_prices).crossJoin(winner("best_value", "best_value")).select(
        F.struct(*pricing.columns, "tier_prices", "best_value").alias("pricing"))
    under = top_names(underserved, "state", "stations_per_1000_ev", None, ascending=True).withColumnRenamed(
        "names", "underserved_states"
    )
    network = overview.select("total_stations", "avg_utilization")
    part_infra = incentive.crossJoin(under).crossJoin(network).crossJoin(winner("best_infrastructure", "best_equipped_state")).select(
        F.struct("total_stations", "avg_utilization", "best_equipped_state", "with_incentive", "without_incentive", "uplift", "underserved_states")
        .alias("infrastructure")
    )
    part_opportunity = (
        top_names(opportunity, "state", "opportunity_score", 5).withColumnRenamed("names", "top_opportunity")
        .crossJoin(top_names(growth, "state", "growth_potential", 3).withColumnRenamed("names", "top_growth"))
        .crossJoin(top_names(gap, "state", "infrastructure_gap", 3).withColumnRenamed("names", "biggest_gaps"))
        .select(F.struct("top_opportunity", "top_growth", "biggest_gaps").alias("opportunity"))
    )
    row = (
        part_overview.crossJoin(part_competition).crossJoin(part_pricing)
        .crossJoin(part_infra).crossJoin(part_opportunity)
    )
    recs = F.array(
        F.format_string("Prioritise %s: the strongest combined opportunity.",
                        F.coalesce(F.array_join(F.slice("opportunity.top_opportunity", 1, 3), ", "), F.lit("none"))),
        F.format_string("Expand charging in %d under-served states.", F.size("infrastructure.underserved_states")),
        F.format_string("Lead with %s products; the best-selling category.",
                        F.coalesce(F.col("pricing.top_category"), F.lit("no"))),
        F.format_string("Incentives lift mean penetration by %s points.",
                        F.coalesce(F.format_string("%.4f", F.col("infrastructure.uplift")), F.lit("an unknown number of"))),
    )
    return row.withColumn("recommendations", recs)
