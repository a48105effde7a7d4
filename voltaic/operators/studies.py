"""Market studies: profiles, pricing, infrastructure, opportunity, correlation.

Inputs are master rows (``features`` = master plus the analysis feature
columns).  Each study first aggregates to one row per state, maker or
product group; anything that compares groups (z-scores, bins, shares)
then works on those few rows through a broadcast one-row aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.expressions import safe_div
from voltaic.operators.percentiles import exact_percentiles

# ---------------------------------------------------------------- profiles


def state_profile(features: DataFrame) -> DataFrame:
    return (
        features.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.sum("sales_amount").cast("double").alias("sales_amount"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.avg("ev_penetration_rate").alias("ev_penetration_rate"),
            F.avg("gdp_per_capita").alias("gdp_per_capita"),
            F.avg("total_stations").alias("total_stations"),
            F.avg("stations_per_1000_ev").alias("stations_per_1000_ev"),
            F.avg("ev_density").alias("ev_density"),
            F.avg("price_avg").alias("price_avg"),
        )
    )


def with_share_of_total(df: DataFrame, value: str, out: str, digits: int | None = None) -> DataFrame:
    """value / (sum of value over all rows) * 100, NULL when the sum is 0.

    ``df`` holds aggregated rows (one per maker or state); the total is a
    window over them, so the plan does not branch back into its input.
    """
    total = F.sum(value).over(Window.partitionBy())
    share = F.try_divide(F.col(value).cast("double"), total.cast("double")) * F.lit(100.0)
    if digits is not None:
        share = F.rint(share * F.lit(10.0**digits)) / F.lit(10.0**digits)
    return df.withColumn(out, share)


def manufacturer_profile(master: DataFrame) -> DataFrame:
    agg = (
        master.where(F.col("manufacturer").isNotNull())
        .groupBy("manufacturer")
        .agg(
            F.sum("sales_amount").cast("double").alias("total_sales"),
            F.sum("revenue").cast("double").alias("total_revenue"),
            F.avg("price").alias("avg_price"),
            F.avg("battery_capacity").alias("avg_battery"),
            F.avg("charging_time").alias("avg_charging_time"),
            F.avg("market_share").alias("avg_market_share"),
            F.count_distinct("state").cast("long").alias("states_present"),
        )
    )
    return with_share_of_total(agg, "total_sales", "unit_share_pct")


def category_profile(master: DataFrame) -> DataFrame:
    return (
        master.where(F.col("vehicle_category").isNotNull() & F.col("vehicle_type").isNotNull())
        .groupBy("vehicle_category", "vehicle_type")
        .agg(
            F.sum("sales_amount").cast("double").alias("sales_amount"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.avg("price").alias("avg_price"),
            F.avg("battery_capacity").alias("avg_battery"),
            F.avg("charging_time").alias("avg_charging_time"),
        )
    )


def category_rollup(profile: DataFrame) -> DataFrame:
    """Units per category; per type, the unweighted mean of group mean prices."""
    cats = profile.groupBy(F.col("vehicle_category").alias("name")).agg(
        F.sum("sales_amount").alias("sales_amount")
    ).select(F.lit("category").alias("level"), "name", "sales_amount", F.lit(None).cast("double").alias("mean_group_price"))
    types = profile.groupBy(F.col("vehicle_type").alias("name")).agg(
        F.avg("avg_price").alias("mean_group_price")
    ).select(F.lit("type").alias("level"), "name", F.lit(None).cast("double").alias("sales_amount"), "mean_group_price")
    return cats.unionByName(types)


def quartiles(df: DataFrame, by: str, value: str, suffix: str) -> DataFrame:
    """Count, min, interpolated quartiles and max of ``value`` per ``by``."""
    rows = df.select(by, F.col(value).cast("double").alias("value")).where(F.col(by).isNotNull() & F.col("value").isNotNull())
    ends = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    return ends.join(exact_percentiles(rows, by), by).select(
        by, "n",
        F.col("_lo").alias(f"min_{suffix}"),
        F.col("q")[0].alias(f"q1_{suffix}"),
        F.col("q")[1].alias(f"median_{suffix}"),
        F.col("q")[2].alias(f"q3_{suffix}"),
        F.col("_hi").alias(f"max_{suffix}"),
    )


# ------------------------------------------------------------- competition


def price_position(avg_price: Column, lo: Column, hi: Column) -> Column:
    """Three equal-width bins closed on the right, lowest price included."""
    w = (hi - lo) / F.lit(3.0)
    return (
        F.when(avg_price.isNull(), F.lit(None).cast("string"))
        .when(hi == lo, F.lit("Mid-Range"))
        .when(avg_price <= lo + w, F.lit("Economy"))
        .when(avg_price <= lo + F.lit(2.0) * w, F.lit("Mid-Range"))
        .otherwise(F.lit("Premium"))
    )


def competitive_landscape(profile: DataFrame) -> DataFrame:
    whole = Window.partitionBy()
    return profile.select(
        *profile.columns,
        safe_div("avg_battery", "avg_charging_time").alias("tech_leadership"),
        price_position(
            F.col("avg_price"), F.min("avg_price").over(whole), F.max("avg_price").over(whole)
        ).alias("price_position"),
    )


def pricing_analysis(features: DataFrame) -> DataFrame:
    keys = ["manufacturer", "vehicle_category", "vehicle_type"]
    base = features
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    agg = base.groupBy(*keys).agg(
        F.sum("sales_amount").cast("double").alias("total_sales"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.avg("price_avg").alias("avg_price"),
        F.avg("price_min").alias("min_price"),
        F.avg("price_max").alias("max_price"),
        F.avg("battery_capacity").alias("avg_battery"),
        F.avg("market_share").alias("avg_market_share"),
    )
    return agg.select(
        *agg.columns,
        (F.col("max_price") - F.col("min_price")).alias("price_range_width"),
        safe_div("avg_price", "avg_battery").alias("price_per_kwh"),
        (safe_div("avg_battery", "avg_price") * F.lit(1000.0)).alias("value_score"),
    )


def price_per_kwh_ranking(pricing: DataFrame) -> DataFrame:
    per = (
        pricing.where(F.col("price_per_kwh").isNotNull())
        .groupBy("manufacturer")
        .agg(F.avg("price_per_kwh").alias("avg_price_per_kwh"))
    )
    order = Window.orderBy(F.col("avg_price_per_kwh").asc(), F.col("manufacturer").asc())
    return per.withColumn("position", F.row_number().over(order).cast("int"))


def pricing_summary(pricing: DataFrame) -> DataFrame:
    best = F.min_by(
        F.col("vehicle_category"),
        F.when(
            F.col("total_sales").isNotNull(),
            F.struct(-F.col("total_sales"), F.col("manufacturer"), F.col("vehicle_category"), F.col("vehicle_type")),
        ),
    )
    return pricing.agg(
        F.avg("price_range_width").alias("avg_range_width"),
        F.avg("price_per_kwh").alias("avg_price_per_kwh"),
        F.min("value_score").alias("min_value_score"),
        F.max("value_score").alias("max_value_score"),
        best.alias("top_category"),
    )


PRICE_TIERS = [("all", None, None), ("budget", None, 40000.0), ("mid", 40000.0, 70000.0), ("premium", 70000.0, None)]


def price_tiers(master: DataFrame) -> DataFrame:
    """Row count and mean price overall and per price tier (one scan)."""
    p = F.col("price")
    aggs, entries = [], []
    for i, (name, lo, hi) in enumerate(PRICE_TIERS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (p >= F.lit(lo))
        if hi is not None:
            cond = cond & (p < F.lit(hi))
        aggs += [F.count_if(cond).alias(f"_n{i}"), F.avg(F.when(cond, p)).alias(f"_a{i}")]
        entries.append(
            F.struct(F.lit(name).alias("tier"), F.col(f"_n{i}").cast("long").alias("row_count"), F.col(f"_a{i}").alias("avg_price"))
        )
    return master.agg(*aggs).select(F.inline(F.array(*entries)))


# ---------------------------------------------------------- infrastructure


def modal_value(c: str) -> Column:
    """Most frequent non-NULL value, smallest on ties, 0 when none."""
    return F.coalesce(F.mode(F.col(c), True), F.lit(0)).cast("long")


def infrastructure_impact(features: DataFrame) -> DataFrame:
    agg = (
        features.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.sum("sales_amount").cast("double").alias("sales_amount"),
            F.avg("ev_penetration_rate").alias("ev_penetration_rate"),
            F.avg("total_stations").alias("total_stations"),
            F.avg("stations_per_1000_ev").alias("stations_per_1000_ev"),
            F.avg("utilization_rate").alias("utilization_rate"),
            F.avg("gdp_per_capita").alias("gdp_per_capita"),
            modal_value("incentives_available").alias("incentive_mode"),
        )
    )
    return agg.select(
        *agg.columns,
        safe_div("sales_amount", "total_stations").alias("station_efficiency"),
        (
            F.col("stations_per_1000_ev") * F.col("utilization_rate") * (F.lit(1.0) + F.col("incentive_mode"))
        ).alias("infrastructure_score"),
    )


def incentive_impact(impact: DataFrame) -> DataFrame:
    r = F.col("ev_penetration_rate")
    return impact.agg(
        F.avg(F.when(F.col("incentive_mode") == 1, r)).alias("with_incentive"),
        F.avg(F.when(F.col("incentive_mode") == 0, r)).alias("without_incentive"),
    ).withColumn("uplift", F.col("with_incentive") - F.col("without_incentive"))


def underserved_states(impact: DataFrame, threshold: float = 1.0) -> DataFrame:
    spe = F.col("stations_per_1000_ev")
    return (
        impact.select("state", "stations_per_1000_ev", F.avg(spe).over(Window.partitionBy()).alias("target"))
        .where(spe.isNotNull() & (spe < F.lit(threshold)))
    )


def growth_potential(features: DataFrame) -> DataFrame:
    agg = (
        features.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.avg("ev_penetration_rate").alias("market_saturation"),
            F.avg("gdp_per_capita").alias("gdp_per_capita"),
            F.avg("gasoline_price").alias("gasoline_price"),
            modal_value("incentives_available").alias("incentive_mode"),
            F.avg("market_potential_score").alias("market_potential_score"),
        )
    )
    gp = (
        (F.lit(1.0) - F.col("market_saturation"))
        * F.col("gdp_per_capita")
        / F.lit(1000.0)
        * (F.lit(1.0) + F.col("incentive_mode"))
        * F.col("gasoline_price")
    )
    return agg.withColumn("growth_potential", gp)


def infrastructure_gap(master: DataFrame, target: float = 2.0) -> DataFrame:
    agg = (
        master.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.avg("total_stations").alias("total_stations"), F.sum("sales_amount").cast("double").alias("sales_amount"))
    )
    st, units = F.col("total_stations"), F.col("sales_amount")
    gap = (
        F.when(st.isNull() | units.isNull(), F.lit(None).cast("double"))
        .when(units == 0, F.when(st > 0, F.lit(0.0)))
        .otherwise(
            F.when(F.lit(target) - st / units * F.lit(1000.0) < 0, F.lit(0.0)).otherwise(
                F.lit(target) - st / units * F.lit(1000.0)
            )
        )
    )
    return agg.withColumn("infrastructure_gap", gap)


def zscore_columns(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Adds population z-scores: {output: input}; 0 when the deviation is 0.

    For aggregated rows (one per state): mean and deviation are windows
    over all rows.
    """
    whole = Window.partitionBy()
    out = df
    for name, src in cols.items():
        mu, sd = F.avg(src).over(whole), F.stddev_pop(src).over(whole)
        z = F.when(F.col(src).isNull(), F.lit(None).cast("double")).when(sd == 0, F.lit(0.0)).otherwise(
            (F.col(src) - mu) / sd
        )
        out = out.withColumn(name, z)
    return out


def opportunity_score(growth: DataFrame, gap: DataFrame) -> DataFrame:
    joined = growth.join(gap.select("state", "infrastructure_gap"), "state", "left")
    z = zscore_columns(
        joined,
        {
            "z_growth": "growth_potential",
            "z_market": "market_potential_score",
            "z_gap": "infrastructure_gap",
            "z_gdp": "gdp_per_capita",
        },
    )
    return z.select(
        "state", "z_growth", "z_market", "z_gap", "z_gdp",
        (F.col("z_growth") + F.col("z_market") + F.col("z_gap") + F.col("z_gdp")).alias("opportunity_score"),
    )


# ------------------------------------------------------------- correlation

CORRELATION_COLUMNS = [
    "sales_amount", "revenue", "market_share", "battery_capacity", "price_avg", "ev_penetration_rate",
    "gdp_per_capita", "gasoline_price", "total_stations", "stations_per_1000_ev", "ev_density",
]


PAIR_SUMS = ["pair", "n", "x", "xx", "xy", "low", "high"]


def correlation_matrix(features: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows.

    Each task turns its rows, block by block, into sums per pair of
    columns with a few matrix products, and one small row per pair and
    task is shuffled.  Columns are shifted by their overall mean first,
    so that the sums lose no digits.  r is NULL with fewer than two rows
    or a constant side.
    """
    cols = cols or CORRELATION_COLUMNS
    k = len(cols)
    numbers = features.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = [m or 0.0 for m in numbers.agg(*[F.avg(c) for c in cols]).first()]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, low, high = np.zeros((4, k, k)), np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - means
            there = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            x, one = np.where(there, x, 0.0), there.astype(float)
            total += np.stack((one.T @ one, x.T @ one, np.square(x).T @ one, x.T @ x))
            for b in range(k):  # ends of each column where column b has a value
                both = there & there[:, b : b + 1]
                low[:, b] = np.minimum(low[:, b], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
                high[:, b] = np.maximum(high[:, b], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
        pair = np.arange(k * k, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(pair), *(pa.array(m.ravel()) for m in (*total, low, high))], PAIR_SUMS)

    found = numbers.mapInArrow(sums, "pair int, " + ", ".join(f"{c} double" for c in PAIR_SUMS[1:]))
    found = found.groupBy("pair").agg(*[F.sum(c).alias(c) for c in PAIR_SUMS[1:5]], F.min("low").alias("low"), F.max("high").alias("high"))
    found = found.withColumn("spread", F.col("xx") - F.try_divide(F.col("x") * F.col("x"), F.col("n")))
    names = features.sparkSession.createDataFrame([(i * k + j, j * k + i, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols)], "pair int, turned int, col_a string, col_b string")
    turned = found.select(F.col("pair").alias("turned"), F.col("x").alias("y"), F.col("spread").alias("y_spread"), (F.col("low") < F.col("high")).alias("y_varies"))
    joined = F.broadcast(names).join(found, "pair", "left").join(turned, "turned", "left")
    defined = (F.col("n") >= 2) & (F.col("low") < F.col("high")) & F.col("y_varies")
    r = F.try_divide(F.col("xy") - F.try_divide(F.col("x") * F.col("y"), F.col("n")), F.sqrt(F.col("spread") * F.col("y_spread")))
    return joined.select("col_a", "col_b", F.when(defined, F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0)).otherwise(r)).alias("r"))


def sales_drivers(matrix: DataFrame, threshold: float = 0.3, target: str = "sales_amount") -> DataFrame:
    rows = matrix.where(
        (F.col("col_a") == target) & (F.col("col_b") != target) & F.col("r").isNotNull() & (F.abs("r") > threshold)
    ).select(F.col("col_b").alias("feature"), "r")
    order = Window.orderBy(F.col("r").desc(), F.col("feature").asc())
    return rows.withColumn("position", F.row_number().over(order).cast("int"))
