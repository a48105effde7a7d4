"""Analysis features appended to master rows.

These columns feed the state, pricing, infrastructure and correlation
studies:

* price_min / price_max: the two halves of the price range when both
  parse, otherwise the row price; price_avg is the row price;
* month_year: first day of the row's month;
* stations_per_1000_ev: the row's state stations per thousand units the
  state sold over all its master rows;
* ev_density: units per thousand residents;
* market_potential_score: unsaturated share x population x income / 1e9;
* utilization_rate: mean utilization of the state's charging sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.expressions import month_start, range_bounds, safe_div

FEATURE_COLUMNS = [
    "month_year", "price_min", "price_max", "price_avg", "stations_per_1000_ev",
    "ev_density", "market_potential_score", "utilization_rate",
]


def state_units(master: DataFrame) -> DataFrame:
    """Units per state over all master rows (one row per state)."""
    return (
        master.where(F.col("state").isNotNull())
        .groupBy(F.col("state").alias("_u_state"))
        .agg(F.sum("sales_amount").alias("_state_units"))
    )


def state_utilization(charging: DataFrame) -> DataFrame:
    """Mean non-NULL utilization per exact state of the charging sites."""
    return (
        charging.where(F.col("state").isNotNull())
        .groupBy(F.col("state").alias("_z_state"))
        .agg(F.avg("utilization_rate").alias("utilization_rate"))
    )


def analysis_features(master: DataFrame, silver_charging: DataFrame) -> DataFrame:
    """Master rows with FEATURE_COLUMNS; the tables of one row per state are broadcast.

    Of a master with fewer columns, only the features that can be made from them.
    """
    has = set(master.columns)
    low, high, _ = range_bounds("price_range")
    units = {"state", "total_stations", "sales_amount"}
    made = {
        "month_year": ({"date"}, month_start("date")),
        "price_min": ({"price_range", "price"}, F.coalesce(low, F.col("price"))),
        "price_max": ({"price_range", "price"}, F.coalesce(high, F.col("price"))),
        "price_avg": ({"price"}, F.col("price")),
        "stations_per_1000_ev": (units, safe_div("total_stations", "_state_units") * F.lit(1000.0)),
        "ev_density": ({"sales_amount", "total_population"}, safe_div("sales_amount", "total_population") * F.lit(1000.0)),
        "market_potential_score": (
            {"ev_penetration_rate", "total_population", "gdp_per_capita"},
            (F.lit(1.0) - F.col("ev_penetration_rate"))
            * F.col("total_population").cast("double")
            * F.col("gdp_per_capita").cast("double")
            / F.lit(1e9),
        ),
        "utilization_rate": ({"state"}, F.col("utilization_rate")),
    }
    rows = master
    if units <= has:
        rows = rows.join(F.broadcast(state_units(master)), F.col("state") == F.col("_u_state"), "left")
    rows = rows.join(F.broadcast(state_utilization(silver_charging)), F.col("state") == F.col("_z_state"), "left")
    return rows.select(*master.columns, *[made[c][1].alias(c) for c in FEATURE_COLUMNS if made[c][0] <= has])
