"""Silver to gold: the full-grain master table and the three marts.

The master table puts on every silver sales row its numeric price and
revenue, the market measures of its (state, date) and its state's
charging totals.  Marts aggregate master; they never look at raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.expressions import range_bounds, safe_div
from voltaic.operators.silver import SILVER_SALES_COLUMNS

DEFAULT_PRICE = 50000.0

MARKET_MEASURES = [
    "ev_penetration_rate", "total_population", "gdp_per_capita", "gasoline_price",
    "incentives_available", "state_subsidy_index", "charging_infrastructure_score",
]


def parsed_price(c: str | Column = "price_range") -> Column:
    """Midpoint of price-range text, or the single number, or NULL."""
    return range_bounds(c)[2]


def with_price(silver: DataFrame, default: float = DEFAULT_PRICE) -> DataFrame:
    """Adds ``parsed_price`` and ``price`` (NULL prices take the median).

    The fill value is the exact interpolated median of every non-NULL
    parsed price, ``default`` when there is none.  Equal texts are parsed
    once and equal prices counted first, so the median sees each price
    once; it is a one-row aggregate, broadcast back to the rows.  Rows
    that have a ``parsed_price`` already keep it.
    """
    if "parsed_price" in silver.columns:
        rows, prices = silver, silver.groupBy(F.col("parsed_price").alias("price")).agg(F.count("*").alias("n"))
    else:
        rows = silver.withColumn("parsed_price", parsed_price("price_range"))
        texts = silver.groupBy("price_range").agg(F.count("*").alias("n"))
        prices = texts.groupBy(parsed_price("price_range").alias("price")).agg(F.sum("n").alias("n"))
    fill = prices.agg(F.coalesce(F.percentile("price", F.lit(0.5), F.col("n")), F.lit(default)).alias("_fill_price"))
    return rows.crossJoin(F.broadcast(fill)).withColumn(
        "price", F.coalesce(F.col("parsed_price"), F.col("_fill_price"))
    ).drop("_fill_price")


def with_price_approx(silver: DataFrame, default: float = DEFAULT_PRICE, accuracy: int = 10000) -> DataFrame:
    """``with_price`` with an approximate median (bounded memory at any size)."""
    rows = silver.withColumn("parsed_price", parsed_price("price_range"))
    fill = rows.agg(
        F.coalesce(F.percentile_approx(F.col("parsed_price"), F.lit(0.5), F.lit(accuracy)), F.lit(default)).alias(
            "_fill_price"
        )
    )
    return rows.crossJoin(F.broadcast(fill)).withColumn(
        "price", F.coalesce(F.col("parsed_price"), F.col("_fill_price"))
    ).drop("_fill_price")


def state_charging_totals(charging: DataFrame) -> DataFrame:
    """Per-state sums of stations and fast chargers (a sum of NULLs is 0)."""
    return charging.groupBy("state").agg(
        F.coalesce(F.sum("total_stations"), F.lit(0)).cast("long").alias("total_stations"),
        F.coalesce(F.sum("fast_chargers"), F.lit(0)).cast("long").alias("fast_chargers"),
    )


def join_market(sales: DataFrame, market: DataFrame) -> DataFrame:
    """Left join on (state, date) where NULL matches NULL.

    Repeated market keys repeat the sales row.  The market table is a
    fixed state x month table, so it is broadcast.
    """
    m = market.select(
        F.col("state").alias("_m_state"), F.col("date").alias("_m_date"), *MARKET_MEASURES
    )
    cond = F.col("state").eqNullSafe(F.col("_m_state")) & F.col("date").eqNullSafe(F.col("_m_date"))
    return sales.join(F.broadcast(m), cond, "left").drop("_m_state", "_m_date")


def join_charging(df: DataFrame, charging: DataFrame) -> DataFrame:
    """Left join of per-state charging totals on exact state text.

    The totals have one row per state and are broadcast, so that the
    sales rows are not shuffled by state.
    """
    totals = state_charging_totals(charging).withColumnRenamed("state", "_c_state")
    return df.join(F.broadcast(totals), F.col("state") == F.col("_c_state"), "left").drop("_c_state")


MASTER_COLUMNS = [
    "sale_id", "date", "state", "manufacturer", "vehicle_category", "vehicle_segment",
    "vehicle_type", "fuel_type", "sales_amount", "price_range", "battery_capacity",
    "charging_time", "market_share", "source_file", "line_no", "landed_at", "price",
    "revenue", *MARKET_MEASURES, "total_stations", "fast_chargers", "ev_penetration_index",
]


#: The sales columns that a derived master column is made from.
MADE_FROM = {
    "price": ["price_range"], "revenue": ["price_range", "sales_amount"], "ev_penetration_index": ["sales_amount"],
}


def sales_columns(columns: Sequence[str]) -> list[str]:
    """The silver sales columns that these master columns need; state and date find the joined ones."""
    needed = {"state", "date", *columns, *[c for d in columns for c in MADE_FROM.get(d, [])]}
    return [c for c in SILVER_SALES_COLUMNS if c in needed]


def master_table(silver_sales: DataFrame, silver_market: DataFrame, silver_charging: DataFrame,
                 approx_median: bool = False, columns: Sequence[str] = MASTER_COLUMNS) -> DataFrame:
    """Full-grain master: price, revenue, market measures, charging totals.

    With fewer ``columns``, ``silver_sales`` needs only those they are made from.
    """
    rows = silver_sales
    if "price" in columns or "revenue" in columns:
        rows = (with_price_approx if approx_median else with_price)(rows)
    if "revenue" in columns:
        rows = rows.withColumn("revenue", F.col("sales_amount") * F.col("price"))
    rows = join_charging(join_market(rows, silver_market), silver_charging)
    if "ev_penetration_index" in columns:
        rows = rows.withColumn("ev_penetration_index", safe_div("sales_amount", "total_population") * F.lit(1000.0))
    return rows.select(*columns)


def average_rank(df: DataFrame, col: str, out: str = "rank") -> DataFrame:
    """Descending rank where tied rows share the mean of their positions.

    9, 5, 5, 1 -> 1, 2.5, 2.5, 4.  Meant for aggregated rows (one per
    state or maker): the ordering window has no partition key.
    """
    order = Window.orderBy(F.col(col).desc_nulls_last())
    ties = Window.partitionBy(col)
    return df.withColumn(
        out, (F.rank().over(order) + (F.count(F.lit(1)).over(ties) - F.lit(1)) / F.lit(2.0)).cast("double")
    )


def state_performance(master: DataFrame) -> DataFrame:
    agg = (
        master.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.sum("sales_amount").alias("sales_amount"),
            F.sum("revenue").alias("revenue"),
            F.avg("ev_penetration_rate").alias("ev_penetration_rate"),
        )
    )
    return average_rank(agg, "sales_amount").select("state", "sales_amount", "revenue", "ev_penetration_rate", "rank")


def manufacturer_performance(master: DataFrame) -> DataFrame:
    return (
        master.where(F.col("manufacturer").isNotNull())
        .groupBy("manufacturer")
        .agg(
            F.sum("sales_amount").alias("sales_amount"),
            F.sum("revenue").alias("revenue"),
            F.avg("market_share").alias("market_share"),
        )
    )


def infrastructure_readiness(master: DataFrame) -> DataFrame:
    agg = (
        master.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.max("total_stations").alias("total_stations"),
            F.max("fast_chargers").alias("fast_chargers"),
            F.avg("ev_penetration_rate").alias("ev_penetration_rate"),
        )
    )
    ratio = F.when(
        F.col("total_stations").isNull() | (F.col("total_stations") <= 0), F.lit(0.0)
    ).otherwise(F.col("fast_chargers") / F.col("total_stations"))
    return agg.select(
        "state", "total_stations", "fast_chargers", "ev_penetration_rate", ratio.alias("fast_charger_ratio")
    )
