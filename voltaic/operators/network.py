"""The charging network of states and operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.expressions import month_start


def operator_share(sites: DataFrame) -> DataFrame:
    """Stations and fast chargers per operator and state, and their share of the state's network.

    Sites without an operator count towards the state's network only; a
    share is NULL where the state has none.  The window runs over one row
    per operator and state.
    """
    counted = ["total_stations", "fast_chargers"]
    sums = sites.distinct().where("state is not null").groupBy("operator", "state").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted])
    state = Window.partitionBy("state")
    shares = [F.try_divide(F.col(c).cast("double"), F.sum(c).over(state)) for c in counted]
    return sums.select("operator", "state", *counted, shares[0].alias("station_share"), shares[1].alias("fast_charger_share")).where("operator is not null")


def charging_rollout(state_months: DataFrame, sites: DataFrame) -> DataFrame:
    """Vehicles sold and stations installed in each state up to each month.

    ``state_months`` has state, month_year and sales_amount; ``sites`` the
    cleaned installations.  Both are summed by state and month and put in
    one sequence, so a running sum serves sites of months without a row.
    """
    none = F.lit(0).cast("long")
    sold = state_months.select("state", "month_year", F.col("sales_amount").alias("_u"), none.alias("_s"), none.alias("_f"), F.lit(True).alias("_row"))
    built = sites.where("state is not null and date_installed is not null").groupBy("state", month_start("date_installed").alias("month_year")).agg(
        F.coalesce(F.sum("total_stations"), none).alias("_s"), F.coalesce(F.sum("fast_chargers"), none).alias("_f"))
    both = sold.unionByName(built.withColumn("_u", F.lit(0.0)).withColumn("_row", F.lit(False)))
    so_far = Window.partitionBy("state").orderBy("month_year").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.select(
        "state", "month_year", "_row", F.sum("_u").over(so_far).alias("units_to_date"),
        F.sum("_s").over(so_far).alias("stations_to_date"), F.sum("_f").over(so_far).alias("fast_chargers_to_date"),
    ).where("_row").drop("_row").withColumn(
        "stations_per_1000_ev", F.try_divide(F.col("stations_to_date").cast("double"), F.col("units_to_date")) * 1000)
