"""Bronze to silver: cleaning of the three raw feeds.

The sales feed arrives as text.  Cleaning, in this order:

1. battery_capacity and charging_time become numbers (``num``);
2. shifted rows are repaired: a maker's name in ``state`` and a fuel word
   in ``manufacturer`` mean every field moved one place to the right;
3. the date text is parsed strictly (bad text stops the job);
4. rows equal in every column collapse to one;
5. manufacturer is upper-cased and stripped, price_range stripped,
   sales_amount and market_share become numbers.

Repeated rows are detected after the numeric coercion but before names
are normalised, so rows that differ only in the case of a name survive
as separate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.expressions import double_text, first_by_order, num, row_hash, strip
from voltaic.sources.feeds import spread

# Fuel words that show up in `manufacturer` when a row is shifted.
FUEL_WORDS = ["Electric", "Hybrid", "Plug-in Hybrid"]

SILVER_SALES_COLUMNS = [
    "sale_id", "date", "state", "manufacturer", "vehicle_category", "vehicle_segment",
    "vehicle_type", "fuel_type", "sales_amount", "price_range", "battery_capacity",
    "charging_time", "market_share", "source_file", "line_no", "landed_at",
]


def strict_date(c: str | Column, label: str) -> Column:
    """yyyy-MM-dd text as a DATE; any other non-NULL text fails the job."""
    raw = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_date(raw, "yyyy-MM-dd")
    return F.when(raw.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable {label}: "), raw)).cast("date")
    )


def lenient_date(c: str | Column) -> Column:
    """yyyy-MM-dd text as a DATE, NULL when it does not parse."""
    raw = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(raw, "yyyy-MM-dd")


def known_states(market: DataFrame) -> DataFrame:
    """Distinct non-NULL market states, exact text (bounded: state x month)."""
    return market.select(F.col("state").alias("_known_state")).where(F.col("_known_state").isNotNull()).distinct()


def flag_known_state(df: DataFrame, market: DataFrame) -> DataFrame:
    """Adds ``_known``: the state is exactly one of the market's states.

    The market table is a fixed state x month table, so its distinct
    states are broadcast.
    """
    ks = F.broadcast(known_states(market))
    return df.join(ks, df["state"] == ks["_known_state"], "left").withColumn(
        "_known", F.col("_known_state").isNotNull()
    ).drop("_known_state")


ARRIVAL = ("landed_at", "source_file", "line_no")


def first_known_state_by_date(flagged: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """For each date text, the state of its first row with a known state.

    "First" is by the columns of ``order``, NULL last.  One row per
    distinct date text; the partial aggregate keeps one candidate per
    date on each task, so a hot date costs no more than a cold one.
    """
    return (
        flagged.where(F.col("_known") & F.col("date").isNotNull())
        .groupBy(F.col("date").alias("_lookup_date"))
        .agg(
            first_by_order(F.col("state"), *[F.struct(F.col(c).isNull(), F.col(c)) for c in order]).alias("_lookup_state")
        )
    )


def repair_shifted_rows(feed: DataFrame, market: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Numeric battery/charging columns and shifted-row repair (steps 1-2).

    A row is shifted when its state is NULL or not a market state and its
    manufacturer is exactly a fuel word.  For those rows: price_range gets
    the parsed battery value as text, battery_capacity the charging time,
    charging_time the parsed market_share, market_share NULL, manufacturer
    the old state, and state the first known state seen on the same date
    text (NULL if none).  Other rows keep their values.

    The per-date lookup has one row per distinct date text.  Every
    non-NULL date text must be a calendar date (the job fails otherwise),
    so the lookup is bounded by the days the feed covers (a few hundred
    per year of reports), not by its row count; it is broadcast, and the
    repair is a map-side join that never shuffles the feed.
    """
    flagged = flag_known_state(
        feed.withColumn("battery_capacity", num("battery_capacity")).withColumn(
            "charging_time", num("charging_time")
        ),
        market,
    )
    flagged = flagged.withColumn(
        "_shifted", F.coalesce((~F.col("_known")) & F.col("manufacturer").isin(*FUEL_WORDS), F.lit(False))
    )
    lookup = F.broadcast(first_known_state_by_date(flagged, order))
    joined = flagged.join(lookup, F.col("_shifted") & (F.col("date") == F.col("_lookup_date")), "left")
    sh = F.col("_shifted")
    return joined.select(
        "sale_id",
        "date",
        F.when(sh, F.col("_lookup_state")).otherwise(F.col("state")).alias("state"),
        F.when(sh, F.col("state")).otherwise(F.col("manufacturer")).alias("manufacturer"),
        "vehicle_category",
        "vehicle_segment",
        "vehicle_type",
        "fuel_type",
        "sales_amount",
        F.when(sh, double_text(F.col("battery_capacity"))).otherwise(F.col("price_range")).alias("price_range"),
        F.when(sh, F.col("charging_time")).otherwise(F.col("battery_capacity")).alias("battery_capacity"),
        F.when(sh, num("market_share")).otherwise(F.col("charging_time")).alias("charging_time"),
        F.when(sh, F.lit(None).cast("string")).otherwise(F.col("market_share")).alias("market_share"),
        "source_file",
        "line_no",
        "landed_at",
    )


def clean_sales(feed: DataFrame, market: DataFrame, order: Sequence[str] = ARRIVAL, collapse: bool = True) -> DataFrame:
    """The silver sales table from the raw feed and the market table.

    ``order`` decides whose state a shifted row takes; with
    ``collapse=False`` repeated rows stay.
    """
    repaired = dated_sales(feed, market, order)
    return normal_sales(repaired.dropDuplicates() if collapse else repaired)


def dated_sales(feed: DataFrame, market: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Steps 1 to 3: repaired rows with their dates."""
    return repair_shifted_rows(feed, market, order).withColumn("date", strict_date("date", "sales date"))


def normal_sales(rows: DataFrame) -> DataFrame:
    """Step 5 for those silver columns that ``rows`` has."""
    normal = {
        "manufacturer": F.upper(strip("manufacturer")),
        "sales_amount": F.coalesce(num("sales_amount"), F.lit(0.0)),
        "price_range": F.coalesce(strip("price_range"), F.lit("")),
        "market_share": num("market_share"),
    }
    return rows.select(*[normal.get(c, F.col(c)).alias(c) for c in SILVER_SALES_COLUMNS if c in rows.columns])


def clean_sales_columns(feed: DataFrame, market: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row of the silver sales table, but only these of its columns.

    Rows are repaired where they are read.  The line number, the landing
    time and a hash of all columns then stand for the columns left out, so
    repeated rows are still found while little is shuffled.
    """
    rows = dated_sales(feed, market)
    told_apart = [row_hash(rows.columns).alias("_row"), F.col("line_no").alias("_line"), F.col("landed_at").alias("_landed")]
    return normal_sales(spread(rows.select(*columns, *told_apart), ["_row"], feed.count()).dropDuplicates())


def clean_charging(charging: DataFrame) -> DataFrame:
    """Silver charging table: strict date parse and exact-duplicate removal."""
    return charging.dropDuplicates().select(
        "site_id",
        "state",
        "operator",
        "total_stations",
        "fast_chargers",
        strict_date("date_installed", "installation date").alias("date_installed"),
        "utilization_rate",
    )


def clean_market(market: DataFrame) -> DataFrame:
    """Silver market table: strict date parse, no deduplication."""
    return market.select(
        strict_date("date", "market date").alias("date"),
        "state",
        "ev_penetration_rate",
        "total_population",
        "gdp_per_capita",
        "gasoline_price",
        "incentives_available",
        "state_subsidy_index",
        "charging_infrastructure_score",
    )


def unknown_state_rows(silver: DataFrame, market: DataFrame) -> DataFrame:
    """Silver rows whose state is NULL or not a market state, with a reason."""
    flagged = flag_known_state(silver, market)
    return flagged.where(~F.col("_known")).select(
        "source_file",
        "line_no",
        "sale_id",
        "state",
        "manufacturer",
        F.when(F.col("state").isNull(), F.lit("null_state")).otherwise(F.lit("unknown_state")).alias("reason"),
    )
