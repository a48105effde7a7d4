"""KPI, trend, study and report jobs over the master table.

Each job takes a Spark session and the folder holding the raw feeds and
returns a lazy DataFrame; the few that publish something (the alert
log, the CSV and JSON reports) write it to a fresh folder below the
session's checkpoint root first.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import gold, kpi, network, quality, reports, studies, trends
from voltaic.plans.context import Lakehouse
from voltaic.sources.feeds import EXPECTED_SALES_COLUMNS
from voltaic.sources.storage import CSV_TEXT_OPTIONS, checkpoint_root, materialize, new_run_dir, write_csv, write_json

# Master columns that reports use.
VALUE = ["state", "date", "sales_amount", "revenue"]
KPI = [*VALUE, "ev_penetration_rate", "total_stations"]
PROFILE = [*KPI, "gdp_per_capita", "total_population", "price"]
IMPACT = ["state", "sales_amount", "ev_penetration_rate", "total_stations", "gdp_per_capita", "incentives_available"]
POTENTIAL = ["state", "ev_penetration_rate", "gdp_per_capita", "gasoline_price", "total_population", "incentives_available"]
SLICE = [*VALUE, "sale_id", "manufacturer", "vehicle_segment", "price"]
NUMBERS = ["sale_id", "sales_amount", "battery_capacity", "charging_time", "market_share", "line_no", "price", "revenue",
           *gold.MARKET_MEASURES, "total_stations", "fast_chargers", "ev_penetration_index"]

# ------------------------------------------------------------------- KPIs


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-period units, revenue, YoY growth, penetration, infrastructure, maturity."""
    return kpi.market_kpis(Lakehouse(spark, data_dir, columns=KPI).master)


def benchmark_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's latest-date penetration and its gap from the national mean."""
    return kpi.benchmark_states(Lakehouse(spark, data_dir).master)


def state_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL states of master."""
    m = Lakehouse(spark, data_dir, columns=["state"]).master
    return m.select("state").where(F.col("state").isNotNull()).distinct()


def manufacturer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL manufacturers of master."""
    m = Lakehouse(spark, data_dir, columns=["manufacturer"]).master
    return m.select("manufacturer").where(F.col("manufacturer").isNotNull()).distinct()


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-date unit shares of two- and four-wheelers."""
    return kpi.segment_mix(Lakehouse(spark, data_dir).master)


def scenario_projection(spark: SparkSession, data_dir: str, multipliers: Sequence[float] = (1.2,)) -> DataFrame:
    """Latest-date units scaled by each growth multiplier."""
    return kpi.scenario_projection(Lakehouse(spark, data_dir).master, multipliers)


def kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold alerts on the KPIs, appended to the alert log as unread."""
    alerts = materialize(kpi.kpi_alerts(kpi.market_kpis(Lakehouse(spark, data_dir).master)), spark, "alerts")
    log_path = f"{checkpoint_root(spark)}/voltaic/alert_log"
    alerts.withColumn("raised_at", F.current_timestamp()).write.mode("append").parquet(log_path)
    return alerts


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market KPIs of the whole latest report month."""
    return kpi.kpis_by_month(Lakehouse(spark, data_dir, columns=KPI).master).orderBy(F.desc("report_month")).limit(1)


def unread_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of every report month, replayed into a new alert log, that nobody has read."""
    months = kpi.kpis_by_month(Lakehouse(spark, data_dir, columns=KPI).master).withColumnRenamed("report_month", "month")
    log_path = f"{new_run_dir(spark, 'alert_log')}/alerts"
    kpi.kpi_alerts(months, keep=["month"]).write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path).where(F.col("status") == "UNREAD")


def api_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of the KPI, benchmark and list endpoints, all from one stored master.

    One row per endpoint, record and field; each endpoint is also written
    as a JSON file.
    """
    m = materialize(Lakehouse(spark, data_dir).master, spark, "master")
    field = lambda name, number=None, text=None: F.struct(
        F.lit(name).alias("field"), (F.lit(None) if number is None else F.col(number)).cast("double").alias("number"),
        (F.lit(None) if text is None else F.col(text)).cast("string").alias("text"))
    kpis, benchmarks = kpi.market_kpis(m), kpi.benchmark_states(m)
    fields = [field(c, text=c) if t == "string" else field(c, number=c) for c, t in kpis.dtypes]
    names = lambda c: m.where(F.col(c).isNotNull()).select(F.col(c).alias("record")).distinct().select("record", F.inline(F.array(field("name", text="record"))))
    answers = {
        "kpis/market": kpis.select(F.lit("market").alias("record"), F.inline(F.array(*fields))),
        "analytics/benchmarks": benchmarks.select(
            F.col("state").alias("record"), F.inline(F.array(*[field(c, number=c) for c in ("ev_penetration_rate", "vs_national_avg")]))),
        "states": names("state"),
        "manufacturers": names("manufacturer"),
    }
    base = new_run_dir(spark, "api")
    saved = None
    for endpoint, answer in answers.items():
        write_json(answer, f"{base}/{endpoint}")
        read = spark.read.schema(answer.schema).json(f"{base}/{endpoint}").select(F.lit(endpoint).alias("endpoint"), "record", "field", "number", "text")
        saved = read if saved is None else saved.union(read)
    return saved


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pace and charger bands, penetration, revenue and the three leading states."""
    m = Lakehouse(spark, data_dir).master
    return kpi.executive_summary(kpi.market_kpis(m), kpi.benchmark_states(m))


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-history units, revenue and row-weighted mean penetration (percent)."""
    return kpi.headline_totals(Lakehouse(spark, data_dir).master)


def table_freshness(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Latest business date of each feed and its age in days (as_of: today by default)."""
    lh = Lakehouse(spark, data_dir)
    return kpi.table_freshness(
        spark,
        {
            "ev_sales_feed": lh.silver_sales.select("date"),
            "market_metrics": lh.silver_market.select("date"),
            "charging_sites": lh.silver_charging.select("date_installed"),
        },
        as_of,
    )


# ----------------------------------------------------------------- trends


def national_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per date across all states."""
    return trends.national_sales_trend(Lakehouse(spark, data_dir, columns=["date", "sales_amount"]).master)


def state_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per state and date."""
    return trends.state_sales_trend(Lakehouse(spark, data_dir, columns=VALUE[:3]).master)


def monthly_series_gapfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """National monthly units with empty months filled with zero (forecast input)."""
    return trends.monthly_series(Lakehouse(spark, data_dir, columns=["date", "sales_amount"]).master)


def monthly_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units and revenue per state with month-over-month growth."""
    return trends.monthly_state_growth(Lakehouse(spark, data_dir, columns=VALUE).master)


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """National monthly units, revenue and mean state growth."""
    return trends.monthly_trends(trends.monthly_state_growth(Lakehouse(spark, data_dir, columns=VALUE).master))


def growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly growth, highest-growth month and peak-sales month."""
    m = Lakehouse(spark, data_dir, columns=VALUE).master
    return trends.growth_summary(trends.monthly_trends(trends.monthly_state_growth(m)))


def lag12_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """National date series against the value twelve rows earlier."""
    return trends.lag_yoy_growth(trends.national_sales_trend(Lakehouse(spark, data_dir).master), 12)


def state_trailing_cagr(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Annualised growth over each state's last twelve date points."""
    return trends.trailing_cagr(trends.state_sales_trend(Lakehouse(spark, data_dir).master), months)


def manufacturer_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year unit growth per manufacturer and calendar year."""
    return trends.manufacturer_yearly_growth(Lakehouse(spark, data_dir).master)


def manufacturer_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound annual unit growth per manufacturer, first to last year."""
    return trends.manufacturer_cagr(Lakehouse(spark, data_dir).master)


# ---------------------------------------------------------------- studies


def analysis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price bounds, month, station density, EV density, potential, utilization per row."""
    return Lakehouse(spark, data_dir).features.select(
        "sale_id", "source_file", "line_no", "state", "date", "month_year", "sales_amount", "price",
        "price_min", "price_max", "price_avg", "stations_per_1000_ev", "ev_density",
        "market_potential_score", "utilization_rate",
    )


def state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: units, revenue and mean penetration, income, stations, densities, price."""
    return studies.state_profile(Lakehouse(spark, data_dir, columns=PROFILE).features)


def manufacturer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per maker: units, revenue, mean specs and share, state reach, unit share."""
    return studies.manufacturer_profile(Lakehouse(spark, data_dir).master)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and type: units, revenue, mean price, battery, charging time."""
    return studies.category_profile(Lakehouse(spark, data_dir).master)


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per category and mean group price per vehicle type."""
    return studies.category_rollup(studies.category_profile(Lakehouse(spark, data_dir).master))


def price_quartiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of row price per category."""
    return studies.quartiles(Lakehouse(spark, data_dir).master, "vehicle_category", "price", "price")


def penetration_quartiles_by_incentive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of penetration with and without incentives."""
    return studies.quartiles(Lakehouse(spark, data_dir).silver_market, "incentives_available", "ev_penetration_rate", "rate")


def competitive_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maker profile with technology ratio and equal-width price positioning."""
    return studies.competitive_landscape(studies.manufacturer_profile(Lakehouse(spark, data_dir).master))


def pricing_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pricing per maker, category and type."""
    return studies.pricing_analysis(Lakehouse(spark, data_dir).features)


def price_per_kwh_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makers by mean group price per kWh, cheapest first."""
    return studies.price_per_kwh_ranking(studies.pricing_analysis(Lakehouse(spark, data_dir).features))


def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean range width and price per kWh, value-score extremes, best-selling category."""
    return studies.pricing_summary(studies.pricing_analysis(Lakehouse(spark, data_dir).features))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean row price overall and per budget, mid and premium tier."""
    return studies.price_tiers(Lakehouse(spark, data_dir).master)


def infrastructure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-state infrastructure study with modal incentive and combined score."""
    return studies.infrastructure_impact(Lakehouse(spark, data_dir, columns=IMPACT).features)


def incentive_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean state penetration with and without a modal incentive."""
    return studies.incentive_impact(studies.infrastructure_impact(Lakehouse(spark, data_dir, columns=IMPACT).features))


def underserved_states(spark: SparkSession, data_dir: str, threshold: float = 1.0) -> DataFrame:
    """States with fewer stations per thousand EVs than the threshold."""
    return studies.underserved_states(studies.infrastructure_impact(Lakehouse(spark, data_dir, columns=IMPACT).features), threshold)


def growth_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-state growth potential, saturation and market potential."""
    return studies.growth_potential(Lakehouse(spark, data_dir, columns=POTENTIAL).features)


def infrastructure_gap(spark: SparkSession, data_dir: str, target: float = 2.0) -> DataFrame:
    """Per-state station shortfall per thousand EVs against a target."""
    return studies.infrastructure_gap(Lakehouse(spark, data_dir).master, target)


def opportunity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of z-scores of growth potential, market potential, gap and income."""
    lh = Lakehouse(spark, data_dir, columns=[*POTENTIAL, "sales_amount", "total_stations"])
    return studies.opportunity_score(studies.growth_potential(lh.features), studies.infrastructure_gap(lh.master))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between eleven measures, every ordered pair."""
    return studies.correlation_matrix(Lakehouse(spark, data_dir).features)


def sales_drivers(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Measures correlated with units beyond the threshold."""
    return studies.sales_drivers(studies.correlation_matrix(Lakehouse(spark, data_dir).features), threshold)


def study_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-value vehicle and the leading state of each study, from features stored once."""
    f = materialize(Lakehouse(spark, data_dir).features, spark, "features")
    growth, gap = studies.growth_potential(f), studies.infrastructure_gap(f)
    return reports.study_leaders(studies.pricing_analysis(f), studies.infrastructure_impact(f), studies.opportunity_score(growth, gap), growth, gap)


def operator_network_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of each network operator in each state and their share of its network."""
    return network.operator_share(Lakehouse(spark, data_dir).charging_raw)


def charging_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each state's charging network keeps pace with the vehicles sold, month by month."""
    lh = Lakehouse(spark, data_dir)
    return network.charging_rollout(trends.monthly_state_growth(lh.master), lh.silver_charging)


# ---------------------------------------------------------------- reports


def state_leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top states by units."""
    return reports.state_leaderboard(gold.state_performance(Lakehouse(spark, data_dir).master), k)


def manufacturer_leaderboard(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Top makers by units with their share of all units."""
    return reports.manufacturer_leaderboard(gold.manufacturer_performance(Lakehouse(spark, data_dir).master), k)


def top_states_by_metric(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top states for units, revenue and mean penetration."""
    return reports.top_states_by_metric(gold.state_performance(Lakehouse(spark, data_dir).master), k)


def market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maker best on each competitive metric, and the cheapest per kWh."""
    lh = Lakehouse(spark, data_dir)
    landscape = studies.competitive_landscape(studies.manufacturer_profile(lh.master))
    ranking = studies.price_per_kwh_ranking(studies.pricing_analysis(lh.features))
    return reports.market_leaders(landscape, ranking)


def state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, stations, rank and trailing growth for every state."""
    m = Lakehouse(spark, data_dir).master
    return reports.state_scorecard(
        gold.state_performance(m), gold.infrastructure_readiness(m), trends.trailing_cagr(trends.state_sales_trend(m))
    )


def category_mix_top_states(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Units by category for the states with most charging stations."""
    m = Lakehouse(spark, data_dir).master
    return reports.category_mix_top_states(m, gold.infrastructure_readiness(m), k)


def state_sales_slice(spark: SparkSession, data_dir: str, state: str = "Varenna",
                      start: _dt.date = _dt.date(2024, 1, 1), end: _dt.date = _dt.date(2024, 12, 31)) -> DataFrame:
    """Master rows of one state within a date window."""
    return reports.state_sales_slice(Lakehouse(spark, data_dir, columns=SLICE).master, state, start, end)


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """States whose last reported line is far above or below their mean line."""
    return reports.sales_anomalies(Lakehouse(spark, data_dir).master)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row market overview."""
    lh = Lakehouse(spark, data_dir)
    return reports.market_overview(lh.master, lh.silver_market, lh.silver_charging)


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened overview record, also written as one JSON record."""
    lh = Lakehouse(spark, data_dir, columns=[*PROFILE, "manufacturer", "market_share"])
    m = lh.master
    record = reports.overview_report(
        reports.market_overview(m, lh.silver_market, lh.silver_charging),
        gold.state_performance(m),
        gold.manufacturer_performance(m),
        trends.growth_summary(trends.monthly_trends(trends.monthly_state_growth(m))),
        studies.state_profile(lh.features),
    )
    path = f"{new_run_dir(spark, 'reports')}/overview_report"
    write_json(record, path)
    return spark.read.schema(record.schema).json(path)


def state_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state leaderboard as a headered CSV report."""
    report = reports.state_report(gold.state_performance(Lakehouse(spark, data_dir).master))
    path = f"{new_run_dir(spark, 'reports')}/state_report_csv"
    write_csv(report, path)
    return spark.read.schema(report.schema).option("header", True).options(**CSV_TEXT_OPTIONS).csv(path)


# ---------------------------------------------------------------- quality


def quality_gate(spark: SparkSession, data_dir: str, threshold: float = 90.0) -> DataFrame:
    """Quality score and pass flag of the raw feed and of master."""
    lh = Lakehouse(spark, data_dir)
    return quality.quality_scores({"ev_sales_feed": lh.feed_as_given, "master": lh.master}, threshold)


def state_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of the raw sales feed per landing file."""
    return quality.quality_by_group(Lakehouse(spark, data_dir).feed_as_given, "source_file")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, NULL count and NULL percent of every raw feed column."""
    return quality.column_profile(Lakehouse(spark, data_dir).feed_as_given)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of master's numeric columns, exact quartiles."""
    return quality.numeric_profile(Lakehouse(spark, data_dir, columns=NUMBERS).master)


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with sketch quartiles, for very large tables."""
    return quality.numeric_profile(Lakehouse(spark, data_dir, columns=NUMBERS).master, approx=True)


def approx_median_price(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of parsed prices and how many rows it would fill."""
    priced = Lakehouse(spark, data_dir).silver_sales.select(gold.parsed_price("price_range").alias("parsed_price"))
    return priced.agg(
        F.count("parsed_price").alias("parsed_rows"),
        F.count_if(F.col("parsed_price").isNull()).alias("imputed_rows"),
        F.coalesce(
            F.percentile_approx("parsed_price", F.lit(0.5), F.lit(accuracy)), F.lit(gold.DEFAULT_PRICE)
        ).alias("fill_price"),
    )


def constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of not-null, range and uniqueness rules on silver."""
    lh = Lakehouse(spark, data_dir)
    return quality.constraint_checks(lh.silver_sales, lh.silver_market, lh.silver_charging)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and extra columns of the raw feed against the sales schema."""
    return quality.schema_drift(spark, Lakehouse(spark, data_dir).feed_as_given.columns, EXPECTED_SALES_COLUMNS)


def strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested strategy record (overview, competition, pricing, infrastructure,
    opportunity, recommendations), also written as one JSON record.
    """
    from voltaic.operators import ml

    lh = Lakehouse(spark, data_dir)
    m, f = lh.master, lh.features
    profile = studies.state_profile(f)
    landscape = studies.competitive_landscape(studies.manufacturer_profile(m))
    pricing = studies.pricing_analysis(f)
    impact = studies.infrastructure_impact(f)
    growth = studies.growth_potential(f)
    gap = studies.infrastructure_gap(m)
    opportunity = studies.opportunity_score(growth, gap)
    record = reports.strategy_report(
        reports.market_overview(m, lh.silver_market, lh.silver_charging),
        gold.state_performance(m),
        ml.state_segments(profile),
        reports.market_leaders(landscape, studies.price_per_kwh_ranking(pricing)),
        landscape,
        studies.pricing_summary(pricing),
        studies.incentive_impact(impact),
        studies.underserved_states(impact),
        opportunity,
        growth,
        gap,
        studies.price_tiers(m),
        reports.study_leaders(pricing, impact, opportunity, growth, gap),
    )
    path = f"{new_run_dir(spark, 'reports')}/strategy_report"
    write_json(record, path)
    return spark.read.schema(record.schema).json(path)
