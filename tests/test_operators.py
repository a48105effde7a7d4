"""Operators on small hand-built tables with hand-worked answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import types as T

from voltaic.operators import gold, kpi, quality, reports, silver, studies, trends
from voltaic.operators.percentiles import exact_percentiles
from voltaic.sources.feeds import MARKET_SCHEMA, SALES_FEED_SCHEMA

MASTER_TYPES = {
    "sale_id": T.LongType(), "date": T.DateType(), "state": T.StringType(), "manufacturer": T.StringType(),
    "vehicle_category": T.StringType(), "vehicle_segment": T.StringType(), "vehicle_type": T.StringType(),
    "fuel_type": T.StringType(), "sales_amount": T.DoubleType(), "price_range": T.StringType(),
    "battery_capacity": T.DoubleType(), "charging_time": T.DoubleType(), "market_share": T.DoubleType(),
    "source_file": T.StringType(), "line_no": T.LongType(), "landed_at": T.TimestampType(), "price": T.DoubleType(),
    "revenue": T.DoubleType(), "ev_penetration_rate": T.DoubleType(), "total_population": T.LongType(),
    "gdp_per_capita": T.LongType(), "gasoline_price": T.DoubleType(), "incentives_available": T.LongType(),
    "state_subsidy_index": T.DoubleType(), "charging_infrastructure_score": T.DoubleType(),
    "total_stations": T.LongType(), "fast_chargers": T.LongType(), "ev_penetration_index": T.DoubleType(),
}
MASTER_SCHEMA = T.StructType([T.StructField(k, v, True) for k, v in MASTER_TYPES.items()])
TS = dt.datetime(2024, 1, 1)


def master(spark, rows: list[dict]):
    full = []
    for i, r in enumerate(rows):
        base = {k: None for k in MASTER_TYPES}
        base.update(source_file="f", line_no=i + 1, landed_at=TS + dt.timedelta(minutes=i), sales_amount=0.0)
        base.update(r)
        full.append(tuple(base[k] for k in MASTER_TYPES))
    return spark.createDataFrame(full, MASTER_SCHEMA)


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


# ----------------------------------------------------------------- silver


def feed_rows(spark, rows):
    return spark.createDataFrame(rows, SALES_FEED_SCHEMA)


def test_shifted_row_is_repaired(spark):
    # Made-up feed lines: line 1 is shifted one place right; line 2 is a normal Delhi line.
    feed = feed_rows(spark, [
        (1, "2024-05-01", "Acme", "Electric", None, None, None, None, "3", None, "40000", "60", "8", "f", 1, TS),
        (2, "2024-05-01", "Delhi", "acme", None, None, None, None, "2", "100-200", "3", "4", "0.1", "f", 2, TS),
    ])
    market = spark.createDataFrame([("2024-05-01", "Delhi", 0.1, 10, 1, 1.0, 1, 0.1, 0.1)], MARKET_SCHEMA)
    out = {r["line_no"]: r for r in silver.clean_sales(feed, market).collect()}
    r = out[1]
    assert (r["state"], r["manufacturer"], r["price_range"], r["battery_capacity"], r["charging_time"],
            r["market_share"]) == ("Delhi", "ACME", "40000.0", 60.0, 8.0, None)
    assert out[2]["manufacturer"] == "ACME"


def test_case_variants_survive_deduplication(spark):
    feed = feed_rows(spark, [
        (1, "2024-05-01", "Delhi", "acme", None, None, None, None, "2", "", None, None, None, "f", 1, TS),
        (1, "2024-05-01", "Delhi", "ACME", None, None, None, None, "2", "", None, None, None, "f", 1, TS),
        (1, "2024-05-01", "Delhi", "ACME", None, None, None, None, "2", "", None, None, None, "f", 1, TS),
    ])
    market = spark.createDataFrame([("2024-05-01", "Delhi", 0.1, 10, 1, 1.0, 1, 0.1, 0.1)], MARKET_SCHEMA)
    assert silver.clean_sales(feed, market).count() == 2


def test_rows_are_told_apart_by_columns_left_out(spark):
    # Made-up lines: two that differ in where a NULL is, one of them twice.
    row = lambda *names: (1, "2024-05-01", "Delhi", *names, None, None, None, "2", "", None, None, None, "f", 1, TS)
    feed = feed_rows(spark, [row("a", None), row(None, "a"), row(None, "a")])
    market = spark.createDataFrame([("2024-05-01", "Delhi", 0.1, 10, 1, 1.0, 1, 0.1, 0.1)], MARKET_SCHEMA)
    assert [tuple(r) for r in silver.clean_sales_columns(feed, market, ["state"]).collect()] == [("Delhi",)] * 2


def test_bad_date_stops_the_job(spark):
    feed = feed_rows(spark, [(1, "2024-13-45", "Delhi", "A", None, None, None, None, "2", "", None, None, None, "f", 1, TS)])
    market = spark.createDataFrame([("2024-05-01", "Delhi", 0.1, 10, 1, 1.0, 1, 0.1, 0.1)], MARKET_SCHEMA)
    with pytest.raises(Exception, match="unparseable sales date"):
        silver.clean_sales(feed, market).collect()


def test_median_fill(spark):
    df = spark.createDataFrame([("10",), ("20",), ("x",)], "price_range string")
    assert sorted(r["price"] for r in gold.with_price(df).collect()) == [10.0, 15.0, 20.0]
    df = spark.createDataFrame([("x",), ("",)], "price_range string")
    assert [r["price"] for r in gold.with_price(df).collect()] == [50000.0, 50000.0]


# ------------------------------------------------------------------- gold


def test_average_rank_shares_tied_positions(spark):
    df = spark.createDataFrame([("a", 9.0), ("b", 5.0), ("c", 5.0), ("d", 1.0)], "state string, sales_amount double")
    got = {r["state"]: r["rank"] for r in gold.average_rank(df, "sales_amount").collect()}
    assert got == {"a": 1.0, "b": 2.5, "c": 2.5, "d": 4.0}


def test_fast_charger_ratio_is_zero_without_stations(spark):
    m = master(spark, [
        {"state": "A", "total_stations": 0, "fast_chargers": 0},
        {"state": "B"},
        {"state": "C", "total_stations": 10, "fast_chargers": 4},
    ])
    got = {r["state"]: r["fast_charger_ratio"] for r in gold.infrastructure_readiness(m).collect()}
    assert got == {"A": 0.0, "B": 0.0, "C": 0.4}


# -------------------------------------------------------------------- KPI


def test_market_kpis_year_ago_anchor_and_cap(spark):
    m = master(spark, [
        {"date": D("2023-02-01"), "state": "S", "sales_amount": 100.0, "revenue": 1.0},
        {"date": D("2023-05-01"), "state": "S", "sales_amount": 999.0, "revenue": 1.0},
        {"date": D("2024-04-01"), "state": "S", "sales_amount": 150.0, "revenue": 2.0,
         "ev_penetration_rate": 0.09, "total_stations": 500},
    ])
    r = kpi.market_kpis(m).first()
    assert r["yoy_growth"] == 50.0
    assert r["total_sales"] == 150.0
    assert r["infrastructure_score"] == 250.0
    assert r["avg_penetration"] == 9.0
    assert r["market_maturity"] == kpi.MATURE_LABEL


def test_market_kpis_without_dates_has_no_row(spark):
    assert kpi.market_kpis(master(spark, [{"state": "S", "sales_amount": 1.0}])).count() == 0


def test_benchmark_states(spark):
    L = D("2024-04-01")
    m = master(spark, [
        {"date": L, "state": "A", "ev_penetration_rate": 0.1},
        {"date": L, "state": "B", "ev_penetration_rate": 0.3},
        {"date": D("2024-03-01"), "state": "C", "ev_penetration_rate": 0.9},
    ])
    got = {r["state"]: round(r["vs_national_avg"], 6) for r in kpi.benchmark_states(m).collect()}
    assert got == {"A": -50.0, "B": 50.0}


def test_segment_mix(spark):
    L = D("2024-04-01")
    m = master(spark, [
        {"date": L, "vehicle_segment": "2W", "sales_amount": 60.0},
        {"date": L, "vehicle_segment": "4W", "sales_amount": 20.0},
        {"date": L, "vehicle_segment": "3W", "sales_amount": 20.0},
        {"date": L, "sales_amount": 500.0},
    ])
    r = kpi.segment_mix(m).first()
    assert (r["two_wheeler_share"], r["four_wheeler_share"]) == (0.6, 0.2)


def test_kpi_alerts_thresholds(spark):
    k = spark.createDataFrame([(4.99, 1.99)], "yoy_growth double, infrastructure_score double")
    assert sorted(r["level"] for r in kpi.kpi_alerts(k).collect()) == ["CRITICAL", "WARNING"]
    k = spark.createDataFrame([(5.0, 2.0)], "yoy_growth double, infrastructure_score double")
    assert kpi.kpi_alerts(k).count() == 0


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([("a", 1.0), ("b", 3.0), ("c", 2.0), ("d", None)], ["b", "c", "a"]),
        ([("a", 1.0), ("b", 3.0)], ["b", "a", "a"]),
        ([("a", 1.0)], []),
    ],
)
def test_top_benchmark_states(spark, rows, expected):
    b = spark.createDataFrame(rows, "state string, vs_national_avg double")
    assert kpi.top_benchmark_states(b).first()["top_states"] == expected


# ----------------------------------------------------------------- trends


def test_growth_pct_and_cagr(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(120.0, 100.0), (5.0, 0.0), (5.0, None), (None, 10.0)], "c double, p double")
    got = [r[0] for r in df.select(trends.growth_pct(F.col("c"), F.col("p"))).collect()]
    assert got == [20.0, 0.0, 0.0, None]
    df = spark.createDataFrame([(100.0, 121.0, 2), (0.0, 5.0, 2)], "s double, e double, n int")
    got = [r[0] for r in df.select(trends.cagr(F.col("s"), F.col("e"), F.col("n"))).collect()]
    assert got[0] == pytest.approx(10.0) and got[1] == 0.0


def test_trailing_cagr(spark):
    rows = [("A", D("2023-01-01") + dt.timedelta(days=31 * i), 100.0 + i * 0) for i in range(12)]
    rows += [("B", D("2023-01-01") + dt.timedelta(days=31 * i), 100.0 if i == 0 else (150.0 if i == 12 else 7.0))
             for i in range(13)]
    df = spark.createDataFrame(rows, "state string, date date, sales_amount double")
    got = {r["state"]: r["cagr"] for r in trends.trailing_cagr(df).collect()}
    assert got == {"A": 0.0, "B": 50.0}


def test_monthly_series_fills_empty_months(spark):
    m = master(spark, [
        {"date": D("2024-01-15"), "sales_amount": 5.0},
        {"date": D("2024-03-02"), "sales_amount": 7.0},
        {"sales_amount": 100.0},
    ])
    got = [(r["ds"], r["y"]) for r in trends.monthly_series(m).orderBy("ds").collect()]
    assert got == [(D("2024-01-01"), 5.0), (D("2024-02-01"), 0.0), (D("2024-03-01"), 7.0)]


def test_monthly_state_growth_nulls(spark):
    m = master(spark, [
        {"date": D("2024-01-01"), "state": "A", "sales_amount": 10.0},
        {"date": D("2024-03-01"), "state": "A", "sales_amount": 5.0},
        {"date": D("2024-04-01"), "state": "A", "sales_amount": 10.0},
    ])
    got = [r["sales_growth_pct"] for r in trends.monthly_state_growth(m).orderBy("month_year").collect()]
    assert got == [None, -100.0, None, 100.0]


def test_lag_counts_rows_not_months(spark):
    rows = [(D("2020-01-01") + dt.timedelta(days=i), float(i + 1)) for i in range(14)]
    df = spark.createDataFrame(rows, "date date, sales_amount double")
    got = trends.lag_yoy_growth(df).orderBy("date").collect()
    assert got[11]["last_year"] is None and got[12]["last_year"] == 1.0 and got[13]["yoy_pct"] == 600.0


# ---------------------------------------------------------------- quality


def test_quality_score_counts_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "b")], "k int, v string")
    r = quality.quality_score(df, "t").first()
    assert (r["total_rows"], r["null_cells"], r["duplicate_rows"], r["quality_score"]) == (4, 1, 1, 62.5)
    moved = spark.createDataFrame([("a", None), (None, "a")], "k string, v string")
    assert quality.quality_score(moved, "m").first()["duplicate_rows"] == 0
    empty = spark.createDataFrame([], "k int, v string")
    assert quality.quality_score(empty, "e").first()["quality_score"] == 100.0


def test_schema_drift(spark):
    rows = quality.schema_drift(spark, [" date", "state", "extra"], ["date", "state", "units"]).collect()
    assert sorted((r["column_name"], r["status"], r["passed"]) for r in rows) == [
        ("extra", "extra", False), ("units", "missing", False)]
    assert quality.schema_drift(spark, ["a", "b"], ["a"]).first()["passed"] is True


def test_numeric_profile_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = quality.numeric_profile(df).first()
    assert (r["count"], r["q25"], r["q50"], r["q75"]) == (4, 1.75, 2.5, 3.25)


# ---------------------------------------------------------------- studies


def test_sales_anomalies(spark):
    rows = [{"state": "H", "sales_amount": v} for v in (1.0, 1.0, 1.0, 10.0)]
    rows += [{"state": "S", "sales_amount": v} for v in (10.0, 10.0, 10.0, 1.0)]
    rows += [{"state": "N", "sales_amount": v} for v in (1.0, 1.0, 4.0)]
    got = {r["state"]: r["anomaly"] for r in reports.sales_anomalies(master(spark, rows)).collect()}
    assert got == {"H": "high", "S": "soft", "N": None}


def test_modal_incentive(spark):
    rows = [{"state": "A", "incentives_available": v} for v in (0, 1, 0, 1)] + [{"state": "B"}]
    feats = master(spark, rows)
    from pyspark.sql import functions as F

    got = {r["state"]: r["m"] for r in feats.groupBy("state").agg(studies.modal_value("incentives_available").alias("m")).collect()}
    assert got == {"A": 0, "B": 0}


def test_price_position_bins(spark):
    prof = spark.createDataFrame(
        [("a", 0.0, 1.0, 1.0), ("b", 10.0, 1.0, 1.0), ("c", 20.0, 1.0, 1.0), ("d", 30.0, 1.0, 0.0), ("e", None, None, 2.0)],
        "manufacturer string, avg_price double, avg_battery double, avg_charging_time double",
    )
    got = {r["manufacturer"]: (r["price_position"], r["tech_leadership"])
           for r in studies.competitive_landscape(prof).collect()}
    assert got == {"a": ("Economy", 1.0), "b": ("Economy", 1.0), "c": ("Mid-Range", 1.0),
                   "d": ("Premium", None), "e": (None, None)}


def test_infrastructure_gap_edges(spark):
    m = master(spark, [
        {"state": "A", "total_stations": 5, "sales_amount": 0.0},
        {"state": "B", "total_stations": 0, "sales_amount": 0.0},
        {"state": "C", "sales_amount": 10.0},
        {"state": "D", "total_stations": 1, "sales_amount": 1000.0},
        {"state": "E", "total_stations": 100, "sales_amount": 10.0},
    ])
    got = {r["state"]: r["infrastructure_gap"] for r in studies.infrastructure_gap(m).collect()}
    assert got == {"A": 0.0, "B": None, "C": None, "D": 1.0, "E": 0.0}


def test_zscores_use_population_deviation(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0), ("c", None, 5.0)], "state string, x double, k double")
    got = {r["state"]: (r["zx"], r["zk"]) for r in studies.zscore_columns(df, {"zx": "x", "zk": "k"}).collect()}
    assert got == {"a": (-1.0, 0.0), "b": (1.0, 0.0), "c": (None, 0.0)}


def test_correlation_matrix_against_numpy(spark):
    xs = [1.0, 2.0, 3.0, 4.0, 5.0, None]
    ys = [2.0, 1.0, 4.0, 3.0, 6.0, 7.0]
    cs = [3.0, 3.0, 3.0, 3.0, 3.0, 3.0]
    df = spark.createDataFrame(list(zip(xs, ys, cs)), "x double, y double, c double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in studies.correlation_matrix(df, ["x", "y", "c"]).collect()}
    expected = np.corrcoef(xs[:5], ys[:5])[0, 1]
    assert got[("x", "y")] == pytest.approx(expected) and got[("y", "x")] == pytest.approx(expected)
    assert got[("x", "x")] == 1.0 and got[("c", "c")] is None and got[("x", "c")] is None
    assert len(got) == 9


def test_category_rollup(spark):
    prof = spark.createDataFrame(
        [("2W", "scooter", 10.0, 100.0), ("2W", "moped", 5.0, 50.0), ("4W", "scooter", 1.0, 400.0)],
        "vehicle_category string, vehicle_type string, sales_amount double, avg_price double",
    )
    got = {(r["level"], r["name"]): (r["sales_amount"], r["mean_group_price"]) for r in studies.category_rollup(prof).collect()}
    assert got == {("category", "2W"): (15.0, None), ("category", "4W"): (1.0, None),
                   ("type", "scooter"): (None, 250.0), ("type", "moped"): (None, 50.0)}


def test_exact_percentiles_of_hot_and_sparse_values(spark):
    rng = np.random.default_rng(4)
    groups = {"many": rng.normal(size=3000), "hot": np.where(rng.random(999) < 0.6, 7.0, rng.normal(size=999)), "one": np.array([3.0]), "two": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("many", None), ("none", None)]
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r["q"] for r in exact_percentiles(spark.createDataFrame(rows, "g string, value double").repartition(7), "g", probs).collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert np.allclose(got[g], np.quantile(values, probs), rtol=1e-12, atol=1e-12), g


def test_correlations_with_gaps_and_far_from_zero(spark):
    rng = np.random.default_rng(5)
    x = 1e9 + rng.normal(size=(500, 3))
    x[:, 1] += 0.5 * x[:, 0] - 5e8
    there = rng.random((500, 3)) < 0.7
    there[:, 2] &= ~there[:, 0] | (np.arange(500) == 3)  # at most one row with both
    rows = [tuple(float(v) if t else None for v, t in zip(r, m)) for r, m in zip(x, there)]
    got = {(r["col_a"], r["col_b"]): r["r"] for r in studies.correlation_matrix(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    both = there[:, 0] & there[:, 1]
    assert abs(got["a", "b"] - np.corrcoef(x[both, 0], x[both, 1])[0, 1]) < 1e-6 and got["a", "b"] == got["b", "a"]
    assert got["a", "c"] is None and got["a", "a"] == 1.0
