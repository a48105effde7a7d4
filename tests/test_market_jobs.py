"""Monthly KPIs, charging network, file quality, study leaders and state names on small made-up tables."""

from __future__ import annotations

from datetime import date

from voltaic.operators import kpi, network, quality, reports
from voltaic.plans import analytics

MASTER = "date date, state string, sales_amount double, revenue double, ev_penetration_rate double, total_stations bigint"


def test_kpis_by_month_compare_with_the_latest_month_a_year_before(spark):
    rows = [
        (date(2022, 1, 5), "a", 40.0, 1.0, 0.1, 1), (date(2022, 3, 1), "a", 50.0, 1.0, 0.1, 1), (date(2022, 6, 1), "a", 70.0, 1.0, None, 1),
        (date(2023, 4, 1), "a", 60.0, 2.0, 0.1, 3), (date(2023, 4, 30), "b", 30.0, 2.0, 0.2, None), (date(2023, 4, 9), None, 10.0, 2.0, 0.9, 90),
        (None, "a", 999.0, 1.0, 0.5, 1),
    ]
    months = {r.report_month: r for r in kpi.kpis_by_month(spark.createDataFrame(rows, MASTER)).collect()}
    assert len(months) == 4
    last = months[date(2023, 4, 1)]
    assert (last.total_sales, last.total_revenue, last.yoy_growth, last.avg_penetration, last.infrastructure_score) == (100.0, 6.0, 100.0, 15.0, 30.0)
    assert months[date(2022, 6, 1)].yoy_growth == 0 and months[date(2022, 6, 1)].avg_penetration is None
    alerts = kpi.kpi_alerts(kpi.kpis_by_month(spark.createDataFrame(rows, MASTER)), keep=["report_month"]).collect()
    assert sorted(a.report_month.month for a in alerts if a.metric == "yoy_growth") == [1, 3, 6]
    assert kpi.kpis_by_month(spark.createDataFrame([], MASTER)).count() == 0


def test_operator_share_counts_repeats_once_and_sites_without_operator(spark):
    rows = [(1, "x", "a", 3, None), (1, "x", "a", 3, None), (2, "y", "a", 5, 0), (3, None, "a", 2, 0), (4, "x", None, 9, 9), (5, "x", "b", None, None)]
    sites = spark.createDataFrame(rows, "site_id bigint, operator string, state string, total_stations bigint, fast_chargers bigint")
    got = {(r.operator, r.state): tuple(r)[2:] for r in network.operator_share(sites).collect()}
    assert got == {("x", "a"): (3, 0, 0.3, None), ("y", "a"): (5, 0, 0.5, None), ("x", "b"): (0, 0, None, None)}


def test_rollout_counts_earlier_sites_and_no_later_ones(spark):
    months = spark.createDataFrame([("a", date(2023, 1, 1), 0.0), ("a", date(2023, 2, 1), 500.0), ("a", date(2023, 3, 1), 500.0)], "state string, month_year date, sales_amount double")
    sites = spark.createDataFrame(
        [("a", date(2020, 5, 5), 2, None), ("a", date(2023, 2, 28), 4, 1), ("a", date(2023, 4, 1), 50, 50), ("a", None, 9, 9), ("b", date(2020, 1, 1), 7, 7)],
        "state string, date_installed date, total_stations bigint, fast_chargers bigint")
    got = [tuple(r)[2:] for r in network.charging_rollout(months, sites).orderBy("month_year").collect()]
    assert got == [(0.0, 2, 0, None), (500.0, 6, 1, 12.0), (1000.0, 6, 1, 6.0)]


def test_file_quality_adds_up_to_the_whole_feed(spark, sf_small):
    df = spark.createDataFrame([("f", 1, None), ("f", 1, None), ("f", 2, "NA"), ("g", 1, "")], "source_file string, n int, t string")
    got = {r.source_file: tuple(r)[1:] for r in quality.quality_by_group(df, "source_file").collect()}
    assert got == {"f": (3, 2, 1, 44.44), "g": (1, 0, 0, 100.0)}
    files = analytics.state_quality_scores(spark, sf_small).agg({"total_rows": "sum", "null_cells": "sum", "duplicate_rows": "sum"})
    whole = quality.quality_score(spark.read.parquet(f"{sf_small}/ev_sales_feed.parquet"), "feed").first()
    sums = files.first().asDict()
    assert all(sums[f"sum({c})"] == whole[c] for c in ("total_rows", "null_cells", "duplicate_rows"))


def test_study_leaders_break_ties_by_name_and_skip_nulls(spark):
    pricing = spark.createDataFrame([("m", "c", "v", 1.0), ("k", "c", "w", 1.0), ("a", "c", "v", None)], "manufacturer string, vehicle_category string, vehicle_type string, value_score double")
    states = spark.createDataFrame(
        [("s", 1.0, 2.0, 3.0, 4.0, None), ("r", 1.0, 1.0, 5.0, 4.0, None)],
        "state string, infrastructure_score double, station_efficiency double, opportunity_score double, growth_potential double, infrastructure_gap double")
    got = {r.title: (r.name, r.value) for r in reports.study_leaders(pricing, states, states, states, states).collect()}
    assert got == {"best_value": ("k w", 1.0), "best_infrastructure": ("r", 1.0), "most_efficient": ("s", 2.0), "top_opportunity": ("r", 5.0), "highest_growth": ("r", 4.0)}


def test_snapshot_answers_equal_the_jobs(spark, sf_small):
    rows = analytics.api_snapshot(spark, sf_small).collect()
    kpis = analytics.market_kpis(spark, sf_small).first().asDict()
    assert {r.field: r.text if r.field == "market_maturity" else r.number for r in rows if r.endpoint == "kpis/market"} == kpis
    assert {r.record for r in rows if r.endpoint == "states"} == {r.state for r in analytics.state_list(spark, sf_small).collect()}
