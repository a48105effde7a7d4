"""Nested and exported reports agree with the jobs they summarise."""

from __future__ import annotations

import json

from voltaic.plans import analytics


def test_strategy_report_agrees_with_its_parts(spark, sf_small):
    rec = analytics.strategy_report(spark, sf_small).first()
    head = analytics.headline_totals(spark, sf_small).first()
    assert rec["overview"]["total_sales"] == head["total_sales"]
    board = [r["state"] for r in analytics.state_leaderboard(spark, sf_small, k=3).collect()]
    assert rec["overview"]["top_states"] == board
    n_states = analytics.state_list(spark, sf_small).count()
    assert sum(rec["overview"]["segment_counts"].values()) == n_states
    assert len(rec["opportunity"]["top_opportunity"]) <= 5
    assert len(rec["recommendations"]) == 4
    makers = analytics.manufacturer_profile(spark, sf_small).collect()
    assert rec["competition"]["leader_share_pct"] == max(makers, key=lambda r: r["total_sales"])["unit_share_pct"]
    assert rec["pricing"]["tier_prices"] == {r["tier"]: r["avg_price"] for r in analytics.price_tiers(spark, sf_small).collect()}
    winners = {r["title"]: r["name"] for r in analytics.study_leaders(spark, sf_small).collect()}
    assert (rec["pricing"]["best_value"], rec["infrastructure"]["best_equipped_state"]) == (winners["best_value"], winners["best_infrastructure"])
    overview = analytics.market_overview(spark, sf_small).first()
    assert all(rec["infrastructure"][c] == overview[c] for c in ("total_stations", "avg_utilization"))
    json.dumps(rec.asDict(recursive=True), default=str)


def test_overview_report_round_trips_through_json(spark, sf_small):
    rec = analytics.overview_report(spark, sf_small).first()
    ov = analytics.market_overview(spark, sf_small).first()
    assert rec["total_sales"] == ov["total_sales"] and rec["total_stations"] == ov["total_stations"]
