"""Forecasts, the hash split and k-means segments: planted signals and laws."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from voltaic.operators import forecast as fc


def planted_series(spark, months=60, key=None):
    rows = []
    for t in range(months):
        y0, m0 = divmod(t, 12)
        ds = dt.date(2020 + y0, m0 + 1, 1)
        season = 300.0 * math.sin(2 * math.pi * (m0 + 1) / 12)
        kink = 40.0 * max(t - 30, 0)
        noise = 25.0 * math.sin(7.3 * t)
        y = 2000.0 + 30.0 * t + kink + season + noise
        rows.append(((key,) if key else ()) + (ds, y))
    schema = ("state string, " if key else "") + "ds date, y double"
    return spark.createDataFrame(rows, schema)


def test_forecast_recovers_planted_trend_and_season(spark):
    series = planted_series(spark)
    rows, model = fc.forecast(series, periods=12)
    out = rows.join(series, "ds", "left").orderBy("ds").collect()
    assert len(out) == 72
    assert all(r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"] for r in out)
    hist = [r for r in out if r["y"] is not None]
    mape = sum(abs(r["y"] - r["yhat"]) / r["y"] for r in hist) / len(hist) * 100
    assert mape < 3.0
    inside = sum(r["yhat_lower"] <= r["y"] <= r["yhat_upper"] for r in hist) / len(hist)
    assert inside >= 0.6
    for a, b in zip(out, out[12:]):
        assert a["yearly"] == pytest.approx(b["yearly"], rel=1e-9, abs=1e-9)
    assert all(r["yhat"] == pytest.approx(r["trend"] + r["yearly"], rel=1e-9) for r in out)


def test_forecast_is_repeatable(spark):
    a = [r["yhat"] for r in fc.forecast(planted_series(spark), 12)[0].orderBy("ds").collect()]
    b = [r["yhat"] for r in fc.forecast(planted_series(spark).repartition(5), 12)[0].orderBy("ds").collect()]
    assert a == b


def test_forecast_rejects_bad_input(spark):
    with pytest.raises(ValueError):
        fc.forecast(planted_series(spark), periods=0)
    empty = spark.createDataFrame([], "ds date, y double")
    with pytest.raises(Exception, match="no rows"):
        fc.forecast(empty, periods=3)[0].collect()


def test_series_are_fitted_independently(spark):
    both = planted_series(spark, key="A").unionByName(planted_series(spark, months=30, key="B"))
    alone = fc.forecast(planted_series(spark, key="A"), 12, by=["state"])[0]
    together = fc.forecast(both, 12, by=["state"])[0].where(F.col("state") == "A")
    a = sorted((r["ds"], r["yhat"]) for r in alone.collect())
    b = sorted((r["ds"], r["yhat"]) for r in together.collect())
    assert a == b


def test_holdout_mape_on_planted_series(spark):
    r = fc.holdout_mape(planted_series(spark), h=12, threshold=12.0).first()
    assert r["holdout_months"] == 12 and r["mape"] < 12.0 and r["retrain"] is False


def test_forecast_table_labels_and_rounding(spark):
    rows = spark.createDataFrame(
        [(dt.date(2026, 1, 1), 2.5, 1.5, 3.5), (dt.date(2025, 12, 1), 9.0, 9.0, 9.0)],
        "ds date, yhat double, yhat_lower double, yhat_upper double",
    )
    got = fc.forecast_table(rows, F.lit(dt.date(2025, 12, 1))).collect()
    assert [(r["month_label"], r["yhat"], r["yhat_lower"], r["yhat_upper"]) for r in got] == [("Jan 2026", 2, 2, 4)]
