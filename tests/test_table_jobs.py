"""Small table jobs against answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from voltaic.operators import forecast, kpi


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    """Three sales rows, one market record and one charging site, made up for the test."""
    folder = tmp_path_factory.mktemp("feeds")
    text = dict.fromkeys(["vehicle_category", "vehicle_segment", "vehicle_type", "fuel_type", "battery_capacity", "charging_time"])
    at = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    sale = lambda i, maker, units, share: {"sale_id": i, "date": "2024-01-01", "state": "Goa", "manufacturer": maker, **text, "sales_amount": units,
                                           "price_range": "100 - 200", "market_share": share, "source_file": "a.csv", "line_no": i, "landed_at": at}
    kinds = {"sale_id": pa.int64(), "line_no": pa.int64(), "landed_at": pa.timestamp("us", "UTC")}
    sales = [sale(1, " acme ", "3", "0.1"), sale(2, "ACME", "4.0", "0.3"), sale(3, "Beta", None, None)]
    write = lambda name, rows, types: pq.write_table(pa.Table.from_pylist(rows, pa.schema([(c, types.get(c, pa.string())) for c in rows[0]])), folder / f"{name}.parquet")
    write("ev_sales_feed", sales, kinds)
    numbers = {"ev_penetration_rate": 0.2, "total_population": 1000, "gdp_per_capita": 5, "gasoline_price": 1.0, "incentives_available": 1, "state_subsidy_index": 0.5, "charging_infrastructure_score": 0.5}
    write("market_metrics", [{"date": "2024-01-01", "state": "Goa", **numbers}], {k: pa.float64() if isinstance(v, float) else pa.int64() for k, v in numbers.items()})
    write("charging_sites", [{"site_id": 1, "state": "Goa", "operator": "x", "total_stations": 4, "fast_chargers": 1, "date_installed": "2023-01-01", "utilization_rate": 0.5}],
          {"site_id": pa.int64(), "total_stations": pa.int64(), "fast_chargers": pa.int64(), "utilization_rate": pa.float64()})
    return str(folder)


def test_forecast_summary_counts_months_after_the_cutoff(spark):
    rows = [(dt.date(2025, m, 1), y) for m, y in ((1, 99.0), (2, 5.0), (3, 8.0), (4, 8.0))]
    got = forecast.forecast_summary(spark.createDataFrame(rows, "ds date, yhat double"), F.lit(dt.date(2025, 1, 1))).first()
    assert tuple(got) == (3, 21.0, dt.date(2025, 3, 1))


@pytest.mark.parametrize(("growth", "score", "bands"), [(12.0, 35.0, ("fast", "dense")), (11.99, 34.99, ("moderate", "adequate")), (4.0, 12.0, ("moderate", "adequate")), (3.99, 11.99, ("slow", "thin"))])
def test_summary_bands(spark, growth, score, bands):
    kpis = spark.createDataFrame([(growth, score, 8.75, 2.5e9)], "yoy_growth double, infrastructure_score double, avg_penetration double, total_revenue double")
    states = spark.createDataFrame([("a", 1.0, -50.0), ("b", 3.0, 50.0), ("c", 2.0, 0.0)], "state string, ev_penetration_rate double, vs_national_avg double")
    got = kpi.executive_summary(kpis, states).first()
    assert (got["pace_band"], got["charger_band"]) == bands and got["revenue_billion"] == 2.5 and got["top_states"] == ["b", "c", "a"]
