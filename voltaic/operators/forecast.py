"""Trend-plus-seasonality forecasts for many monthly series at once.

Model, per series (one row per month, ``t`` months from its start):

    y = a + b*t + sum_j d_j * max(t - c_j, 0) + s[month]

a continuous piecewise-linear trend with changepoints ``c_j`` every
three months over the first 80% of the history, plus a yearly effect
``s`` per calendar month that sums to zero over a year.  Changepoint
deltas carry a ridge penalty, so the trend bends only where the data
insists.  Series shorter than 24 months get the trend alone.  The 80%
band is ``yhat +- 1.2816 * residual deviation``.

Fitting is the only step that needs Python: each series is one small
group (one row per month) handed to NumPy by ``applyInPandas``, so all
series fit in parallel.  The fit returns one model row per series
(coefficients as arrays), which is saved as the model table;
predictions are Spark expressions over the model and a month spine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Z80 = 1.2815515655446004  # two-sided 80% normal quantile
MIN_SEASONAL_MONTHS = 24
CHANGEPOINT_EVERY = 3
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PENALTY = 2.0


def _design(t: np.ndarray, month: np.ndarray, cps: np.ndarray, seasonal: bool) -> np.ndarray:
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - c, 0.0) for c in cps]
    if seasonal:
        for m in range(1, 12):
            cols.append((month == m).astype(float) - (month == 12).astype(float))
    return np.column_stack(cols)


def fit_series(t: np.ndarray, month: np.ndarray, y: np.ndarray) -> dict:
    """Ridge-penalised least squares fit of one series (see module doc)."""
    n = len(t)
    seasonal = n >= MIN_SEASONAL_MONTHS
    horizon = int(np.floor((n - 1) * CHANGEPOINT_RANGE))
    cps = np.arange(CHANGEPOINT_EVERY, horizon, CHANGEPOINT_EVERY, dtype=float) if n >= 6 else np.array([])
    X = _design(t, month, cps, seasonal)
    scale = max(float(np.mean(np.abs(y))), 1.0)
    ys = y / scale
    penalty = np.zeros(X.shape[1])
    penalty[2 : 2 + len(cps)] = CHANGEPOINT_PENALTY
    beta = np.linalg.lstsq(X.T @ X + np.diag(penalty), X.T @ ys, rcond=None)[0] * scale
    resid = y - X @ beta
    dof = max(n - 2, 1)
    sd = float(np.sqrt(np.sum(resid**2) / dof)) if n > 1 else 0.0
    season = np.zeros(12)
    if seasonal:
        s11 = beta[2 + len(cps) :]
        season[:11] = s11
        season[11] = -float(np.sum(s11))
    return {
        "intercept": float(beta[0]),
        "slope": float(beta[1]),
        "changepoints": [float(c) for c in cps],
        "deltas": [float(d) for d in beta[2 : 2 + len(cps)]],
        "season": [float(s) for s in season],
        "sigma": sd,
        "n_months": int(n),
    }


MODEL_FIELDS = [
    T.StructField("start", T.DateType()),
    T.StructField("last", T.DateType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("slope", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("deltas", T.ArrayType(T.DoubleType())),
    T.StructField("season", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("n_months", T.IntegerType()),
]


def fit_models(series: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One model row per series of (``by``..., ds, y)."""
    by = by or []
    key_fields = [f for f in series.schema.fields if f.name in by]
    schema = T.StructType(key_fields + MODEL_FIELDS)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds", kind="mergesort")
        ds = pd.to_datetime(pdf["ds"])
        start = ds.iloc[0]
        t = ((ds.dt.year - start.year) * 12 + (ds.dt.month - start.month)).to_numpy(dtype=float)
        model = fit_series(t, ds.dt.month.to_numpy(), pdf["y"].to_numpy(dtype=float))
        row = {k: pdf[k].iloc[0] for k in by}
        row.update(model, start=pdf["ds"].iloc[0], last=pdf["ds"].iloc[-1])
        return pd.DataFrame([row], columns=[f.name for f in schema.fields])

    if by:
        return series.groupBy(*by).applyInPandas(fit, schema)
    # A key-less series (one row per month) is a single group.
    return series.withColumn("_series", F.lit(0)).groupBy("_series").applyInPandas(fit, schema)


def _months_between(a: Column, b: Column) -> Column:
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("double")


def predict(models: DataFrame, periods: int, by: list[str] | None = None) -> DataFrame:
    """Rows from each series' first month through its last plus ``periods``.

    Columns: keys, ds, trend, yearly, yhat, yhat_lower, yhat_upper.
    """
    by = by or []
    spine = models.select(
        "*",
        F.explode(
            F.sequence(F.col("start"), F.add_months(F.col("last"), periods), F.expr("interval 1 month"))
        ).alias("ds"),
    )
    t = _months_between(F.col("ds"), F.col("start"))
    hinge = F.aggregate(
        F.arrays_zip(F.col("changepoints").alias("c"), F.col("deltas").alias("d")),
        F.lit(0.0),
        lambda acc, x: acc + x["d"] * F.greatest(t - x["c"], F.lit(0.0)),
    )
    trend = F.col("intercept") + F.col("slope") * t + hinge
    yearly = F.element_at(F.col("season"), F.month(F.col("ds")))
    out = spine.select(
        *[F.col(k) for k in by],
        F.col("ds").cast("date").alias("ds"),
        trend.alias("trend"),
        yearly.alias("yearly"),
        F.col("sigma"),
    ).withColumn("yhat", F.col("trend") + F.col("yearly"))
    band = F.lit(Z80) * F.col("sigma")
    return out.withColumn("yhat_lower", F.col("yhat") - band).withColumn("yhat_upper", F.col("yhat") + band).drop(
        "sigma"
    )


def check_periods(periods: int) -> None:
    if periods <= 0:
        raise ValueError(f"periods must be positive, got {periods}")


def forecast(series: DataFrame, periods: int = 12, by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(forecast rows, model rows) for every series of (``by``..., ds, y).

    The model table (one small row per series) is cached and counted
    once, which both fails the job on empty input and keeps the series
    from being rebuilt for the predictions.
    """
    check_periods(periods)
    models = fit_models(series, by).cache()
    if models.count() == 0:
        raise ValueError("forecast input has no rows")
    return predict(models, periods, by), models


def holdout_mape(series: DataFrame, h: int = 12, threshold: float = 12.0) -> DataFrame:
    """Fit on all but the last ``h`` months, score the held-out months.

    One row: holdout_months (held-out months with y <> 0), mape (percent,
    NULL when none) and retrain (mape > threshold).
    """
    last = series.agg(F.max("ds").alias("_last"))
    tagged = series.crossJoin(F.broadcast(last)).withColumn(
        "_held", F.col("ds") > F.add_months(F.col("_last"), -h)
    )
    train = tagged.where(~F.col("_held")).select("ds", "y")
    held = tagged.where(F.col("_held")).select(F.col("ds").alias("_hds"), F.col("y").alias("_hy"))
    fc, _ = forecast(train, periods=h)
    scored = held.join(fc, F.col("_hds") == F.col("ds"), "left").where(F.col("_hy") != 0)
    agg = scored.agg(
        F.count(F.lit(1)).alias("holdout_months"),
        F.avg(F.abs(F.col("_hy") - F.col("yhat")) / F.abs(F.col("_hy")) * F.lit(100.0)).alias("mape"),
    )
    return agg.select(
        F.col("holdout_months").cast("long"), "mape",
        F.coalesce(F.col("mape") > F.lit(threshold), F.lit(False)).alias("retrain"),
    )


def forecast_summary(fc: DataFrame, cutoff: Column) -> DataFrame:
    """Months after ``cutoff``: their count, total yhat and peak month."""
    future = fc.where(F.col("ds") > cutoff)
    return future.agg(
        F.count(F.lit(1)).cast("long").alias("months"),
        F.sum("yhat").alias("total_forecast"),
        F.min_by(F.col("ds"), F.struct(-F.col("yhat"), F.col("ds"))).alias("peak_month"),
    )


def forecast_table(fc: DataFrame, cutoff: Column) -> DataFrame:
    """Future months with a 'Jan 2026' label and integer estimates (half-even)."""
    future = fc.where(F.col("ds") > cutoff)
    return future.select(
        "ds",
        F.date_format("ds", "MMM yyyy").alias("month_label"),
        *[F.rint(F.col(c)).cast("long").alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")],
    )
