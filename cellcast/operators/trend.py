"""Trend and seasonality of many series at once, fitted from sums.

The model is additive in known functions of time: a line that may bend at changepoints, and daily, weekly and yearly
waves. Its least-squares fit with Gaussian priors needs only sums over the readings (the products of the functions
with each other and with the values). Each task sums one stretch of one series; the sums of a series are then
added and solved, once for every setting asked for. No task holds a series, and a search over settings reads the
data once.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast.operators.groups import apply_to_groups
from cellcast.session import materialize

DAY = 86_400.0
CHANGEPOINTS = np.linspace(0.0, 0.8, 12)[1:-1]  # as shares of the fitted span
WAVES = ((DAY, 4), (7 * DAY, 3), (365.25 * DAY, 3))  # period in seconds and number of harmonics
STRETCH = 28 * DAY
DEFAULTS = {"changepoint_prior_scale": 0.05, "seasonality_prior_scale": 10.0}
PRIOR_GRID = [
    {"changepoint_prior_scale": c, "seasonality_prior_scale": s} for c in (0.01, 0.05, 0.5) for s in (1.0, 10.0)
]
Z80 = 1.2815515655446004  # two-sided 80% normal quantile


def _functions(t: np.ndarray, first: np.ndarray, span: np.ndarray) -> np.ndarray:
    """The model's functions of time, one row for each instant; waves seen for under two periods are zero."""
    share = (t - first) / span
    columns = [np.ones_like(share), share, *[np.maximum(share - c, 0.0) for c in CHANGEPOINTS]]
    for period, order in WAVES:
        seen = span >= 2 * period
        for k in range(1, order + 1):
            angle = 2 * np.pi * k * t / period
            columns += [np.sin(angle) * seen, np.cos(angle) * seen]
    return np.column_stack(columns)


def _priors(changepoint_prior_scale: float, seasonality_prior_scale: float) -> np.ndarray:
    """Inverse prior variance of every coefficient; level and slope are free."""
    waves = 2 * sum(order for _, order in WAVES)
    return np.concatenate(
        [[0.0, 0.0], np.full(len(CHANGEPOINTS), changepoint_prior_scale**-2.0), np.full(waves, seasonality_prior_scale**-2.0)]
    )


def _solve(gram: np.ndarray, moment: np.ndarray, square: float, n: int, prior: np.ndarray) -> tuple[np.ndarray, float]:
    """Coefficients under the priors and the residual standard deviation, all in scaled units."""

    def noise(beta: np.ndarray) -> float:
        return max((square - 2 * beta @ moment + beta @ gram @ beta) / n, 1e-12)

    free = np.linalg.lstsq(gram, moment, rcond=1e-10)[0]
    beta = np.linalg.solve(gram + noise(free) * np.diag(prior) + 1e-9 * np.eye(len(gram)), moment)
    return beta, float(np.sqrt(noise(beta)))


def fit_trend_seasonal(
    panel: DataFrame, keys: list[str] = ["site_id", "feature"], grid: list[dict] = [DEFAULTS], multiplicative: bool = False
) -> DataFrame:
    """One model for each series and setting: ``(keys, params, status, n_obs, first_ts, last_ts, coefficients, sd)``.

    ``panel`` holds ``(keys, ts, y)``; null and non-finite values are ignored. A series with under three values,
    or with values of zero or less where ``multiplicative`` is set, has status 'failed' and no coefficients.
    """
    y = F.ln(F.when(F.col("y") > 0, F.col("y"))) if multiplicative else F.col("y").cast("double")
    rows = panel.where(F.col("ts").isNotNull() & (F.abs("y") < float("inf")))
    rows = rows.select(*keys, "ts", (F.unix_micros("ts") / 1e6).alias("__t"), y.alias("__y"))
    spans = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.greatest(F.max(F.abs("__y")), F.lit(1e-12)).alias("scale"),
        F.when((F.count(F.lit(1)) >= 3) & (F.count("__y") == F.count(F.lit(1))), "ok").otherwise("failed").alias("status"),
    )
    spans = materialize(spans, "series-spans")
    first = F.unix_micros("first_ts") / 1e6
    span = F.greatest(F.unix_micros("last_ts") / 1e6 - first, F.lit(1.0))
    known = spans.where("status = 'ok'").select(*keys, first.alias("__first"), span.alias("__span"), "scale")
    placed = rows.drop("ts").join(known, keys).withColumn("__stretch", F.floor(F.col("__t") / STRETCH))

    def add_up(pdf: pd.DataFrame) -> list[list]:
        x = _functions(*(pdf[c].to_numpy(float) for c in ("__t", "__first", "__span")))
        full = np.column_stack([x, pdf["__y"].to_numpy(float) / pdf["scale"].to_numpy(float)])
        return [[len(pdf), (full.T @ full).ravel()]]

    settings = [DEFAULTS | chosen for chosen in grid]

    def solve(pdf: pd.DataFrame) -> list[list]:
        total = np.sum(np.stack(pdf["sums"].to_list()), axis=0)
        width = int(round(len(total) ** 0.5))
        total = total.reshape(width, width)
        out = []
        for chosen in settings:
            beta, sd = _solve(total[:-1, :-1], total[:-1, -1], total[-1, -1], int(pdf["n"].sum()), _priors(**chosen))
            out.append([json.dumps(chosen, sort_keys=True), beta, sd])
        return out

    stretches = apply_to_groups(placed, [*keys, "__stretch"], lambda groups: map(add_up, groups), "n bigint, sums array<double>")
    models = apply_to_groups(stretches, keys, lambda groups: map(solve, groups), "params string, coefficients array<double>, sd double")
    named = spans.select("*", F.explode(F.array(*[F.lit(json.dumps(c, sort_keys=True)) for c in settings])).alias("params"))
    rescaled = F.transform("coefficients", lambda c: c * F.col("scale"))
    return named.join(models, [*keys, "params"], "left").select(
        *keys, "params", F.lit(multiplicative).alias("multiplicative"), "status", "n_obs", "first_ts", "last_ts",
        rescaled.alias("coefficients"), (F.col("sd") * F.col("scale")).alias("sd"),
    )


@F.pandas_udf(T.DoubleType())
def _value_at(t: pd.Series, first: pd.Series, last: pd.Series, coefficients: pd.Series) -> pd.Series:
    """The model's value at each instant (all times in seconds)."""
    if not len(t):
        return pd.Series([], dtype=float)
    start = first.to_numpy(float)
    x = _functions(t.to_numpy(float), start, np.maximum(last.to_numpy(float) - start, 1.0))
    return pd.Series(np.einsum("ij,ij->i", x, np.stack(coefficients.to_list())))


def predict(models_at: DataFrame) -> DataFrame:
    """Add ``yhat`` and its 80% bounds to rows that hold a fitted model's columns and an instant ``ts``."""
    seconds = [F.unix_micros(c) / 1e6 for c in ("ts", "first_ts", "last_ts")]
    rows = models_at.where(F.col("coefficients").isNotNull()).withColumn("__v", _value_at(*seconds, F.col("coefficients")))

    def shown(v):
        return F.when(F.col("multiplicative"), F.exp(v)).otherwise(v)

    margin = F.lit(Z80) * F.col("sd")
    return rows.withColumns(
        {"yhat": shown(F.col("__v")), "yhat_lower": shown(F.col("__v") - margin), "yhat_upper": shown(F.col("__v") + margin)}
    ).drop("__v")


def forecast(models: DataFrame, horizon_us: str, step_us: int = 3_600_000_000) -> DataFrame:
    """Forecasts every ``step_us`` past each model's last value until column ``horizon_us`` is covered."""
    steps = F.greatest(F.ceil(F.col(horizon_us) / F.lit(step_us)), F.lit(1)).cast("int")
    ahead = models.select("*", F.explode(F.sequence(F.lit(0), steps - 1)).alias("step"))
    ahead = ahead.withColumn("ts", F.timestamp_micros(F.unix_micros("last_ts") + (F.col("step") + 1) * F.lit(step_us)))
    return predict(ahead).select("site_id", "feature", "ts", "step", "yhat", "yhat_lower", "yhat_upper")


def backtest(folds: DataFrame, grid: list[dict] = [DEFAULTS]) -> DataFrame:
    """Refit on every fold's training rows and report its errors on the test rows.

    ``folds`` holds ``(site_id, feature, fold, role, ts, y)`` with role 'train' or 'test'. Errors are null
    where the fit failed; MAPE leaves out values of zero.
    """
    keys = ["site_id", "feature", "fold"]
    models = materialize(fit_trend_seasonal(folds.where("role = 'train'"), keys, grid), "fold-models")
    tested = predict(folds.where("role = 'test' and y is not null").select(*keys, "ts", "y").join(models, keys))
    error = F.col("yhat") - F.col("y")
    scores = tested.groupBy(*keys, "params").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(error)).alias("mae"), F.avg(error * error).alias("mse"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        (100 * F.avg(F.when(F.col("y") != 0, F.abs(error / F.when(F.col("y") != 0, F.col("y")))))).alias("mape"),
    )
    fitted = models.select(*keys, "params", "status", F.col("last_ts").alias("trained_to"))
    return fitted.join(scores, [*keys, "params"], "left")


def expanding_folds(panel: DataFrame) -> DataFrame:
    """Two folds for each series: train on its first third and test on the second, then on two thirds and the last.

    Parts are thirds of the series' time span, so no row needs a number and no series is sorted.
    """
    keys = ["site_id", "feature"]
    t = F.unix_micros("ts")
    spans = panel.groupBy(*keys).agg(F.min(t).alias("__from"), F.max(t).alias("__to"))
    third = F.least(F.floor(3 * (t - F.col("__from")) / F.greatest(F.col("__to") - F.col("__from"), F.lit(1))), F.lit(2))
    rows = panel.join(spans, keys).select(*keys, "ts", "y", third.alias("__third"))
    rows = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("fold")).where("__third <= fold + 1")
    return rows.select(*keys, "fold", F.when(F.col("__third") <= F.col("fold"), "train").otherwise("test").alias("role"), "ts", "y")


def best_settings(folds: DataFrame) -> DataFrame:
    """Per series, the setting of the lowest mean RMSE over its folds; a setting that failed on a fold is out."""
    keys = ["site_id", "feature"]
    means = folds.groupBy(*keys, "params").agg(
        *[F.avg(m).alias(m) for m in ("rmse", "mae", "mse", "mape")], F.count_if(F.col("rmse").isNull()).alias("failed")
    )
    rank = Window.partitionBy(*keys).orderBy("rmse", "params")
    best = means.where("failed = 0").withColumn("__r", F.row_number().over(rank)).where("__r = 1")
    return best.select(*keys, "params", "rmse", "mae", "mse", "mape")
