"""Forecasters on made-up series: against plain recursions, planted orders and planted signals."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.operators import autoregression, forecast, smoothing, trend

T0 = datetime(2025, 3, 3)
SCHEMA = "site_id string, feature string, ts timestamp, y double"


def rows_of(site, values):
    return [(site, "down", T0 + timedelta(hours=h), float(v)) for h, v in enumerate(values) if v is not None]


def autoregressive(weights, n, seed, constant=3.0):
    rng, y = np.random.default_rng(seed), [10.0] * max(weights)
    for _ in range(n):
        y.append(constant + sum(w * y[-lag] for lag, w in weights.items()) + rng.normal(0, 1))
    return y[50:]


def test_planted_orders_and_coefficients_are_recovered(spark):
    planted = {"two": {1: 1.2, 2: -0.5}, "day": {1: 0.3, 24: 0.6}}
    rows = [r for i, (site, w) in enumerate(planted.items()) for r in rows_of(site, autoregressive(w, 4000, i))]
    walk = np.cumsum(np.random.default_rng(5).normal(0, 1, 3000))
    panel = spark.createDataFrame(rows + rows_of("walk", walk) + rows_of("short", [1.0, 2.0]), SCHEMA)
    found = {r["site_id"]: r for r in autoregression.fit_autoregression(panel).collect()}
    lags = autoregression.lag_set(24)
    for site, weights in planted.items():
        assert found[site]["sd"] == pytest.approx(1, abs=0.05)
        for lag, got in zip(lags, found[site]["coefficients"][1:]):
            assert got == pytest.approx(weights.get(lag, 0), abs=0.08), (site, lag)
    assert (found["two"]["p"], found["day"]["seasonal"]) == (2, 1)
    assert sum(found["walk"]["coefficients"][1:]) == pytest.approx(1, abs=0.02)
    assert found["short"]["status"] == "failed" and found["short"]["coefficients"] is None


def test_forecasts_of_autoregressions_equal_the_recursion(spark):
    values = autoregressive({1: 0.5, 24: 0.4}, 900, 1)
    values[300:310] = [None] * 10  # a gap
    models = autoregression.fit_autoregression(spark.createDataFrame(rows_of("a", values), SCHEMA), length=100).withColumn("steps", F.lit(30))
    model = models.first()
    ahead = autoregression.paths(models, "steps", ["site_id", "feature"]).orderBy("step").toPandas()
    series = list(values)
    for _ in range(30):
        series.append(model["coefficients"][0] + sum(w * series[-lag] for lag, w in zip(autoregression.lag_set(24), model["coefficients"][1:])))
    assert ahead["yhat"].to_numpy() == pytest.approx(np.array(series[-30:]))
    assert (np.diff(ahead["sd"]) >= 0).all()


def smoothed(values, setting, level, slope):
    """(squared errors, level, slope) of the plain recursion."""
    _, _, level_rate, slope_rate, damping = setting
    squares = 0.0
    for value in values:
        level, slope = level + damping * slope, damping * slope
        if not np.isnan(value):
            error = value - level
            squares += error**2
            level, slope = level + level_rate * error, slope + level_rate * slope_rate * error
    return squares, level, slope


@pytest.mark.parametrize("length", [1, 7, 64, 500])
def test_stretches_equal_the_plain_recursion(length):
    rng = np.random.default_rng(2)
    values = 5 + np.cumsum(rng.normal(0.1, 1, 200))
    values[20:60] = np.nan
    settings = [(False, False, 0.3, 0.0, 0.0), (False, False, 0.6, 0.1, 1.0), (False, False, 0.2, 0.1, 0.95)]
    parts = []
    for number, start in enumerate(range(0, len(values), length)):
        part = values[start : start + length]
        if not np.isnan(part).all():
            parts.append((number, *smoothing.advance(np.tile(part, (len(settings), 1)), settings)))
    whole, errors = smoothing.chain(parts, settings, length)
    for i, setting in enumerate(settings):
        start = np.array([4.0, 0.5 * (setting[4] > 0), 1.0])
        assert (start @ errors[i] @ start, *(whole[i] @ start)[:2]) == pytest.approx(smoothed(values, setting, *start[:2]))
        best, squares = smoothing.best_start(errors[i], setting[4] > 0)
        assert squares <= start @ errors[i] @ start and squares == pytest.approx(smoothed(values, setting, *best[:2])[0])


def test_smoothing_does_not_depend_on_the_stretches(spark):
    rng = np.random.default_rng(3)
    wave = 20 + 4 * np.sin(np.arange(600) * np.pi / 12)
    panel = spark.createDataFrame(
        rows_of("wave", wave + rng.normal(0, 0.3, 600)) + rows_of("growth", np.exp(np.arange(400) / 80 + rng.normal(0, 0.1, 400)))
        + rows_of("flat", [3.0] * 50) + rows_of("short", [1.0]),
        SCHEMA,
    )
    long, short = ({r["site_id"]: r for r in smoothing.fit_smoothing(panel, length=n).collect()} for n in (512, 37))
    for site in ("wave", "growth", "flat"):
        assert long[site][5:10] == short[site][5:10]
        assert [long[site]["level"], long[site]["sd"]] == pytest.approx([short[site]["level"], short[site]["sd"]], rel=1e-4, abs=1e-5)
    assert long["wave"]["seasonal"] and long["growth"]["logarithms"] and long["short"]["status"] == "failed"


def test_every_forecaster_beats_the_last_value(spark):
    rng = np.random.default_rng(0)
    hours = np.arange(24 * 60)
    signal = 30 + 0.005 * hours + 3 * np.sin(2 * np.pi * hours / 24)
    noisy = signal + rng.normal(0, 0.5, len(hours))
    cut = len(hours) - 48
    panel = spark.createDataFrame(rows_of("a", noisy[:cut]) + rows_of("one", [4.0]), SCHEMA)
    naive = np.abs(signal[cut:] - noisy[cut - 1]).mean()
    for name in forecast.FORECASTERS:
        models = forecast.fit_per_series(panel, name)
        statuses = {r["site_id"]: r["status"] for r in models.collect()}
        assert statuses["a"] == "ok" and (name == "LASTDAY" or statuses["one"] == "failed"), name
        ahead = forecast.forecast(models.where("site_id = 'a'"), 48, [name]).orderBy("step").toPandas()
        assert len(ahead) == 48 and ahead.ts.iloc[0] == T0 + timedelta(hours=cut)
        assert (ahead.yhat_lower <= ahead.yhat_upper).all()
        error = np.abs(ahead.yhat.to_numpy() - signal[cut:]).mean()
        assert error < (naive if name == "LASTDAY" else 1.0), (name, error)


@pytest.mark.parametrize(
    "module, fit", [(smoothing, smoothing.fit_smoothing), (autoregression, autoregression.fit_autoregression), (trend, trend.fit_trend_seasonal)]
)
def test_values_go_to_python_with_numbers_only(spark, monkeypatch, module, fit):
    """Arrays and times beside every value would be most of what is shuffled."""
    sent, apply_to_groups = [], module.apply_to_groups

    def spy(rows, *rest):
        sent.append({name: kind for name, kind in rows.dtypes if name not in forecast.KEYS})
        return apply_to_groups(rows, *rest)

    monkeypatch.setattr(module, "apply_to_groups", spy)
    assert fit(spark.createDataFrame(rows_of("a", range(1, 60)), SCHEMA)).first()["status"] == "ok"
    assert set(sent[0].values()) <= {"int", "bigint", "double"}
