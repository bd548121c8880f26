"""The trend-seasonal model recovers signals planted in made-up series."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.operators import trend

T0 = datetime(2025, 3, 3)
HOURS = 24 * 60


def signal(h):
    """A line that bends once, with a daily wave."""
    return 30 + 0.01 * h - 0.02 * np.maximum(h - 500, 0) + 3 * np.sin(2 * np.pi * h / 24)


@pytest.fixture(scope="module")
def panel(spark):
    rng = np.random.default_rng(0)
    noisy = signal(np.arange(HOURS)) + rng.normal(0, 0.3, HOURS)
    rows = [("a", "down", T0 + timedelta(hours=h), float(v)) for h, v in enumerate(noisy)]
    rows += [("b", "down", T0 + timedelta(hours=h), 5.0) for h in range(200)]  # constant
    rows += [("c", "down", T0, 1.0), ("c", "down", None, 2.0), ("d", "up", T0, None)]
    rows += [("e", "up", T0, 4.0)] * 5  # one instant, repeated
    rows += [("f", "down", T0 + timedelta(hours=h), float("nan") if h == 3 else float(h)) for h in range(50)]
    return spark.createDataFrame(rows, "site_id string, feature string, ts timestamp, y double")


def test_planted_signal_is_recovered_and_continued(panel):
    models = trend.fit_trend_seasonal(panel)
    found = {r.site_id: r for r in models.collect()}
    assert {s: r.status for s, r in found.items()} == {"a": "ok", "b": "ok", "c": "failed", "e": "ok", "f": "ok"}
    assert found["c"].coefficients is None and found["f"].n_obs == 49
    assert found["a"].sd == pytest.approx(0.3, rel=0.1)
    ahead = trend.forecast(models.withColumn("span", F.lit(48 * 3_600_000_000)), "span").toPandas().sort_values("ts")
    a, b = ahead[ahead.site_id == "a"], ahead[ahead.site_id == "b"]
    assert len(a) == 48 and a.ts.iloc[0] == T0 + timedelta(hours=HOURS)
    assert np.abs(a.yhat.to_numpy() - signal(np.arange(HOURS, HOURS + 48))).max() < 0.5
    assert (a.yhat_lower < a.yhat_upper).all()
    assert b.yhat.to_numpy() == pytest.approx(np.full(48, 5.0), abs=1e-3)


def test_multiplicative_models_need_positive_values(panel):
    models = trend.fit_trend_seasonal(panel, multiplicative=True)
    assert {r.site_id: r.status for r in models.collect()} == {"a": "ok", "b": "ok", "c": "failed", "e": "ok", "f": "failed"}
    fitted = trend.predict(panel.where("site_id = 'a'").join(models, ["site_id", "feature"])).toPandas()
    assert np.abs(fitted.yhat - fitted.y).mean() < 1.0


def test_search_keeps_the_setting_of_least_error(panel):
    folds = trend.expanding_folds(panel.where("site_id in ('a', 'c')"))
    sizes = {(r.fold, r.role): r["count"] for r in folds.where("site_id = 'a'").groupBy("fold", "role").count().collect()}
    assert sizes == {(0, "train"): 480, (0, "test"): 480, (1, "train"): 960, (1, "test"): 480}
    scored = trend.backtest(folds, [{"changepoint_prior_scale": c} for c in (0.001, 0.5)]).toPandas()
    assert scored[scored.site_id == "c"].rmse.isna().all()
    a = scored[scored.site_id == "a"].groupby("params").rmse.mean()
    best = trend.best_settings(trend.backtest(folds, [{"changepoint_prior_scale": c} for c in (0.001, 0.5)])).collect()
    assert [(r.site_id, r.params) for r in best] == [("a", a.idxmin())]


def test_empty_panel(panel):
    assert trend.fit_trend_seasonal(panel.limit(0)).count() == 0
