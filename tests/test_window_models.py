"""Window models learn planted relations, and many steps ahead equal feeding forecasts back one by one."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.operators import sequence
from cellcast.operators.sequence import INPUTS, PHASES, WindowModel
from cellcast.schema import FEATURES

T0 = datetime(2025, 3, 3)


def phases(ts):
    micros = (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    return [wave(2 * math.pi * micros / length) for length in sequence.CYCLES_US.values() for wave in (math.sin, math.cos)]


def random_model(rng, targets, input_len=4):
    size = (len(targets), input_len * len(INPUTS))
    return WindowModel(rng.normal(0, 0.2 / input_len, size), rng.normal(0, 0.1, len(targets)), input_len, targets)


def test_forecasts_equal_feeding_them_back(spark):
    rng = np.random.default_rng(5)
    model = random_model(rng, ["down", "mcs_up"])
    rows = []
    for site, hours in (("a", [h for h in range(20) if h not in (7, 8)]), ("b", range(3))):  # b has too few rows
        rows += [(site, T0 + timedelta(hours=h), *rng.normal(size=len(FEATURES)).tolist(), *phases(T0 + timedelta(hours=h))) for h in hours]
    panel = spark.createDataFrame(rows, ["site_id", "ts", *INPUTS])
    got = sequence.forecast_recursive(panel, model, 11).orderBy("step").toPandas()
    window, last = [r[2:] for r in rows if r[0] == "a"][-4:], rows[17][1]
    for k in range(11):
        forecast = model.weights @ np.concatenate(window) + model.constants
        last += timedelta(hours=1)
        new = np.r_[window[-1][: len(FEATURES)], phases(last)]
        new[[INPUTS.index(t) for t in model.targets]] = forecast
        window = [*window[1:], new]
        assert got.yhat[k] == pytest.approx(forecast) and got.ts[k] == last
    assert len(got) == 11 and set(got.site_id) == {"a"}


@pytest.fixture(scope="module")
def windows(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(1500):
        x = rng.normal(size=(3, len(INPUTS)))
        y = 0.5 * x[-1, 0] - 0.3 * x[-2, 1] + 2 + rng.normal(0, 0.01)
        rows.append((f"s{i % 7}", T0 + timedelta(hours=i), T0, x.tolist(), [[float(y)]], "test" if i % 5 == 0 else "train"))
    schema = "site_id string, window_start timestamp, target_start timestamp, x array<array<double>>, y array<array<double>>, split string"
    return spark.createDataFrame(rows, schema)


def test_planted_relation_is_learned(windows):
    model, history = sequence.train_window_model(windows, ["down"])
    planted = np.zeros((3, len(INPUTS)))
    planted[-1, 0], planted[-2, 1] = 0.5, -0.3
    assert np.abs(model.weights[0] - planted.ravel()).max() < 0.01 and model.constants[0] == pytest.approx(2, abs=0.01)
    best = history.where("best").toPandas().sort_values("iteration")
    assert best.loss.iloc[-1] < 0.01 * best.loss.iloc[0] and best.val_mse.iloc[0] == pytest.approx(1e-4, rel=0.3)
    scored = sequence.score_windows(windows, model).toPandas()
    assert len(scored) == 1500 and max(abs(a[0] - b[0]) for a, b in zip(scored.yhat, scored.y)) < 0.06
    runs = sequence.train_sequence_models(windows).toPandas().set_index("model_type")
    assert runs.test_rmse["LINEAR"] < 0.02 < runs.test_rmse["TREES"] < 0.4


def test_attributions_add_up_to_the_forecast(windows):
    rng = np.random.default_rng(2)
    model = random_model(rng, ["down"], 3)
    few = windows.orderBy("window_start").limit(20)
    found = sequence.attribute_inputs(few, model)
    baseline = np.random.default_rng(11).normal(0.0, 0.1, (10, model.weights.shape[1])).mean(axis=0)
    total = found.groupBy("window_start").agg(F.sum("attribution").alias("a"), F.count(F.lit(1)).alias("n")).orderBy("window_start").toPandas()
    flat = np.array([np.ravel(r["x"]) for r in few.orderBy("window_start").collect()])
    assert total.a.to_numpy() == pytest.approx((flat - baseline) @ model.weights[0]) and set(total.n) == {3 * len(INPUTS)}
    one = found.where(f"feature = '{PHASES[-1]}' and input_step = 2").orderBy("window_start").first()
    assert one["attribution"] == pytest.approx((flat[0, -1] - baseline[-1]) * model.weights[0, -1])
    kinds = {r["kind"] for r in sequence.attribution_summary(found).collect()}
    assert kinds == {"by_feature", "by_target_feature", "by_input_step", "top_feature", "most_variable_target"}


def test_windows_of_every_split_are_attributed(windows, monkeypatch):
    from cellcast.plans import jobs

    few = windows.where("minute(window_start) = 0 and day(window_start) = 4")
    monkeypatch.setattr(jobs, "_windows", lambda *_: few)
    found = jobs.attribute_inputs(few.sparkSession, "").select("site_id", "window_start").distinct()
    assert few.select("split").distinct().count() == 2 and found.count() == few.count() > 20
