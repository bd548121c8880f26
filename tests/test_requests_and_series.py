"""Request parsing and validation, series shaping, samples and scaler round trips on built rows."""

import json
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellcast.operators import cleaning, series
from cellcast.schema import FEATURES
from cellcast.sources import requests as rq
from cellcast.sources.requests import parse_in_parts

T0 = datetime(2025, 3, 3)


def request_frame(spark, bodies):
    rows = [(i + 1, T0, "bts-1", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, site_id string, body string")


def full_body(n=4, time_col="ts", extra=None, horizon=3):
    data = {time_col: [f"2025-03-03T00:{2 * i:02d}:00" for i in range(n)]}
    for f in FEATURES:
        data[f] = [1.5 + i for i in range(n)]
    data.update(extra or {})
    body = {"data": data}
    if horizon is not None:
        body["inference_length"] = horizon
    return json.dumps(body)


def test_validation_reasons_in_order(spark):
    # Made-up request bodies, one per check, in the order the checks run.
    bodies = [
        full_body(),
        '{"data": {"ts": ["2025-03-03T00:00:00"]',
        full_body(horizon=0),
        json.dumps({"data": {}}),
        json.dumps({"data": {"ts": ["2025-03-03T00:00:00", "2025-03-03T00:01:00"], "down": [1]}}),
        json.dumps({"data": {"value": [1, 2], "up": [3, 4]}}),
        full_body(extra={"ts": ["31/02/2025 25:61", "2025-03-03T00:02:00", "2025-03-03T00:04:00", "2025-03-03T00:06:00"]}),
        full_body(extra={"down": ["n/a", "1", "2", "3"]}),
        json.dumps({"data": {"ts": ["2025-03-03T00:00:00"], "value": [1.0]}}),
        full_body(extra={"up": ["1.00133e-08", "2", None, "3"]}),
    ]
    got = rq.validate_requests(request_frame(spark, bodies)).orderBy("request_id").collect()
    reasons = [r["reason"] for r in got]
    assert reasons == [None, "bad_json", "bad_horizon", "empty", "ragged", "no_time_column", "bad_timestamp", "non_numeric", "missing_features", None]
    assert got[8]["missing"] == sorted(FEATURES)
    assert got[0]["status"] == "accepted" and got[0]["time_column"] == "ts" and got[0]["horizon"] == 3


def test_read_requests_keeps_number_text(spark):
    body = '{"data": {"ts": ["2025-03-03 00:00:00Z", "2025-03-03T01:00:00+02:00"], "down": [1.50, 1e5], "up": [null]}, "inference_length": 2}'
    rows = rq.read_requests(request_frame(spark, [body])).orderBy("position").collect()
    assert rows[0]["cells"] == {"ts": "2025-03-03 00:00:00Z", "down": "1.50", "up": None}
    assert rows[1]["cells"] == {"ts": "2025-03-03T01:00:00+02:00", "down": "1e5"}
    ts = rq.normalize_timestamps(request_frame(spark, [body])).orderBy("position").collect()
    assert ts[0]["ts"] == datetime(2025, 3, 3, 0, 0) and ts[1]["ts"] == datetime(2025, 3, 2, 23, 0)


def test_future_frame_steps_after_latest(spark):
    got = rq.future_frame(request_frame(spark, [full_body(n=5, horizon=3)])).orderBy("k").collect()
    assert [r["ts"] for r in got] == [datetime(2025, 3, 3, 0, 10), datetime(2025, 3, 3, 0, 12), datetime(2025, 3, 3, 0, 14)]
    started = rq.future_frame(request_frame(spark, [full_body(n=5, horizon=2)]), start=1).orderBy("k").collect()
    assert [r["ts"] for r in started] == [datetime(2025, 3, 3, 0, 2), datetime(2025, 3, 3, 0, 4)]


def readings(spark, n=30, step_min=2, sites=("a", "b")):
    rows = []
    for s in sites:
        for i in range(n):
            rows.append((s, T0 + timedelta(minutes=step_min * i), *[float(i * (k + 1)) if i % 7 else None for k in range(len(FEATURES))]))
    return spark.createDataFrame(rows, "site_id string, ts timestamp, " + ", ".join(f"{f} double" for f in FEATURES))


def test_make_windows_counts_and_contents(spark):
    df = readings(spark, 30)
    w = series.make_windows(df, 10, 1, ["down"]).where(F.col("site_id") == "a").orderBy("window_start").collect()
    assert len(w) == 20
    assert w[0]["window_start"] == T0 and w[0]["target_start"] == T0 + timedelta(minutes=20)
    assert w[3]["x"][0][0] == 3.0 and w[3]["y"] == [[13.0]]
    assert w[4]["x"][3][0] is None


def test_infer_frequency_share_counts_rows(spark):
    got = series.infer_frequency(readings(spark, 30).select("site_id", "ts")).collect()
    for r in got:
        assert r["modal_gap_us"] == 120_000_000 and r["share"] == pytest.approx(29 / 30) and r["label"] == "irregular"


def test_sample_random_exact_and_repeatable(spark):
    df = readings(spark, 40)
    a = series.sample_random(df, 7, 42).toPandas()
    b = series.sample_random(df, 7, 42).toPandas()
    assert (a.groupby("site_id").size() == 7).all()
    assert a.sort_values(["site_id", "ts"]).ts.tolist() == b.sort_values(["site_id", "ts"]).ts.tolist()
    small = series.sample_random(df, 100, 1).toPandas()
    assert (small.groupby("site_id").size() == 40).all()


@pytest.mark.parametrize("method", cleaning.SCALERS)
def test_scaling_round_trip(spark, method):
    df = readings(spark, 25)
    scaled, scaler = cleaning.scale(df, method)
    long = scaled.select(
        "site_id", "ts", F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in FEATURES])).alias("e")
    ).select("site_id", "ts", "e.feature", "e.v")
    back = cleaning.inverse_scale_long(long, scaler, ["v"]).toPandas()
    orig = df.toPandas().melt(id_vars=["site_id", "ts"], var_name="feature", value_name="v0")
    m = back.merge(orig, on=["site_id", "ts", "feature"])
    assert np.allclose(m.v.fillna(-1).to_numpy(), m.v0.fillna(-1).to_numpy())


def test_percentile_clip_rejects_bad_factor(spark):
    with pytest.raises(ValueError):
        cleaning.clip_percentile(readings(spark, 5), 1.5)


def test_bodies_are_parsed_a_part_at_a_time():
    bodies = ['{"data": {"ts": ["2025-03-03"]}}', None, "{", '{"data": {"ts": ["2025-03-04"], "down": [1.50]}}']
    parts = list(parse_in_parts(iter([pd.Series(bodies), pd.Series(bodies[:1])]), most=40))
    assert [len(p) for p in parts] == [3, 1, 1]
    assert [c for p in parts for c in p["cols"]] == [[["2025-03-03"]], None, None, [["2025-03-04"], ["1.50"]], [["2025-03-03"]]]


@pytest.mark.parametrize("read", [rq.read_requests, rq.normalize_timestamps, rq.resolve_target, rq.future_frame])
def test_bodies_are_parsed_once(spark, read):
    plan = read(request_frame(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
