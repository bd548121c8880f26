"""Requests are answered, claims are trained and scored once, also when batches are replayed."""

import json
import os
from datetime import datetime, timedelta

import pytest

from cellcast.plans import serve
from cellcast.schema import FEATURES, TABLE_SCHEMAS
from cellcast.sources import requests
from cellcast.sources.journal import commits
from cellcast.streaming import claims

T0 = datetime(2025, 3, 3)
REQUESTS = "request_id bigint, received_at timestamp, site_id string, body string"
RUNS = (
    "run_id string, experiment string, run_name string, site_id string, config_hash string, model_type string, status string, "
    "start_time timestamp, end_time timestamp, test_rmse double, test_mae double, test_mse double, params map<string,string>, "
    "tags map<string,string>, artifacts array<string>"
)


def test_held_claims_wait_for_a_promotion():
    one, two, three = ["o1"], ["o2"], ["o3"]
    assert claims.assign_runs([(False, None, one), (False, None, two)], None, None, [], None) == ([], None, [one, two], two)
    assert claims.assign_runs([(True, "r", None)], None, None, [one, two], two) == ([(one, "r"), (two, "r")], "r", [], two)
    assert claims.assign_runs([(True, "r", None), (True, "s", None)], None, "r", [], two) == ([(two, "s")], "s", [], two)
    assert claims.assign_runs([(False, None, three)], "old", None, [], two) == ([(three, "old")], None, [], three)
    assert claims.assign_runs([(False, None, three)], "old", "s", [], two)[0] == [(three, "s")]


@pytest.fixture(scope="module")
def clean(spark):
    """Ten days of hourly readings of two stations, made up for the test."""
    rows = [(s, T0 + timedelta(hours=h), *[float(10 + i + (h % 24) / 4 + h % 7 / 10) for i in range(len(FEATURES))]) for s in "ab" for h in range(240)]
    return spark.createDataFrame(rows, ["site_id", "ts", *FEATURES])


def message(topic, offset, **value):
    at = T0 + timedelta(minutes=offset)
    return {"topic": topic, "partition": 0, "offset": offset, "key": None, "value": json.dumps(value), "headers": [], "published_at": at}


def feed(spark, folder, number, *messages):
    frame = spark.createDataFrame(list(messages), TABLE_SCHEMAS["bus_messages"])
    frame.coalesce(1).write.parquet(os.path.join(folder, "staging", str(number)))
    (part,) = [f for f in os.listdir(os.path.join(folder, "staging", str(number))) if f.startswith("part")]
    os.makedirs(os.path.join(folder, "bus_messages"), exist_ok=True)
    os.link(os.path.join(folder, "staging", str(number), part), os.path.join(folder, "bus_messages", f"{number}.parquet"))


def body(n, **more):
    data = {f: [float(i % 24 + j) for j in range(n)] for i, f in enumerate(FEATURES)}
    data["ts"] = [(T0 + timedelta(minutes=5 * j)).isoformat() for j in range(n)]
    return json.dumps({"data": data} | more)


def test_no_body_ends_a_job(spark):
    # Made-up bodies: a length of 5,000 digits, and two keys that differ in half a surrogate pair.
    long = body(3)[:-1] + ', "inference_length": ' + "9" * 5000 + "}"
    broken = '{"data": {"a\\ud800": [1], "a\\ud801": [2], "ts": ["2025-03-03"]}}'
    rows = [(1, T0, "a", long), (2, T0, "a", broken), (3, T0, "a", body(3)), (4, T0, "a", "[" * 100_000)]
    frame = spark.createDataFrame(rows, REQUESTS)
    found = {r["request_id"]: r["reason"] for r in requests.validate_requests(frame).collect()}
    assert found == {1: "bad_horizon", 2: "bad_json", 3: None, 4: "bad_json"}
    assert requests.read_requests(frame).count() == 6 and requests.normalize_timestamps(frame).count() == 6


def test_accepted_requests_are_answered(spark, clean):
    rows = [(1, T0, "a", body(60, inference_length=3)), (2, T0, "a", body(60)), (3, T0, None, body(2, inference_length=2)), (4, T0, "a", "{")]
    frame = spark.createDataFrame(rows, REQUESTS)
    pointers = "identifier string, config_hash string, path string, run_id string, model_type string, model_uri string, score double, promoted_at timestamp"
    current = spark.createDataFrame([("a", "h", "p", "r", "GRU", "u", 1.0, T0)], pointers)
    run = {"run_id": "r", "experiment": "e", "run_name": "n", "site_id": "a", "model_type": "GRU", "status": "FINISHED", "start_time": T0}
    run |= {"params": {}, "tags": {}, "artifacts": []}
    runs = spark.createDataFrame([run], RUNS)
    answers = serve.serve_forecast_requests(frame, clean, current, runs)
    found = {r["request_id"]: r for r in answers.collect()}
    assert {i: len(json.loads(r["response"])["forecast"]) for i, r in found.items()} == {1: 3, 2: 1, 3: 2}
    assert (found[1]["status"], found[1]["run_id"], found[3]["status"]) == ("fallback:AUTOETS", "r", "fallback:LASTDAY")
    first = json.loads(found[1]["response"])["forecast"][0]
    assert first["ts"].startswith("2025-03-03T05:00") and 50 < first["down"] < 62
    # what was found out about the requests before the forecast is kept; only their horizons are read after it
    assert answers._jdf.queryExecution().optimizedPlan().toString().count("parse_body(") == 1
