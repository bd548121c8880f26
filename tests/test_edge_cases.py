"""Hand-worked cases: odd requests, headers, constant series, recipes with lags, and tables stored in parts."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from cellcast.operators import cleaning, series, upkeep
from cellcast.plans import jobs
from cellcast.schema import FEATURES
from cellcast.sources import requests

START = dt.datetime(2025, 3, 3)


def readings(spark, rows):
    """(site, minute, down) as clean readings with all other features null."""
    others = [f"cast(null as double) {f}" for f in FEATURES if f != "down"]
    data = [(site, START + dt.timedelta(minutes=m), None if v is None else float(v)) for site, m, v in rows]
    return spark.createDataFrame(data, "site_id string, ts timestamp, down double").selectExpr("*", *others)


def request_rows(spark, *bodies):
    rows = [(i, START, "a", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp, site_id string, body string")


def test_requests_without_rows(spark):
    table = request_rows(spark, '{"data": {"ts": [], "down": []}}', '{"data": {}}', '{"data": {"ts": ["2025-03-03"], "down": []}}')
    assert [tuple(r) for r in requests.read_requests(table).select("request_id", "position").collect()] == [(2, 0)]
    assert [r["request_id"] for r in requests.normalize_timestamps(table).collect()] == [2]


def test_request_lengths_and_columns(spark):
    data = {"ts": ["2025-03-03"], "value": [1]} | {f: [1] for f in FEATURES}
    bodies = [{"data": data} | more for more in ({}, {"inference_length": None}, {"inference_length": 5, "index_col": "absent"})]
    # half of a surrogate pair, as a broken client might send it; made up for the test
    broken = json.dumps({"data": data | {"note\ud800": ["\udc00"]}})
    rows = requests.validate_requests(request_rows(spark, *map(json.dumps, bodies), broken)).orderBy("request_id").collect()
    assert [r["reason"] for r in rows] == [None, "bad_horizon", None, "non_numeric"]
    assert rows[2]["time_column"] == "ts" and rows[2]["horizon"] == 5


def test_random_samples_come_in_time_order(spark):
    rows = readings(spark, [(s, m, m) for s in "ab" for m in range(300)])
    picked = [(r["site_id"], r["ts"]) for r in series.sample_random(rows, 20).collect()]
    assert len(picked) == 40 and picked == sorted(picked)


def test_values_without_a_fitted_scaler_pass_through(spark):
    scaler = cleaning.fit_scaler(readings(spark, [("a", 0, 2), ("a", 1, 6)]), "minmax")
    values = spark.createDataFrame([("a", "down", 0.5), ("a", "up", 0.5), ("z", "down", 0.5)], "site_id string, feature string, yhat double")
    found = cleaning.inverse_scale_long(values, scaler, ["yhat"]).collect()
    assert {(r["site_id"], r["feature"]): r["yhat"] for r in found} == {("a", "down"): 4.0, ("a", "up"): 0.5, ("z", "down"): 0.5}


def test_clipping_rows_without_a_station_or_values(spark):
    rows = [("a", m, v) for m, v in enumerate([1, 2, 3, 4, 100, None, "nan"])] + [("b", 0, None), (None, 0, 1), (None, 1, 900), (None, 1, 900)]
    table = readings(spark, rows)
    quartiles = {r["site_id"]: (r["__q_down"], r["__q_up"]) for r in cleaning.fit_quantiles(table, [0.25, 0.75]).collect()}
    assert quartiles == {"a": ([2.0, 4.0], None), "b": (None, None), None: (None, None)}
    found = cleaning.clip_iqr(table).select("site_id", F.col("down").cast("string"), "up").collect()
    clipped = [("a", v, None) for v in ("1.0", "2.0", "3.0", "4.0", "7.0", None, "7.0")]
    assert sorted(map(tuple, found), key=str) == sorted([*clipped, ("b", None, None), (None, "1.0", None), *[(None, "900.0", None)] * 2], key=str)


def test_clipping_does_not_shuffle_the_readings(spark):
    repeated = readings(spark, [("a", m, m) for m in range(9)]).distinct()
    plan = cleaning.clip_iqr(repeated)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_stale_datasets(spark):
    def at(minute):
        return START + dt.timedelta(minutes=minute)

    clean = spark.createDataFrame(
        [("a", at(1), at(2)), ("a", at(3), at(50)), ("a", at(4), at(60)), ("a", at(45), at(46)), ("b", at(5), at(70))],
        "site_id string, ts timestamp, ingested_at timestamp",
    )
    claims = spark.createDataFrame(
        [("a", "x", "old", at(3), 0, 1), ("a", "x", "new", at(40), 0, 2), ("b", "x", "fresh", at(90), 0, 3), (None, "x", "all", at(40), 0, 4)],
        "identifier string, config_hash string, object string, published_at timestamp, partition int, offset bigint",
    )
    found = {r["object"]: (r["missed_rows"], r["first_missed_ts"], r["last_arrival"]) for r in upkeep.stale_datasets(claims, clean).collect()}
    assert found == {"new": (2, at(3), at(60)), "all": (3, at(3), at(70))}


def test_select_series(spark):
    clean = readings(spark, [("a", 0, 1), ("b", 0, 2)]).withColumn("district", F.when(F.col("site_id") == "a", "FONT CLARA"))
    rows = upkeep.select_series(clean, " font Clara ", ["down"]).collect()
    assert [(r["site_id"], r["down"]) for r in rows] == [("a", 1.0)] and "district" not in rows[0]
    with pytest.raises(ValueError, match="speed"):
        upkeep.select_series(clean, "x", ["speed"])


@pytest.mark.parametrize("job", ["decode_bus_events", "stream_outcome_rates", "dedupe_predictions", "merge_readings_stream"])
def test_streams_read_tables_stored_in_parts(spark, small_dir, tmp_path, job):
    for name in ("bus_messages", "api_calls", "cell_readings"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    whole, parts = (getattr(jobs, job)(spark, folder) for folder in (small_dir, str(tmp_path)))
    assert whole.count() > 0 and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()
