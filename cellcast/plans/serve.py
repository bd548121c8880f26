"""Answer forecast requests in batch: validate, pick each station's champion, forecast, unscale, respond.

A request's own history is a short series. It is put into the station's stored units (min-max scaler of the clean
readings), the champion's model type is fitted to it and forecast over the request's horizon, and the forecast is
returned to original units. Champions whose weights live in the training job, such as networks, are served by
smoothing; the status then says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.runs import STATISTICAL_MODEL_TYPES, model_type
from cellcast.operators.cleaning import fit_scaler
from cellcast.operators.evaluate import iso_time
from cellcast.operators.forecast import KEYS, predict_steps
from cellcast.operators.registry import resolve_model
from cellcast.plans.statistical import fit_many
from cellcast.session import materialize
from cellcast.sources import requests as rq

FALLBACK_MODEL = "AUTOETS"
LAST_RESORT = "LASTDAY"


def forecast_histories(histories: DataFrame) -> DataFrame:
    """``(request_id, k, yhat, served_by)`` from ``(request_id, ts, y, served_by, horizon)``.

    Values count as one step apart, whatever the request's step. Where the model can't be fitted, the mean of the latest
    values is the forecast, and ``served_by`` says so.
    """
    rows = histories.where(F.col("ts").isNotNull() & (F.abs("y") < float("inf")))
    rows = rows.groupBy("request_id", "ts", "served_by", "horizon").agg(F.first("y").alias("y"))
    place = F.row_number().over(Window.partitionBy("request_id").orderBy("ts"))  # a request's rows came in one message
    series = materialize(
        rows.select(
            F.col("request_id").cast("string").alias("site_id"), F.lit("request").alias("feature"),
            F.timestamp_seconds(place.cast("bigint") * 3600).alias("ts"), "y", "served_by", "horizon",
        ),
        "request-series",
    )
    kinds = sorted(r[0] for r in series.select("served_by").distinct().collect())  # names of model types
    wanted = series.select(*KEYS, "served_by", "horizon").distinct()
    found = None
    for kind in dict.fromkeys([*kinds, LAST_RESORT]):
        own = series if kind == LAST_RESORT else series.where(F.col("served_by") == kind)
        models = fit_many(own.select(*KEYS, "ts", "y"), [kind]).join(wanted.select(*KEYS, "horizon"), KEYS)
        ahead = predict_steps(models, F.col("horizon"), [kind])
        found = ahead if found is None else found.unionByName(ahead)
    best = found.groupBy(*KEYS, "step").agg(F.min_by(F.struct("yhat", "model_type"), F.col("model_type") == LAST_RESORT).alias("b"))
    return best.select(
        F.col("site_id").cast("bigint").alias("request_id"), (F.col("step") + 1).alias("k"), "b.yhat", F.col("b.model_type").alias("served_by")
    )


def serve_forecast_requests(requests: DataFrame, clean: DataFrame, current: DataFrame, runs: DataFrame) -> DataFrame:
    """One JSON response per accepted request, with the serving run, its source and a status.

    The status is 'ok' if the champion's own model type made the forecast, else 'fallback:' and the type that did. A request
    without a length is for one step.
    """
    accepted = rq.validate_requests(requests).where(F.col("status") == "accepted").select("request_id", "horizon")
    meta = requests.select("request_id", "site_id").join(accepted, "request_id")
    targets = rq.resolve_target(requests).select("request_id", "target")
    meta = meta.join(targets, "request_id").where(F.col("target").isNotNull())

    chosen = resolve_model(current, runs)
    types = runs.select("run_id", model_type("model_type").alias("model_type"))
    per_site = chosen.join(types, "run_id", "left").select("site_id", "run_id", "source", "model_type")
    global_ptr = current.where(F.col("identifier") == "global").groupBy().agg(
        F.max(F.struct("promoted_at", "path", "run_id", "model_type")).alias("g")
    )
    meta = meta.join(per_site, "site_id", "left")
    meta = meta.join(global_ptr, F.col("site_id").isNull(), "left").select(
        "request_id",
        "site_id",
        F.coalesce("horizon", F.lit(1)).alias("horizon"),
        "target",
        F.coalesce(F.col("run_id"), F.col("g.run_id")).alias("run_id"),
        F.when(F.col("run_id").isNotNull(), F.col("source")).when(F.col("g.run_id").isNotNull(), F.lit("global")).alias("source"),
        F.coalesce(F.col("model_type"), F.upper(F.trim(F.col("g.model_type"))), F.lit(FALLBACK_MODEL)).alias("model_type"),
    )
    meta = materialize(meta, "served-requests")  # used before and after the forecast, like the scalers

    cells = rq.read_requests(requests).select("request_id", "position", "cells")
    times = rq.normalize_timestamps(requests).select("request_id", "position", "ts")
    scaler = fit_scaler(clean, "minmax").select("site_id", F.col("feature").alias("target"), "center", "scale")
    scaler = materialize(scaler, "served-scalers")
    hist = (
        cells.join(times, ["request_id", "position"])
        .join(meta, "request_id")
        .join(scaler, ["site_id", "target"], "left")
        .withColumn("raw", F.col("cells")[F.col("target")].try_cast("double"))
        .withColumn("y", F.when(F.col("scale").isNull(), F.col("raw")).otherwise((F.col("raw") - F.col("center")) / F.col("scale")))
    )
    served_by = F.when(F.col("model_type").isin(STATISTICAL_MODEL_TYPES), F.col("model_type")).otherwise(FALLBACK_MODEL)
    fc = forecast_histories(hist.select("request_id", "ts", "y", served_by.alias("served_by"), "horizon"))
    horizon_ts = rq.future_frame(requests, default_length=1).select("request_id", "k", "ts")
    out = (
        horizon_ts.join(fc, ["request_id", "k"], "left")
        .join(meta, "request_id")
        .join(scaler, ["site_id", "target"], "left")
        .withColumn("value", F.when(F.col("scale").isNull(), F.col("yhat")).otherwise(F.col("yhat") * F.col("scale") + F.col("center")))
    )
    point = F.concat(
        F.lit('{"ts":"'), iso_time(F.col("ts")), F.lit('",'),
        F.expr("substring(to_json(map(target, CASE WHEN isnan(value) THEN NULL ELSE value END), map('ignoreNullFields', 'false')), 2)"),
    )
    docs = out.withColumn("__p", point).groupBy("request_id", "site_id", "run_id", "source", "model_type").agg(
        F.array_sort(F.collect_list(F.struct("ts", "__p"))).alias("__pts"),
        F.max(F.when(~F.col("served_by").eqNullSafe(F.col("model_type")), F.coalesce("served_by", F.lit("none")))).alias("fallback"),
    )
    return docs.select(
        "request_id",
        "site_id",
        "run_id",
        "source",
        "model_type",
        F.coalesce(F.concat(F.lit("fallback:"), F.col("fallback")), F.lit("ok")).alias("status"),
        F.concat(F.lit('{"forecast":['), F.concat_ws(",", F.col("__pts.__p")), F.lit("]}")).alias("response"),
    )
