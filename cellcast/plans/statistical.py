"""Train the statistical forecasters for every claimed dataset and record one run per model.

Each claimed station's readings are resampled to hourly bins and split 80/20 in time. Every statistical model is
fitted per (station, feature) on the first part and forecasts the second. Errors are in units of the training
part's range, so that they are comparable across features, and averaged over features into one run row per
(claim, model type), shaped like the run registry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.runs import STATISTICAL_MODEL_TYPES, weighted_score
from cellcast.operators.forecast import HOUR_US, KEYS, fit_per_series, predict_steps, series_panel
from cellcast.operators.series import temporal_split
from cellcast.session import materialize


def fit_many(panel: DataFrame, model_types: list[str]) -> DataFrame:
    """The models of several types in one table."""
    return materialize(reduce(DataFrame.unionByName, (fit_per_series(panel, t) for t in model_types)), "models")


def holdout_forecasts(panel: DataFrame, model_types: list[str], train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """(models, forecasts): every model type fitted on the first part of each series, and its forecast of the rest.

    Forecasts are ``(site_id, feature, model_type, ts, step, yhat, y, scale)``; ``scale`` is the training part's range.
    """
    split = materialize(temporal_split(panel, train_share, KEYS), "split-panel")
    train, test = (split.where(F.col("split") == part).select(*KEYS, "ts", "y") for part in ("train", "test"))
    spread = F.max("y") - F.min("y")
    ranges = train.groupBy(*KEYS).agg(F.max("ts").alias("trained_to"), F.when(spread > 0, spread).otherwise(1.0).alias("scale"))
    step = F.floor((F.unix_micros("ts") - F.unix_micros("trained_to")) / F.lit(HOUR_US)) - 1
    test = test.join(ranges, KEYS).withColumn("step", step.cast("int"))
    models = fit_many(train, model_types)
    horizons = test.groupBy(*KEYS).agg((F.max("step") + 1).alias("horizon"))
    ahead = predict_steps(models.join(horizons, KEYS), F.col("horizon"), model_types)
    found = test.join(ahead.select(*KEYS, "model_type", "step", "yhat"), [*KEYS, "step"])
    return models, found.select(*KEYS, "model_type", "ts", "step", "yhat", "y", "scale")


def fit_statistical_models(clean: DataFrame, claims: DataFrame, model_types: list[str] = STATISTICAL_MODEL_TYPES) -> DataFrame:
    """One run row per claimed (station, recipe) and statistical model type, with holdout metrics.

    A run is FINISHED when every feature fitted, FAILED otherwise (metrics then cover the features
    that did fit). The run id is a stable hash of station, recipe and model type.
    """
    wanted = claims.select(F.col("identifier").alias("site_id"), "config_hash").where(F.col("site_id").isNotNull()).distinct()
    panel = series_panel(clean.join(wanted.select("site_id").distinct(), "site_id", "left_semi"))
    models, forecasts = holdout_forecasts(panel, model_types)
    error = (F.col("yhat") - F.col("y")) / F.col("scale")
    errors = forecasts.groupBy(*KEYS, "model_type").agg(F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"))
    per_model = models.join(errors, [*KEYS, "model_type"], "left").groupBy("site_id", "model_type").agg(
        F.avg("mse").alias("test_mse"), F.avg("mae").alias("test_mae"), F.max("error").alias("error")
    )
    runs = per_model.join(wanted, "site_id")
    run_id = F.sha2(F.concat_ws("|", "site_id", "config_hash", "model_type"), 256).substr(1, 32)
    return runs.select(
        run_id.alias("run_id"),
        F.lit("nonml-baselines").alias("experiment"),
        F.concat(F.lower("model_type"), F.lit("-"), F.col("site_id")).alias("run_name"),
        "site_id",
        "config_hash",
        "model_type",
        F.when(F.col("error").isNotNull(), "FAILED").otherwise("FINISHED").alias("status"),
        F.sqrt("test_mse").alias("test_rmse"),
        "test_mae",
        "test_mse",
        weighted_score(F.sqrt("test_mse"), F.col("test_mae"), F.col("test_mse")).alias("score"),
        F.create_map(F.lit("model_type"), F.col("model_type")).alias("params"),
        "error",
    )
