"""Statistical forecasters for every station and feature, fitted as Spark aggregates.

A forecaster is a pair of functions on tables: one fits all series at once, the other predicts their next
steps. The built-in ones combine three parts that are each fitted from sums over stretches of a series: trend
and seasons, autoregression, and exponential smoothing. Fitted models are rows, with their state as JSON.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.operators import autoregression, smoothing, trend
from cellcast.operators.series import resample
from cellcast.schema import FEATURES
from cellcast.session import materialize

KEYS = ["site_id", "feature"]
HOUR_US = 3_600_000_000
TREND_STATE = "logarithms boolean, first_us bigint, coefficients array<double>, sd double"


def series_panel(clean: DataFrame, every_us: int = HOUR_US, features: list[str] | None = None) -> DataFrame:
    """Long (site_id, feature, ts, y): bin means of each feature, empty bins left out."""
    feats = [f for f in (features or FEATURES) if f in clean.columns]
    binned = resample(clean.select("site_id", "ts", *feats), every_us, features=feats)
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("y")) for f in feats])
    long = binned.select("site_id", F.col("bin_start").alias("ts"), F.explode(entries).alias("e"))
    return long.select("site_id", F.col("e.feature").alias("feature"), "ts", F.col("e.y").alias("y")).where(F.col("y").isNotNull())


@dataclass
class Forecaster:
    """``fit(panel)`` returns ``(site_id, feature, status, error, n_obs, last_ts)`` and the fields of ``state``.

    ``predict(models)`` takes these with a column ``steps`` and returns ``(site_id, feature, step, yhat, sd)``; with
    ``logarithms`` in the state, both of the last are logarithms.
    """

    state: str
    fit: Callable[[DataFrame], DataFrame]
    predict: Callable[[DataFrame], DataFrame]


def _fit_trend(panel: DataFrame, logarithms: tuple[bool, ...] = (False,), tuned: bool = False) -> DataFrame:
    """Trend and seasons; tuned by backtests, or with the likelier of values and logarithms, where asked for."""
    grid = trend.PRIOR_GRID if tuned else [trend.DEFAULTS]
    models = None
    for log in logarithms:
        found = trend.fit_trend_seasonal(panel, KEYS, grid, multiplicative=log)
        models = found if models is None else models.unionByName(found)
    if tuned:
        best = trend.best_settings(trend.backtest(trend.expanding_folds(panel), grid)).select(*KEYS, F.col("params").alias("chosen"))
        models = models.join(best, KEYS, "left")
    else:
        models = models.withColumn("chosen", F.lit(None).cast("string"))
    sizes = panel.groupBy(*KEYS).agg(F.sum(F.ln(F.when(F.col("y") > 0, F.col("y")))).alias("log_sum"))
    misfit = 2 * F.col("n_obs") * F.ln("sd") + F.when(F.col("multiplicative"), 2 * F.col("log_sum")).otherwise(0.0)
    order = F.struct(F.col("status") != "ok", F.coalesce(F.col("params") != F.col("chosen"), F.lit(False)), misfit, "params")
    models = models.join(sizes, KEYS).groupBy(*KEYS).agg(F.min_by(F.struct(*models.columns), order).alias("m"))
    ok = F.col("m.status") == "ok"
    return models.select(
        *KEYS, "m.status", F.when(~ok, "too few values").alias("error"), "m.n_obs", "m.last_ts", F.col("m.multiplicative").alias("logarithms"),
        F.unix_micros("m.first_ts").alias("first_us"), "m.coefficients", "m.sd",
    )


def _trend_at(rows: DataFrame) -> DataFrame:
    """``yhat`` of the trend part at ``ts``, in logarithms where the model uses them."""
    known = rows.withColumns({"first_ts": F.timestamp_micros("first_us"), "multiplicative": F.lit(False)})
    return trend.predict(known).drop("first_ts", "multiplicative", "yhat_lower", "yhat_upper")


def _predict_trend(models: DataFrame) -> DataFrame:
    ahead = models.where("coefficients is not null").withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
    ahead = ahead.withColumn("ts", F.timestamp_micros(F.unix_micros("last_ts") + (F.col("step") + 1) * F.lit(HOUR_US)))
    return _trend_at(ahead).select(*KEYS, "step", "yhat", "sd")


def _fit_with_rest(panel: DataFrame, fit_rest: Callable[[DataFrame], DataFrame], state: str, **settings) -> DataFrame:
    """Trend and seasons, and a second model of what they leave, as the fields ``shape`` and ``rest``."""
    shapes = materialize(_fit_trend(panel, **settings), "series-shapes")
    value = F.when(F.col("logarithms"), F.ln(F.when(F.col("y") > 0, F.col("y")))).otherwise(F.col("y"))
    left = _trend_at(panel.join(shapes.where("status = 'ok'"), KEYS)).select(*KEYS, "ts", (value - F.col("yhat")).alias("y"))
    left = materialize(left, "series-rests")  # read several times by the second model
    rest = fit_rest(left).where("status = 'ok'").select(*KEYS, F.struct(*_fields(state)).alias("rest"))
    shape = F.when(F.col("status") == "ok", F.struct(*_fields(TREND_STATE)))
    return shapes.select(*KEYS, "status", "error", "n_obs", "last_ts", "logarithms", shape.alias("shape")).join(rest, KEYS, "left")


def _predict_with_rest(models: DataFrame, predict_rest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The sum of both parts; a series whose rest could not be fitted is its trend and seasons."""
    shape = _predict_trend(models.select(*KEYS, "last_ts", "steps", "shape.*"))
    rest = predict_rest(models.where("rest is not null").select(*KEYS, "last_ts", "steps", "rest.*"))
    rest = rest.select(*KEYS, "step", F.col("yhat").alias("more"), F.col("sd").alias("rest_sd"))
    return shape.join(rest, [*KEYS, "step"], "left").select(
        *KEYS, "step", (F.col("yhat") + F.coalesce("more", F.lit(0.0))).alias("yhat"), F.coalesce("rest_sd", "sd").alias("sd")
    )


def _fields(schema: str) -> list[str]:
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(schema).names


def _fit_theta(panel: DataFrame) -> DataFrame:
    """Simple smoothing of the seasonally adjusted series, and half the slope of its straight line as drift."""
    hours = F.unix_micros("ts") / F.lit(HOUR_US)
    lines = panel.where(F.abs("y") < float("inf")).groupBy(*KEYS).agg(F.coalesce(F.regr_slope("y", hours), F.lit(0.0)).alias("line"))
    return smoothing.fit_smoothing(panel, KEYS, smoothing.SIMPLE_FORMS).join(lines, KEYS).withColumn("drift", F.col("line") / 2).drop("line")


def _predict_theta(models: DataFrame) -> DataFrame:
    drifts = models.select(*KEYS, "drift", "level_rate", "n_obs")
    rate = F.col("level_rate")
    # the smoothed theta line lags behind the straight one by what its weights sum to
    ahead = F.col("step") + (1 - F.pow(1 - rate, F.col("n_obs"))) / rate
    return smoothing.paths(models, "steps", KEYS).join(drifts, KEYS).select(
        *KEYS, "step", (F.col("yhat") + F.col("drift") * ahead).alias("yhat"), "sd"
    )


def _fit_last_day(panel: DataFrame) -> DataFrame:
    """The mean of the last day's values; the spread of all values around theirs."""
    rows = panel.where(F.col("ts").isNotNull() & (F.abs("y") < float("inf")))
    spans = rows.groupBy(*KEYS).agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_obs"), F.stddev_pop("y").alias("sd"))
    last = rows.join(spans, KEYS).where(F.col("ts") > F.col("last_ts") - F.expr("interval 1 day"))
    return last.groupBy(*KEYS, "last_ts", "n_obs", "sd").agg(F.avg("y").alias("level")).select(
        *KEYS, F.lit("ok").alias("status"), F.lit(None).cast("string").alias("error"), "n_obs", "last_ts", "level", "sd"
    )


def _predict_level(models: DataFrame) -> DataFrame:
    return models.select(*KEYS, F.explode(F.sequence(F.lit(0), F.col("steps") - 1)).alias("step"), F.col("level").alias("yhat"), "sd")


def _with_rest(fit: Callable, predict: Callable, state: str, **settings) -> Forecaster:
    whole = f"logarithms boolean, shape struct<{_typed(TREND_STATE)}>, rest struct<{_typed(state)}>"
    return Forecaster(whole, lambda p: _fit_with_rest(p, fit, state, **settings), lambda m: _predict_with_rest(m, predict))


def _typed(schema: str) -> str:
    return ", ".join(field.replace(" ", ": ", 1) for field in schema.split(", "))


FORECASTERS = {
    "PROPHET": Forecaster(TREND_STATE, _fit_trend, _predict_trend),
    "AUTOARIMA": Forecaster(
        autoregression.STATE, lambda p: autoregression.fit_autoregression(p, KEYS), lambda m: autoregression.paths(m, "steps", KEYS)
    ),
    "AUTOETS": Forecaster(smoothing.STATE, lambda p: smoothing.fit_smoothing(p, KEYS), lambda m: smoothing.paths(m, "steps", KEYS)),
    "AUTOTHETA": Forecaster(smoothing.STATE + ", drift double, n_obs bigint", _fit_theta, _predict_theta),
    # trend, seasons and a smoothed rest, with priors tuned on held-out thirds
    "AUTOMFLES": _with_rest(
        lambda p: smoothing.fit_smoothing(p, KEYS, [(False, False, rate, 0.0, 0.0) for rate in smoothing.LEVEL_RATES]),
        lambda m: smoothing.paths(m, "steps", KEYS), smoothing.STATE, tuned=True,
    ),
    # values or their logarithms, several seasons of waves, and autoregressive errors
    "AUTOTBATS": _with_rest(
        lambda p: autoregression.fit_autoregression(p, KEYS), lambda m: autoregression.paths(m, "steps", KEYS), autoregression.STATE,
        logarithms=(False, True),
    ),
    "LASTDAY": Forecaster("level double, sd double", _fit_last_day, _predict_level),
}


def fit_per_series(panel: DataFrame, model_type: str = "AUTOETS", forecaster: Forecaster | None = None) -> DataFrame:
    """One model per (station, feature): ``(keys, model_type, status, error, n_obs, last_ts, state)``.

    ``panel`` holds (site_id, feature, ts, y) with hourly values. ``forecaster`` may be any pair of functions; else
    ``model_type`` names a built-in one. A series that can't be fitted has status 'failed', the reason, and no state.
    """
    chosen = forecaster or FORECASTERS[model_type]
    state = F.to_json(F.struct(*_fields(chosen.state)))
    return chosen.fit(panel).select(
        *KEYS, F.lit(model_type).alias("model_type"), "status", "error", "n_obs", "last_ts", F.when(F.col("status") == "ok", state).alias("state")
    )


def predict_steps(models: DataFrame, steps: Column, model_types: list[str], forecasters: dict[str, Forecaster] = FORECASTERS) -> DataFrame:
    """``(keys, model_type, step, yhat, yhat_lower, yhat_upper)`` for the next ``steps`` hours of every fitted model."""
    found = None
    for model_type in model_types:
        chosen = forecasters[model_type]
        own = models.where((F.col("model_type") == model_type) & F.col("state").isNotNull()).withColumn("steps", steps.cast("int"))
        known = own.select(*KEYS, "last_ts", "steps", F.from_json("state", chosen.state).alias("s")).select(*KEYS, "last_ts", "steps", "s.*")
        out = chosen.predict(known)
        if "logarithms" in _fields(chosen.state):
            out = out.join(known.select(*KEYS, "logarithms"), KEYS)
        else:
            out = out.withColumn("logarithms", F.lit(False))
        margin = F.lit(trend.Z80) * F.col("sd")

        def shown(value: Column) -> Column:
            return F.when(F.col("logarithms"), F.exp(F.least(value, F.lit(700.0)))).otherwise(value)

        value = F.col("yhat")
        out = out.select(
            *KEYS, F.lit(model_type).alias("model_type"), "step", shown(value).alias("yhat"),
            shown(value - margin).alias("yhat_lower"), shown(value + margin).alias("yhat_upper"),
        )
        found = out if found is None else found.unionByName(out)
    return found


def forecast(models: DataFrame, horizon: int = 24, model_types: list[str] | None = None) -> DataFrame:
    """Point forecasts with 80% bounds for ``horizon`` hours past each model's last value."""
    types = model_types or [r[0] for r in models.select("model_type").distinct().collect()]  # a handful of names
    if not types:
        types = ["LASTDAY"]
    ahead = predict_steps(models, F.lit(horizon), types).join(models.select(*KEYS, "model_type", "last_ts"), [*KEYS, "model_type"])
    ts = F.timestamp_micros(F.unix_micros("last_ts") + (F.col("step") + 1) * F.lit(HOUR_US))
    return ahead.select(*KEYS, "model_type", ts.alias("ts"), "step", "yhat", "yhat_lower", "yhat_upper")
