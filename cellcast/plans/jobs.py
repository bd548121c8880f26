"""Ready-to-run jobs: each reads the landed tables of a data folder and returns its result.

Every function takes ``(spark, data_dir)`` and uses the documented default parameters. They are
what a scheduler or notebook calls; the operators they compose take DataFrames and parameters.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.calendar import add_time_features as _add_time_features
from cellcast.operators import cleaning, evaluate, forecast, monitor, profile, registry, regressors, sequence, series, trend, upkeep
from cellcast.plans.daily_champion import daily_champion_slice as _daily_champion_slice
from cellcast.plans import eda, preprocess, serve, statistical
from cellcast.plans.quality import readings_quality_report as _readings_quality_report
from cellcast.schema import FEATURES
from cellcast.session import materialize, state_path
from cellcast.sources import bus, promotions, requests, sinks
from cellcast.sources.readings import clean_readings as _clean
from cellcast.sources.tables import read_table
from cellcast.streaming import claims as claims_stream
from cellcast.streaming import pipelines, tables
from cellcast.streaming.sources import stream_table

WIDE = ["site_id", "ts", *FEATURES]


def _clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(read_table(spark, data_dir, "cell_readings"))


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_readings(spark, data_dir).select(*WIDE)


def _wide_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean wide readings written once, for jobs whose plan branches over them several times.

    Without it every branch would repeat the de-duplicating shuffle of the landed table.
    """
    return materialize(_wide(spark, data_dir), "clean-readings")


# --- readings ---------------------------------------------------------------------------------


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trustworthy row per station and instant from the landed readings."""
    return _clean_readings(spark, data_dir)


def daily_champion_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the better of a daily trend and a lag-one autoregression on a time holdout."""
    return _daily_champion_slice(_clean_readings(spark, data_dir))


def hourly_site_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means per station with empty hours kept, plus calendar columns."""
    return series.hourly_site_panel(_wide(spark, data_dir))


# --- cleaning and scaling ---------------------------------------------------------------------


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.impute_mean(_wide(spark, data_dir))


def clip_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clip_iqr(_wide(spark, data_dir), 1.5)


def clip_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clip_percentile(_wide(spark, data_dir), 0.05)


def add_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.add_constant(_wide(spark, data_dir), 1.0)


def _scaled(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    """Readings scaled by the scaler that was fitted on them and stored."""
    readings, path = _wide(spark, data_dir), _output(spark, "scaler")
    sinks.write_scaler(cleaning.fit_scaler(readings, method), path, method)
    return cleaning.transform_scaler(readings, sinks.read_scaler(spark, path))


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, "standard")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, "minmax")


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, "robust")


def scale_maxabs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, "maxabs")


def unscale_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts (min-max units) back in original units with each station's scaler."""
    scaler = cleaning.fit_scaler(_wide(spark, data_dir), "minmax")
    fc = read_table(spark, data_dir, "stored_forecasts").select(
        "batch_id", "site_id", "feature", "ts", "step", "yhat", "yhat_lower", "yhat_upper"
    )
    return cleaning.inverse_scale_long(fc, scaler, ["yhat", "yhat_lower", "yhat_upper"])


def drop_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_sparse(_wide(spark, data_dir), 0.33, True)


def filter_min_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.filter_min_history(_wide(spark, data_dir).select("site_id", "ts"), 10, 1).select(
        "site_id", "ts", F.col("n_rows").cast("long")
    )


# --- series shaping ---------------------------------------------------------------------------


def infer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.infer_frequency(_wide(spark, data_dir).select("site_id", "ts"))


def season_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.season_length(_wide(spark, data_dir).select("site_id", "ts"))


def resample(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.resample(_wide(spark, data_dir), 3_600_000_000)


def add_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.add_lags(_wide(spark, data_dir), 3, 1)


def make_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.make_windows(_wide(spark, data_dir), 10, 1, ["down"])


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    out = series.temporal_split(_wide(spark, data_dir).select("site_id", "ts"), 0.8)
    return out.select("site_id", "ts", F.col("position").cast("long"), "split")


def rolling_origin_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_origin_folds(_wide(spark, data_dir).select("site_id", "ts"))


def add_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _add_time_features(_wide(spark, data_dir).select("site_id", "ts"))


def sample_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.sample_head(_wide(spark, data_dir), 100)


def sample_random(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.sample_random(_wide(spark, data_dir), 100, 42)


# --- profiling --------------------------------------------------------------------------------


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_report(_wide(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_features(_wide_once(spark, data_dir))


def range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.range_report(_wide(spark, data_dir))


def distance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distance_correlation(_wide_once(spark, data_dir))


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_density(_wide_once(spark, data_dir), 200)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.pca_scores(_wide_once(spark, data_dir), 0.95)


def feature_component_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_component_dependence(_wide_once(spark, data_dir), 0.95)


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.pacf(_wide_once(spark, data_dir), 15)


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.variance_inflation(_wide(spark, data_dir))


def approx_site_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quantiles(_wide(spark, data_dir))


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "cell_readings")
    return _readings_quality_report(raw)


# --- forecast evaluation ----------------------------------------------------------------------


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_forecasts")


def _aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.align_forecast(_forecasts(spark, data_dir), _wide(spark, data_dir))


def align_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aligned(spark, data_dir)


def widen_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.widen_forecast(_forecasts(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.regression_metrics(_aligned(spark, data_dir))


def forecast_accuracy_by_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.forecast_accuracy_by_day(_aligned(spark, data_dir))


def forecast_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.forecast_samples(_aligned(spark, data_dir), 3)


def _output(spark: SparkSession, name: str) -> str:
    """A fresh folder for what a job writes besides its result."""
    return state_path(spark, "outputs", uuid.uuid4().hex, name)


def _measured_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(evaluate.prediction_log(_forecasts(spark, data_dir), _wide_once(spark, data_dir)), "prediction-records")


def log_prediction_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast batch measured against readings; logged once each, with an event for each logged batch."""
    records, log = _measured_batches(spark, data_dir), _output(spark, "prediction-log")
    sinks.log_predictions(records, log, "stored-forecasts")
    sinks.deliver_inferences(spark, log, _runs(spark, data_dir), _output(spark, "bus"))
    return records


def to_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.to_responses(_forecasts(spark, data_dir))


# --- run registry and promotions --------------------------------------------------------------


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def eligible_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.eligible_runs(_runs(spark, data_dir), 50)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.leaderboard(_runs(spark, data_dir), 50)


def missing_model_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.missing_model_types(_runs(spark, data_dir))


def classify_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.classify_runs(_runs(spark, data_dir))


def find_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.find_run(_runs(spark, data_dir))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.best_epoch(read_table(spark, data_dir, "epoch_metrics"), 10, 0.0)


def promote_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The champion of each complete group, recorded in the promotion history and announced on the bus."""
    promoted = materialize(registry.promote_champions(_runs(spark, data_dir)), "promotions")
    folder = _output(spark, "promotions")
    sinks.record_promotions(promoted, folder, "champions")
    sinks.deliver_promotions(spark, folder, _output(spark, "bus"))
    return promoted


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events on the bus after champions were promoted and stored forecasts logged: one for each."""
    log, folder, bus_folder = (_output(spark, name) for name in ("prediction-log", "promotions", "bus"))
    runs = _runs(spark, data_dir)
    sinks.record_promotions(registry.promote_champions(runs), folder, "champions")
    sinks.log_predictions(_measured_batches(spark, data_dir), log, "stored-forecasts")
    sinks.deliver_promotions(spark, folder, bus_folder)
    sinks.deliver_inferences(spark, log, runs, bus_folder)
    return sinks.read_bus(spark, bus_folder)


def read_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.read_promotions(read_table(spark, data_dir, "promotion_files"))


def current_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.current_promotions(read_promotions(spark, data_dir))


def resolve_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.resolve_model(current_promotions(spark, data_dir), _runs(spark, data_dir))


# --- message bus ------------------------------------------------------------------------------


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bus_messages")


def decode_bus_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus messages read as a stream from the earliest offset and decoded into typed events."""
    table, ckpt = _stream_dirs(spark, "decode_bus_events")
    pipelines.decode_stream(stream_table(spark, data_dir, "bus_messages"), table, ckpt)
    decoded = tables.read_batches(spark, table)
    return decoded if decoded is not None else bus.decode_bus_events(_messages(spark, data_dir)).limit(0)


def drop_expired_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages still due when processed at the latest broker time in the table."""
    messages = _messages(spark, data_dir)
    now = messages.agg(F.max("published_at")).first()[0]
    return bus.drop_expired(messages, F.lit(now))


def route_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters of the bus, routed per micro-batch as messages stream in (good ones pass on)."""
    base, ckpt = _stream_dirs(spark, "route_dead_letters")
    dead, good = os.path.join(base, "dead"), os.path.join(base, "good")
    pipelines.route_stream(stream_table(spark, data_dir, "bus_messages"), dead, good, ckpt)
    routed = tables.read_batches(spark, dead)
    return routed if routed is not None else bus.route_dead_letters(_messages(spark, data_dir))[0].limit(0)


def pending_training(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = bus.training_claims(bus.decode_bus_events(_messages(spark, data_dir)))
    return registry.pending_training(claims, _runs(spark, data_dir))


# --- forecast requests ------------------------------------------------------------------------


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.read_requests(_requests(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(_requests(spark, data_dir))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.normalize_timestamps(_requests(spark, data_dir))


def resolve_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.resolve_target(_requests(spark, data_dir))


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.future_frame(_requests(spark, data_dir))


# --- monitoring -------------------------------------------------------------------------------


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_calls")


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.latency_quantiles(_calls(spark, data_dir))


def outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.outcome_rates(_calls(spark, data_dir))


def request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.request_summary(_calls(spark, data_dir))


def rolling_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.rolling_gauges(read_table(spark, data_dir, "pool_gauges"))


# --- rollup and regressors --------------------------------------------------------------------


def rollup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed readings by minute, as read back from the table by UTC day that they were loaded into."""
    folder = _output(spark, "rollup")
    sinks.write_rollup(read_table(spark, data_dir, "cell_readings"), folder, "landed")
    return sinks.read_rollup(spark, folder)


def add_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    return regressors.add_regressors(_clean_readings(spark, data_dir), read_table(spark, data_dir, "holidays"))


# --- streaming --------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = state_path(spark, name, uuid.uuid4().hex)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def merge_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed readings into the upserted series table and return the merged table."""
    table, ckpt = _stream_dirs(spark, "merge_readings")
    pipelines.merge_readings(stream_table(spark, data_dir, "cell_readings"), table, ckpt)
    return pipelines.read_merged(spark, table)


def stream_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log into per-window outcome counts and return the rates table."""
    table, ckpt = _stream_dirs(spark, "outcome_rates")
    pipelines.outcome_rates_stream(stream_table(spark, data_dir, "api_calls"), table, ckpt)
    return pipelines.read_outcome_rates(spark, table)


def track_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _stream_dirs(spark, "track_failures")
    pipelines.track_failures(stream_table(spark, data_dir, "bus_messages"), table, ckpt, 3)
    return pipelines.read_failures(spark, table)


def dedupe_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _stream_dirs(spark, "dedupe_predictions")
    pipelines.dedupe_predictions(stream_table(spark, data_dir, "bus_messages"), table, ckpt)
    return pipelines.read_deduped(spark, table)


def promote_on_training_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream training events; each that completes or follows a full set of model types promotes the champion."""
    folder, ckpt = _stream_dirs(spark, "promote_on_training_events")
    pipelines.promote_on_training_events(stream_table(spark, data_dir, "bus_messages"), _runs(spark, data_dir), folder, ckpt)
    return pipelines.read_promotion_triggers(spark, folder, _runs(spark, data_dir))


# --- preprocessing and profiling reports ------------------------------------------------------


def preprocess_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows by the newest stored recipe, as read back from the dataset written and claimed for it."""
    recipes = read_table(spark, data_dir, "recipes")
    recipe, folder = preprocess.newest_recipe(recipes), state_path(spark, "datasets", uuid.uuid4().hex)
    clean = materialize(_clean_readings(spark, data_dir), "clean-readings")
    manifest = preprocess.run_preprocess(spark, clean, recipes, recipe, folder, ["cell_readings"])
    sinks.publish_claims(spark, manifest, _output(spark, "bus"))
    train, test = (
        preprocess.read_dataset(spark, folder, recipe, split)[0].withColumn("split", F.lit(split)) for split in ("train", "test")
    )
    rows = train.unionByName(test)
    return rows.select("site_id", "ts", "split", *[c for c in rows.columns if c not in ("site_id", "ts", "split")])


def champion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each champion's live error beside the error that it was promoted on."""
    return upkeep.champion_health(_messages(spark, data_dir))


def stale_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed training datasets that miss readings which arrived after the claim."""
    claims = bus.training_claims(bus.decode_bus_events(_messages(spark, data_dir)))
    return upkeep.stale_datasets(claims, _clean_readings(spark, data_dir))


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of readings inside the forecast bounds, for each run and feature."""
    return upkeep.interval_coverage(read_table(spark, data_dir, "stored_forecasts"), _clean_readings(spark, data_dir))


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throughput and calendar columns of one district's stations."""
    return upkeep.select_series(_clean_readings(spark, data_dir), "Font Clara", ["down", "up"])


def backtest_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's backtest cutoffs and the rows of each fold."""
    return upkeep.backtest_schedule(_clean_readings(spark, data_dir).select("site_id", "ts"))


def eda_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiling report as one long table of (site_id, section, feature, metric, value)."""
    return eda.eda_profile(_wide_once(spark, data_dir))


# --- statistical forecasting ------------------------------------------------------------------


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.series_panel(_wide(spark, data_dir))


def fit_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean of the last day as every series' forecaster, the one that others have to beat."""
    return forecast.fit_per_series(_panel_once(spark, data_dir), "LASTDAY")


def _panel_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_panel(spark, data_dir), "series-panel")


def fit_trend_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, changepoints and seasonal waves of every station and feature, fitted from sums."""
    return trend.fit_trend_seasonal(_panel_once(spark, data_dir))


def fit_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autoregressions with orders chosen from lagged sums."""
    return forecast.fit_per_series(_panel_once(spark, data_dir), "AUTOARIMA")


def fit_ets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential smoothing with error, trend and season forms chosen by criterion."""
    return forecast.fit_per_series(_panel_once(spark, data_dir), "AUTOETS")


def fit_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed theta lines with half the straight line's slope as drift."""
    return forecast.fit_per_series(_panel_once(spark, data_dir), "AUTOTHETA")


def fit_mfles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned trend and seasons with a smoothed rest."""
    return forecast.fit_per_series(_panel_once(spark, data_dir), "AUTOMFLES")


def fit_tbats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values or logarithms, several seasons of waves, autoregressive errors."""
    return forecast.fit_per_series(_panel_once(spark, data_dir), "AUTOTBATS")


def forecast_from_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts with 80% bounds from trend-seasonal models, covering each accepted request's horizon.

    A request's horizon is its length times its own sampling step; hourly models step
    ceil(span / 1 hour) times to cover it.
    """
    models = fit_trend_seasonal(spark, data_dir)
    frames = requests.future_frame(_requests(spark, data_dir))
    spans = frames.groupBy("request_id").agg(
        (F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))).alias("__span"), F.count(F.lit(1)).alias("__k")
    )
    reqs = _requests(spark, data_dir).select("request_id", "site_id").join(spans, "request_id")
    reqs = reqs.withColumn("horizon_us", F.col("__span") + F.col("__span") / F.greatest(F.col("__k") - 1, F.lit(1)))
    per_site = reqs.groupBy("site_id").agg(F.max("horizon_us").alias("horizon_us"))
    return trend.forecast(models.join(per_site, "site_id"), "horizon_us")


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the trend-seasonal model, refitted on each expanding fold of every station and feature."""
    return trend.backtest(trend.expanding_folds(_panel_once(spark, data_dir)))


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prior scales with the least backtest error, for every station and feature."""
    folds = trend.expanding_folds(_panel_once(spark, data_dir))
    return trend.best_settings(trend.backtest(folds, trend.PRIOR_GRID))


def fit_statistical_models(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = bus.training_claims(bus.decode_bus_events(_messages(spark, data_dir)))
    return statistical.fit_statistical_models(_clean_readings(spark, data_dir), claims)


# --- sequence models --------------------------------------------------------------------------


TARGETS = ["down"]


def _windows(spark: SparkSession, data_dir: str) -> DataFrame:
    windows, _scaler = sequence.training_windows(_clean_readings(spark, data_dir), 10, 1, TARGETS)
    return materialize(windows, "windows")


def train_window_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training history of the linear model of the next hour from ten hours of every station."""
    return sequence.train_window_model(_windows(spark, data_dir), TARGETS)[1]


def train_sequence_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with test metrics of two kinds of window models, trained on all stations."""
    return sequence.train_sequence_models(_windows(spark, data_dir))


def score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    windows = _windows(spark, data_dir)
    return sequence.score_windows(windows, sequence.train_window_model(windows, TARGETS)[0])


def forecast_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 hourly steps past each station's last bin, fed back on the model's own predictions."""
    model, _ = sequence.train_window_model(_windows(spark, data_dir), TARGETS)
    return sequence.forecast_recursive(sequence.scaled_panel(_clean_readings(spark, data_dir))[0], model, 24)


def attribute_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    windows = _windows(spark, data_dir)
    return sequence.attribute_inputs(windows, sequence.train_window_model(windows, TARGETS)[0])


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence.attribution_summary(attribute_inputs(spark, data_dir))


# --- serving ----------------------------------------------------------------------------------


def serve_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """A JSON forecast for every accepted request from its station's champion model type."""
    return serve.serve_forecast_requests(
        _requests(spark, data_dir), _wide(spark, data_dir), current_promotions(spark, data_dir), _runs(spark, data_dir)
    )


def train_on_claims_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream training claims; train the statistical models still owed for each claimed dataset."""
    base, ckpt = _stream_dirs(spark, "train_on_claims")
    claims_stream.train_on_claims(stream_table(spark, data_dir, "bus_messages"), _wide(spark, data_dir), _runs(spark, data_dir), base, ckpt)
    return claims_stream.read_trained_runs(spark, base)


def score_on_claims_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream test-data claims and promotions; score each claim with its station's champion and log it."""
    base, ckpt = _stream_dirs(spark, "score_on_claims")
    claims_stream.score_on_claims(
        stream_table(spark, data_dir, "bus_messages"),
        _wide(spark, data_dir),
        read_table(spark, data_dir, "promotion_files"),
        _runs(spark, data_dir),
        base,
        ckpt,
    )
    return claims_stream.read_prediction_log(spark, base)
