"""Claim-driven streaming jobs: train on newly claimed training data, score newly claimed test data.

Each micro-batch writes named commits. A replayed batch finds its own and goes on from there, so a restart
neither repeats nor loses work.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cellcast.functions.runs import STATISTICAL_MODEL_TYPES
from cellcast.functions.runs import model_type as canonical_type
from cellcast.operators import evaluate
from cellcast.operators.forecast import series_panel
from cellcast.operators.registry import pending_training, resolve_model
from cellcast.plans.statistical import fit_statistical_models, holdout_forecasts
from cellcast.schema import FEATURES
from cellcast.session import materialize
from cellcast.sources import journal, sinks
from cellcast.sources.bus import CLAIM_TOPICS, decode_bus_events, training_claims
from cellcast.sources.promotions import current_promotions, read_promotions
from cellcast.streaming.pipelines import ORDER, append_batch, commit_name, run

RUN_SCHEMA = (
    "run_id string, experiment string, run_name string, site_id string, config_hash string, model_type string, status string, "
    "test_rmse double, test_mae double, test_mse double, score double, params map<string,string>, error string"
)
#: Serves claims whose champion's weights are kept elsewhere.
FALLBACK_MODEL = "AUTOETS"


def trained_events(runs: DataFrame) -> DataFrame:
    """One model-training event for each run."""
    value = F.to_json(
        F.struct(
            F.concat(F.lit("Trained: "), F.col("model_type")).alias("operation"),
            F.when(F.col("status") == "FINISHED", "SUCCESS").otherwise("FAILED").alias("status"),
            "experiment", "run_name", "config_hash", "run_id", F.col("site_id").alias("identifier"),
        )
    )
    return runs.select(
        F.lit("model-training").alias("topic"), F.col("run_id").alias("key"), F.col("site_id").alias("identifier"), "config_hash", "run_id",
        F.lit(None).cast("bigint").alias("batch_id"), value.alias("value"),
    )


def train_on_claims(
    stream: DataFrame,
    clean: DataFrame,
    registry: DataFrame,
    out_dir: str,
    checkpoint: str,
    model_types: list[str] = STATISTICAL_MODEL_TYPES,
    available_now: bool = True,
) -> StreamingQuery:
    """Train the statistical models for each claimed dataset that has no successful run yet.

    Runs land in ``out_dir/runs``, and each is announced once on the bus ``out_dir/bus``. Claims already trained, in
    the registry or by an earlier batch, are skipped.
    """
    runs_path, bus = os.path.join(out_dir, "runs"), os.path.join(out_dir, "bus")
    claims = training_claims(decode_bus_events(stream))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, commit_name(checkpoint, batch_id)
        if name not in {commit.name for commit in journal.commits(spark, runs_path)}:
            columns = ["site_id", "config_hash", "model_type", "status"]
            known = registry.select(*columns).unionByName(read_trained_runs(spark, out_dir).select(*columns))
            metrics = {m: F.lit(None).cast("double") for m in ("test_rmse", "test_mae", "test_mse")}
            owed = materialize(pending_training(batch, known.withColumns(metrics), model_types), "owed-trainings")
            runs = fit_statistical_models(clean, owed.select("identifier", "config_hash").distinct(), model_types)
            wanted = owed.select(F.col("identifier").alias("site_id"), "config_hash", "model_type")
            journal.append(runs.join(wanted, wanted.columns, "left_semi").select(*_names(RUN_SCHEMA)), runs_path, name)
        sinks.deliver(spark, runs_path, lambda names: journal.read(spark, runs_path, RUN_SCHEMA, names), bus, trained_events)

    return run(claims, sink, checkpoint, output_mode="append", available_now=available_now)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def read_trained_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    return journal.read(spark, os.path.join(out_dir, "runs"), RUN_SCHEMA)


ORDERS = "site_id string, object string, config_hash string, partition int, offset bigint, run_id string"


def assign_runs(events: list[tuple], serving: str | None, promoted: str | None, held: list, latest: list | None) -> tuple:
    """(orders to score, promoted run, held claims, latest claim) after ``events`` of one station, in order.

    An event is (is promotion, run, claim). A claim is scored by the station's promoted run, else by ``serving``; without
    either it is held. A promotion releases what is held, and has the latest claim scored again if another run did it.
    """
    orders = []
    for is_promotion, run_id, claim in events:
        if is_promotion:
            if run_id != promoted:
                orders += [(c, run_id) for c in (held or ([latest] if latest else []))]
            promoted, held = run_id, []
        else:
            latest = claim
            if promoted or serving:
                orders.append((claim, promoted or serving))
            else:
                held = [*held, claim]
    return orders, promoted, held, latest


def _assign(key, batches, state: GroupState):
    rows = pd.concat(list(batches), ignore_index=True).sort_values(ORDER, kind="stable")
    events = [
        (r.topic == "model-selected", r.run_id, [r.object, r.config_hash, int(r.partition), int(r.offset)]) for r in rows.itertuples()
    ]
    promoted, held, latest = json.loads(state.get[0]) if state.exists else (None, [], None)
    serving = rows["serving"].dropna()
    if held and len(serving):  # a model has been found since, without a promotion on the bus
        events, held = [(False, None, claim) for claim in held] + events, []
    orders, *kept = assign_runs(events, serving.iloc[0] if len(serving) else None, promoted, held, latest)
    state.update((json.dumps(kept),))
    yield pd.DataFrame([(key[0], *claim, run_id) for claim, run_id in orders], columns=_names(ORDERS))


def score_on_claims(
    stream: DataFrame,
    clean: DataFrame,
    promotion_files: DataFrame,
    registry: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score claimed test data with the station's current champion; hold claims until a model exists.

    Claims and promotions of a station share one state: its promoted run, the claims that wait and the latest claim. What
    is to be scored goes to ``out_dir/orders``, the log of measured forecasts to ``out_dir/log``, once per run and
    content, and one event for each record to ``out_dir/bus``.
    """
    orders_path, log_path, bus = (os.path.join(out_dir, name) for name in ("orders", "log", "bus"))
    serving = resolve_model(current_promotions(read_promotions(promotion_files)), registry).where("run_id is not null")
    serving = materialize(serving.select("site_id", F.col("run_id").alias("serving")), "serving-runs")
    events = decode_bus_events(stream).where(
        (F.col("topic") == CLAIM_TOPICS[1]) | ((F.col("topic") == "model-selected") & F.col("run_id").isNotNull())
    )
    events = events.select(F.col("identifier").alias("site_id"), "topic", "run_id", "object", "config_hash", *ORDER).where("site_id is not null")
    orders = events.join(serving, "site_id", "left").groupBy("site_id").applyInPandasWithState(
        _assign, ORDERS, "state string", "append", GroupStateTimeout.NoTimeout
    )
    types = registry.select("run_id", canonical_type("model_type").alias("kind"))
    readings = clean.select("site_id", "ts", *FEATURES)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, commit_name(checkpoint, batch_id)
        append_batch(batch, orders_path, name)
        wanted = journal.read(spark, orders_path, ORDERS, [name]).select("site_id", "run_id").distinct()
        served_by = F.when(F.col("kind").isin(STATISTICAL_MODEL_TYPES), F.col("kind")).otherwise(FALLBACK_MODEL)
        wanted = materialize(wanted.join(types, "run_id", "left").select("site_id", "run_id", served_by.alias("model_type")), "scoring-orders")
        kinds = sorted(r[0] for r in wanted.select("model_type").distinct().collect())  # names of model types
        if kinds and name not in {commit.name for commit in journal.commits(spark, log_path)}:
            own = materialize(readings.join(wanted.select("site_id").distinct(), "site_id", "left_semi"), "claimed-readings")
            _, forecasts = holdout_forecasts(series_panel(own), kinds)
            made = forecasts.join(wanted, ["site_id", "model_type"]).select(
                F.xxhash64(F.lit(name), "site_id", "run_id").alias("batch_id"), "run_id", "site_id", "feature", "ts", "step", "yhat",
                F.lit(None).cast("double").alias("yhat_lower"), F.lit(None).cast("double").alias("yhat_upper"),
                F.current_timestamp().alias("issued_at"),
            )
            sinks.log_predictions(evaluate.prediction_log(materialize(made, "scored-claims"), own), log_path, name)
        sinks.deliver_inferences(spark, log_path, registry, bus)

    return run(orders, sink, checkpoint, output_mode="append", available_now=available_now)


def read_prediction_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_prediction_log(spark, os.path.join(out_dir, "log"))
