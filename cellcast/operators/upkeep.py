"""Signs that a promoted model, a training dataset or a forecast's bounds need attention, and backtest plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.calendar import calendar_columns
from cellcast.functions.json import json_kind, json_object, json_string
from cellcast.functions.runs import config_hash
from cellcast.operators.evaluate import distinct_forecasts, feature_value
from cellcast.schema import FEATURES

DAY_US = 86_400_000_000
#: Shares of a station's time span: history before the first cutoff, step between cutoffs, forecast length.
INITIAL, PERIOD, HORIZON = 0.6, 0.15, 0.1


def _number(doc: Column, field: str) -> Column:
    """A top-level field when it is a JSON number; absent or other types give null."""
    numeric = json_kind(doc, field).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    return F.when(numeric, F.try_variant_get(doc, f"$.{field}", "double"))


def champion_health(messages: DataFrame) -> DataFrame:
    """Each current champion's mean error in live inference beside the error that it was promoted on.

    The champion of an identifier and recipe is the run of its latest promotion. A live result that was
    sent again, with the same run and prediction hash, counts once.
    """
    doc = F.col("doc")
    order = F.struct("published_at", "partition", "offset")
    sent = messages.withColumn("doc", json_object(F.col("value"))).where("doc is not null").select(
        "topic",
        "published_at",
        order.alias("order"),
        json_string(doc, "run_id").alias("run_id"),
        _number(doc, "rmse").alias("rmse"),
        *[json_string(doc, f).alias(f) for f in ("identifier", "config_hash", "prediction_hash", "status")],
    ).where("run_id <> ''")
    identifier = F.when(F.coalesce("identifier", F.lit("")) == "", "global").otherwise(F.col("identifier"))
    champions = (
        sent.where("topic = 'model-selected'")
        .groupBy(identifier.alias("identifier"), config_hash("config_hash").alias("config_hash"))
        .agg(F.max_by(F.struct("run_id", "rmse"), "order").alias("last"))
        .select("identifier", "config_hash", "last.run_id", F.col("last.rmse").alias("promoted_rmse"))
    )
    results = sent.where("topic = 'performance-eval' and status = 'SUCCESS' and rmse is not null")
    # a result without a prediction hash is only ever equal to itself
    sending = F.when(F.col("prediction_hash").isNull(), F.col("order"))
    live = (
        results.groupBy("run_id", "prediction_hash", sending.alias("sending"))
        .agg(F.min_by(F.struct("rmse", "published_at"), "order").alias("first"))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("live_results"),
            F.avg("first.rmse").alias("live_rmse"),
            F.max("first.published_at").alias("last_result_at"),
        )
    )
    return champions.join(live, "run_id", "left").select(
        "identifier",
        "config_hash",
        "run_id",
        "promoted_rmse",
        F.coalesce("live_results", F.lit(0).cast("long")).alias("live_results"),
        "live_rmse",
        F.when(F.col("promoted_rmse") != 0, F.col("live_rmse") / F.col("promoted_rmse")).alias("ratio"),
        "last_result_at",
    )


def stale_datasets(claims: DataFrame, clean: DataFrame) -> DataFrame:
    """Training datasets whose latest claim came before readings that belong in them arrived.

    ``claims`` are training claims of the message bus. A claim without an identifier covers all stations.
    """
    latest = (
        claims.groupBy(F.coalesce("identifier", F.lit("")).alias("identifier"), "config_hash")
        .agg(F.max_by(F.struct("object", "published_at"), F.struct("published_at", "partition", "offset")).alias("last"))
        .select("identifier", "config_hash", "last.object", F.col("last.published_at").alias("claimed_at"))
    )
    late = clean.where("ingested_at > ts").select(
        "ts", "ingested_at", F.explode(F.array("site_id", F.lit(""))).alias("identifier")
    )
    missed = late.join(latest, "identifier").where("ts <= claimed_at and ingested_at > claimed_at")
    return missed.groupBy("identifier", "config_hash", "object", "claimed_at").agg(
        F.count("*").alias("missed_rows"), F.min("ts").alias("first_missed_ts"), F.max("ingested_at").alias("last_arrival")
    )


def interval_coverage(forecasts: DataFrame, clean: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """How often readings fall inside, below and above the forecast bounds, for each run and feature."""
    low, high, actual = F.col("yhat_lower"), F.col("yhat_upper"), F.col("actual")
    pairs = (
        distinct_forecasts(forecasts)
        .join(clean.select("site_id", "ts", *features), ["site_id", "ts"])
        .select("run_id", "feature", "yhat_lower", "yhat_upper", feature_value(F.col("feature"), features).alias("actual"))
        .dropna(subset=["yhat_lower", "yhat_upper", "actual"])  # NaN too
    )

    def share(hit: Column) -> Column:
        return F.avg(hit.cast("double"))

    return pairs.groupBy("run_id", "feature").agg(
        F.count("*").alias("n"),
        share((low <= actual) & (actual <= high)).alias("coverage"),
        share(actual < low).alias("below"),
        share(actual > high).alias("above"),
        F.avg(high - low).alias("mean_width"),
    )


def select_series(clean: DataFrame, district: str, features: list[str]) -> DataFrame:
    """One district's rows with the chosen features and the calendar columns.

    Case and outer spaces of ``district`` don't matter. An unknown feature raises an error.
    """
    unknown = sorted(set(features) - set(FEATURES))
    if unknown:
        raise ValueError(f"unknown features: {', '.join(unknown)}")
    rows = clean.where(F.col("district") == F.upper(F.trim(F.lit(district))))
    return rows.select("site_id", "ts", *features, *calendar_columns(F.col("ts")))


def backtest_schedule(clean: DataFrame) -> DataFrame:
    """Each station's backtest cutoffs in whole days, and how many rows each fold trains and tests on."""
    spans = clean.groupBy("site_id").agg(
        F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("ts")).alias("last")
    )

    def days(share: float) -> Column:
        return F.rint(F.lit(share) * (F.col("last") - F.col("first")) / DAY_US).cast("int")

    spans = spans.withColumns({"initial_days": days(INITIAL), "period_days": days(PERIOD), "horizon_days": days(HORIZON)})
    spans = spans.where("initial_days > 0 and period_days > 0 and horizon_days > 0")
    latest = F.col("last") - F.col("horizon_days") * F.lit(DAY_US)
    room = latest - F.col("first") - F.col("initial_days") * F.lit(DAY_US)
    folds = (
        spans.withColumn("room", room)
        .where("room >= 0")
        .withColumn("more", F.floor(F.col("room") / (F.col("period_days") * F.lit(DAY_US))).cast("int"))
        .withColumn("fold", F.explode(F.sequence(F.lit(0), F.col("more"))))
        .withColumn("at", latest - (F.col("more") - F.col("fold")) * F.col("period_days") * F.lit(DAY_US))
    )
    plan = ["site_id", "fold", F.timestamp_micros("at").alias("cutoff"), "initial_days", "period_days", "horizon_days"]
    us, end = F.unix_micros("ts"), F.col("at") + F.col("horizon_days") * F.lit(DAY_US)
    # a station has only a few folds, and its rows are counted before they are shuffled
    return (
        clean.select("site_id", "ts")
        .join(folds, "site_id")
        .groupBy(*plan)
        .agg(F.count_if(us <= F.col("at")).alias("train_rows"), F.count_if((us > F.col("at")) & (us <= end)).alias("test_rows"))
    )
