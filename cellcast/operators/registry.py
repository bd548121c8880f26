"""The run registry: ranking, eligibility, completeness, classification and champion choice.

Runs are grouped per station and recipe ``(site_id, config_hash)``; a missing hash is the default
recipe and model types compare trimmed and upper-cased. Top-k rankings are written as
``row_number() <= k`` so Spark plans them as a window group limit, trimming each group map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.runs import (
    KNOWN_MODEL_TYPES,
    STATISTICAL_MODEL_TYPES,
    config_hash,
    model_type,
    score_weights_map,
    weighted_score,
)
from cellcast.schema import EXPECTED_MODEL_TYPES

GROUP = ["site_id", "config_hash"]


def normalized_runs(runs: DataFrame) -> DataFrame:
    """Runs with the recipe hash defaulted, the model type canonical and the ranking score."""
    return runs.withColumns(
        {
            "config_hash": config_hash("config_hash"),
            "model_type": model_type("model_type"),
            "score": weighted_score(F.col("test_rmse"), F.col("test_mae"), F.col("test_mse")),
        }
    )


def _eligible(c_type: Column) -> Column:
    typed = c_type.isNotNull() & (c_type != "") & (F.size("artifacts") > 0)
    measured = F.col("test_rmse").isNotNull() | F.col("test_mae").isNotNull() | F.col("test_mse").isNotNull()
    return typed | ((c_type == "PROPHET") & measured)


def eligible_runs(runs: DataFrame, lookback: int = 50) -> DataFrame:
    """Per group, the newest ``lookback`` runs that are typed with artifacts (or measured PROPHET runs)."""
    r = normalized_runs(runs)
    w = Window.partitionBy(*GROUP).orderBy(F.col("start_time").desc(), F.col("run_id").asc())
    ranked = r.withColumn("recency_rank", F.row_number().over(w)).where(F.col("recency_rank") <= lookback)
    return ranked.where(_eligible(F.col("model_type"))).select(
        "site_id", "config_hash", "run_id", "model_type", F.col("recency_rank").cast("int")
    )


def leaderboard(runs: DataFrame, limit: int = 50) -> DataFrame:
    """Rank runs by score ascending (missing last), newer start first, then smaller run id."""
    r = normalized_runs(runs)
    w = Window.partitionBy(*GROUP).orderBy(
        F.col("score").asc_nulls_last(), F.col("start_time").desc(), F.col("run_id").asc()
    )
    ranked = r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("site_id", "config_hash", F.col("rank").cast("int"), "run_id", "model_type", "score")


def missing_model_types(runs: DataFrame, expected: list[str] = EXPECTED_MODEL_TYPES) -> DataFrame:
    """Expected model types without a FINISHED run per group, sorted; complete when none are missing."""
    r = normalized_runs(runs)
    done = F.collect_set(F.when(F.col("status") == "FINISHED", F.col("model_type")))
    exp = F.array(*[F.lit(t) for t in expected])
    out = r.groupBy(*GROUP).agg(F.array_sort(F.array_except(exp, done)).alias("missing"))
    return out.select(*GROUP, "missing", (F.size("missing") == 0).alias("complete"))


def _starts_with(prefix: str):
    return lambda k: k.startswith(prefix)


def classify_runs(runs: DataFrame) -> DataFrame:
    """Model type and family from params['model_type'], else the experiment name, else param prefixes."""
    param = F.upper(F.trim(F.col("params")["model_type"]))
    from_param = F.when(param.isNotNull() & (param != ""), param)
    exp = F.upper(F.col("experiment"))
    from_exp = F.lit(None).cast("string")
    for t in reversed(KNOWN_MODEL_TYPES):
        from_exp = F.when(exp.contains(t), F.lit(t)).otherwise(from_exp)
    keys = F.map_keys(F.col("params"))
    from_prefix = F.lit(None).cast("string")
    for t in reversed(KNOWN_MODEL_TYPES):
        prefix = t.lower() + "_"
        from_prefix = F.when(F.exists(keys, _starts_with(prefix)), F.lit(t)).otherwise(from_prefix)
    mtype = F.coalesce(from_param, from_exp, from_prefix)
    source = (
        F.when(from_param.isNotNull(), "param")
        .when(from_exp.isNotNull(), "experiment")
        .when(from_prefix.isNotNull(), "prefix")
        .otherwise("default")
    )
    family = F.when(mtype.isin(*STATISTICAL_MODEL_TYPES), "statistical").otherwise("neural")
    return runs.select("run_id", mtype.alias("model_type"), family.alias("family"), source.alias("source"))


def find_run(runs: DataFrame) -> DataFrame:
    """Per experiment and run name: most recent and best (lowest test RMSE) finished run."""
    done = runs.where(F.col("status") == "FINISHED")
    recent = F.max(F.struct("start_time", "run_id"))["run_id"]
    best = F.max(
        F.when(
            F.col("test_rmse").isNotNull(),
            F.struct((-F.col("test_rmse")).alias("neg"), F.col("start_time"), F.col("run_id"), F.col("test_rmse")),
        )
    )
    out = done.groupBy("experiment", "run_name").agg(recent.alias("recent_run_id"), best.alias("__b"))
    return out.select(
        "experiment", "run_name", "recent_run_id", F.col("__b.run_id").alias("best_run_id"), F.col("__b.test_rmse").alias("best_rmse")
    )


def best_epoch(metrics: DataFrame, patience: int = 10, delta: float = 0.0, metric: str = "val_loss") -> DataFrame:
    """Best and early-stopping epoch per run from its logged validation losses.

    Repeated (run, epoch) lines keep the latest logged, then the smaller value. The scan over a
    run's epochs is an array ``aggregate`` on the JVM: an epoch improves when loss <= best - delta
    (NaN never improves); after ``patience`` misses in a row the run stops at that epoch.
    """
    m = metrics.where(F.col("metric") == metric)
    dedup = m.groupBy("run_id", "epoch").agg(
        F.min(F.struct((-F.unix_micros("logged_at")).alias("neg_logged"), F.col("value").alias("value"))).alias("__v")
    ).select("run_id", "epoch", F.col("__v.value").alias("loss"))
    per_run = dedup.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_epochs"),
        F.array_sort(F.collect_list(F.struct(F.col("epoch").cast("int").alias("epoch"), F.col("loss")))).alias("hist"),
    )
    init = F.struct(
        F.lit(float("inf")).alias("best"),
        F.lit(None).cast("int").alias("best_epoch"),
        F.lit(0).alias("misses"),
        F.lit(None).cast("int").alias("stop"),
    )

    def step(acc, e):
        loss = e["loss"]
        improves = loss.isNotNull() & ~F.isnan(loss) & (loss <= acc["best"] - F.lit(delta))
        misses = acc["misses"] + 1
        return F.when(acc["stop"].isNotNull(), acc).when(
            improves, F.struct(loss.alias("best"), e["epoch"].alias("best_epoch"), F.lit(0).alias("misses"), acc["stop"].alias("stop"))
        ).otherwise(
            F.struct(
                acc["best"].alias("best"),
                acc["best_epoch"].alias("best_epoch"),
                misses.alias("misses"),
                F.when(misses >= patience, e["epoch"]).otherwise(acc["stop"]).alias("stop"),
            )
        )

    state = F.aggregate("hist", init, step)
    out = per_run.select("run_id", "n_epochs", state.alias("s"))
    return out.select(
        "run_id",
        F.col("n_epochs").cast("long"),
        F.col("s.best_epoch").alias("best_epoch"),
        F.when(F.col("s.best_epoch").isNotNull(), F.col("s.best")).alias("best_loss"),
        F.col("s.stop").alias("stop_epoch"),
    )


def select_champions(runs: DataFrame, expected: list[str] = EXPECTED_MODEL_TYPES, lookback: int = 50) -> DataFrame:
    """The champion of each complete group: the best-scored eligible run among its newest ``lookback``.

    Returns the promotion record (without its timestamp): identifier, hash, run, type, experiment,
    model URI, metrics, score and weights.
    """
    r = normalized_runs(runs)
    complete = missing_model_types(runs, expected).where("complete").select(*GROUP)
    recency = Window.partitionBy(*GROUP).orderBy(F.col("start_time").desc(), F.col("run_id").asc())
    candidates = r.withColumn("__recency", F.row_number().over(recency)).where(F.col("__recency") <= lookback)
    eligible = candidates.where(_eligible(F.col("model_type"))).join(complete, GROUP, "left_semi")
    order = Window.partitionBy(*GROUP).orderBy(
        F.col("score").asc_nulls_last(), F.col("start_time").desc(), F.col("run_id").asc()
    )
    best = eligible.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") == 1)
    return best.select(
        F.col("site_id").alias("identifier"),
        "config_hash",
        "run_id",
        "model_type",
        "experiment",
        F.concat(F.lit("runs:/"), F.col("run_id"), F.lit("/"), F.col("model_type")).alias("model_uri"),
        F.col("test_rmse").alias("rmse"),
        F.col("test_mae").alias("mae"),
        F.col("test_mse").alias("mse"),
        "score",
        score_weights_map().alias("weights"),
    )


def promote_champions(runs: DataFrame, promoted_at: Column | None = None) -> DataFrame:
    """Champion promotions stamped with the promotion time (the current time by default)."""
    ts = promoted_at if promoted_at is not None else F.current_timestamp()
    return select_champions(runs).withColumn("promoted_at", ts)


def resolve_model(current: DataFrame, runs: DataFrame) -> DataFrame:
    """The serving model per station: own promotion, else global, else promoted-tagged, else newest.

    ``current`` holds current promotions (identifier, config_hash, path, run_id, promoted_at).
    """
    sites = runs.select("site_id").distinct()
    # Each station looks up two pointers: its own identifier (priority 1) and 'global' (priority 2).
    lookups = sites.select(
        "site_id",
        F.explode(
            F.array(
                F.struct(F.col("site_id").alias("identifier"), F.lit(1).alias("prio")),
                F.struct(F.lit("global").alias("identifier"), F.lit(2).alias("prio")),
            )
        ).alias("l"),
    ).select("site_id", "l.identifier", "l.prio")
    pointers = current.groupBy("identifier").agg(
        F.max(F.struct(F.col("promoted_at"), F.col("path"), F.col("run_id")))["run_id"].alias("run_id")
    )
    promoted = lookups.join(pointers, "identifier").select(
        "site_id", "prio", "run_id", F.when(F.col("prio") == 1, "own").otherwise("global").alias("source")
    )
    finished = runs.where(F.col("status") == "FINISHED")
    tagged = finished.where(F.col("tags")["promoted"] == "true").groupBy("site_id").agg(
        F.max(F.struct("end_time", "run_id"))["run_id"].alias("run_id")
    ).select("site_id", F.lit(3).alias("prio"), "run_id", F.lit("tagged").alias("source"))
    newest = finished.groupBy("site_id").agg(F.max(F.struct("end_time", "run_id"))["run_id"].alias("run_id")).select(
        "site_id", F.lit(4).alias("prio"), "run_id", F.lit("newest").alias("source")
    )
    options = promoted.unionByName(tagged).unionByName(newest)
    best = options.groupBy("site_id").agg(F.min(F.struct("prio", "run_id", "source")).alias("b"))
    chosen = sites.join(best, "site_id", "left")
    return chosen.select("site_id", F.col("b.run_id").alias("run_id"), F.col("b.source").alias("source"))


def pending_training(claims: DataFrame, runs: DataFrame, model_types: list[str] = EXPECTED_MODEL_TYPES) -> DataFrame:
    """Claimed (identifier, recipe, model type) combinations without a FINISHED run yet.

    ``claims`` are decoded training claims; the object comes from the earliest claim of each
    combination by (published_at, partition, offset), so repeated claims count once.
    """
    wanted = claims.select(
        "identifier",
        config_hash("config_hash").alias("config_hash"),
        F.explode(F.array(*[F.lit(t) for t in model_types])).alias("model_type"),
        F.struct("published_at", "partition", "offset", "object").alias("__c"),
    )
    first = wanted.groupBy("identifier", "config_hash", "model_type").agg(F.min("__c")["object"].alias("object"))
    done = normalized_runs(runs).where(F.col("status") == "FINISHED").select(
        F.col("site_id").alias("identifier"), "config_hash", "model_type"
    )
    return first.join(done, ["identifier", "config_hash", "model_type"], "left_anti")
