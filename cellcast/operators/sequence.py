"""Models of the next steps from windows of past rows, trained on all stations at once.

Training, by Spark ML, adds up gradients over all partitions, so a task's memory does not grow with the data. The
linear model feeds its own forecasts back by matrix algebra: one matrix takes a window to the next, and its powers,
from repeated squaring, give every later step directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.runs import weighted_score
from cellcast.operators.blocks import with_positions
from cellcast.operators.cleaning import fit_scaler, transform_scaler
from cellcast.operators.series import make_windows, resample, temporal_split
from cellcast.schema import FEATURES
from cellcast.session import materialize

HOUR_US = 3_600_000_000
#: Lengths of the calendar's cycles. Sine and cosine of a phase turn by the same angle at every step.
CYCLES_US = {"day": 24 * HOUR_US, "week": 7 * 24 * HOUR_US, "year": int(365.25 * 24) * HOUR_US}
PHASES = [f"{cycle}_{wave}" for cycle in CYCLES_US for wave in ("sin", "cos")]
INPUTS = FEATURES + PHASES


def phase_columns(ts: Column) -> list[Column]:
    angles = {cycle: 2 * math.pi * (F.unix_micros(ts) % length) / length for cycle, length in CYCLES_US.items()}
    return [wave(angle).alias(f"{cycle}_{name}") for cycle, angle in angles.items() for name, wave in (("sin", F.sin), ("cos", F.cos))]


def scaled_panel(clean: DataFrame, every_us: int = 3_600_000_000) -> tuple[DataFrame, DataFrame]:
    """Each station's binned series, imputed and min-max scaled with statistics of its first 80%.

    Returns (rows with site_id, ts, split, features and calendar phases; the fitted scaler).
    """
    binned = resample(clean.select("site_id", "ts", *FEATURES), every_us).where(F.col("n_rows") > 0)
    binned = binned.withColumnRenamed("bin_start", "ts").drop("n_rows")
    split = temporal_split(binned, 0.8).drop("position")
    train = split.where(F.col("split") == "train")
    means = train.groupBy("site_id").agg(*[F.avg(f).alias(f"__m_{f}") for f in FEATURES])
    filled = split.join(means, "site_id", "left").select(
        "site_id", "ts", "split", *[F.coalesce(F.col(f), F.col(f"__m_{f}")).alias(f) for f in FEATURES]
    )
    scaler = fit_scaler(filled.where(F.col("split") == "train"), "minmax", ["site_id"], FEATURES)
    scaled = transform_scaler(filled, scaler, ["site_id"], FEATURES)
    scaled = scaled.select(
        "site_id", "ts", "split", *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in FEATURES], *phase_columns(F.col("ts"))
    )
    return scaled, scaler


def training_windows(
    clean: DataFrame,
    input_len: int = 10,
    output_len: int = 1,
    targets: list[str] = ["down"],
    every_us: int = 3_600_000_000,
) -> tuple[DataFrame, DataFrame]:
    """Windows over each station's binned, train-imputed and train-min-max-scaled series.

    Inputs are the eleven features plus calendar phases; a window is 'train' when its last
    target row lies in the first 80% of the station's bins. Returns (windows, scaler).
    """
    scaled, scaler = scaled_panel(clean, every_us)
    windows = make_windows(scaled, input_len, output_len, targets, features=INPUTS)
    labels = scaled.select("site_id", F.col("ts").alias("target_start"), "split")
    out = windows.join(labels, ["site_id", "target_start"], "left")
    return out.select("site_id", "window_start", "target_start", "x", "y", F.coalesce("split", F.lit("test")).alias("split")), scaler


@dataclass
class WindowModel:
    """Weights of each output, one row for each output step and target, over a window's numbers, and constants."""

    weights: np.ndarray
    constants: np.ndarray
    input_len: int
    targets: list[str]


def _examples(windows: DataFrame, output: int) -> DataFrame:
    return windows.select(array_to_vector(F.flatten("x")).alias("features"), F.flatten("y")[output].alias("label"), "split")


def train_window_model(
    windows: DataFrame, targets: list[str], penalties: tuple[float, ...] = (1e-6, 1e-4, 1e-2), iterations: int = 100
) -> tuple[WindowModel, DataFrame]:
    """(the linear model of least validation error, its training history).

    Trains on windows of split 'train' and validates on the others. The history has one row for each output, penalty and
    iteration: ``(output, penalty, iteration, loss, val_mse, best)``; the loss is the penalised one, relative to the
    label's variance.
    """
    first = windows.select(F.size("x").alias("rows"), F.size(F.flatten("y")).alias("outputs")).first()
    if first is None:
        raise ValueError("no windows to train on")
    history, chosen = [], []
    for output in range(first["outputs"]):
        train, rest = (_examples(windows, output).where(rule) for rule in ("split = 'train'", "split <> 'train'"))
        fits = []
        for penalty in penalties:
            model = LinearRegression(maxIter=iterations, regParam=penalty, solver="l-bfgs").fit(train)
            error = (F.col("prediction") - F.col("label")) ** 2
            val_mse = model.transform(rest).agg(F.avg(error)).first()[0]
            fits.append((math.inf if val_mse is None else val_mse, penalty, model))
        best = min(fits, key=lambda fit: fit[:2])
        chosen.append(best[2])
        for val_mse, penalty, model in fits:
            for i, loss in enumerate(model.summary.objectiveHistory):
                history.append((output, penalty, i, float(loss), None if val_mse == math.inf else val_mse, penalty == best[1]))
    weights, constants = np.array([m.coefficients.toArray() for m in chosen]), np.array([m.intercept for m in chosen])
    schema = "output int, penalty double, iteration int, loss double, val_mse double, best boolean"
    return WindowModel(weights, constants, first["rows"], targets), windows.sparkSession.createDataFrame(history, schema)


def _errors(scored: DataFrame) -> DataFrame:
    error = F.col("prediction") - F.col("label")
    return scored.agg(F.sqrt(F.avg(error**2)).alias("test_rmse"), F.avg(F.abs(error)).alias("test_mae"), F.avg(error**2).alias("test_mse"))


def train_sequence_models(windows: DataFrame, output: int = 0) -> DataFrame:
    """One run for a linear model and one for boosted trees, with errors on the windows that are not trained on.

    Trees stop early once a tenth of the training windows, by a hash of their start, no longer gain.
    """
    kept_back = (F.pmod(F.xxhash64("site_id", "window_start"), F.lit(10)) == 0).alias("kept_back")
    rows = windows.select(array_to_vector(F.flatten("x")).alias("features"), F.flatten("y")[output].alias("label"), "split", kept_back)
    rows = materialize(rows, "window-examples")
    train, test = rows.where("split = 'train'"), rows.where("split <> 'train'")
    trainers = {
        "LINEAR": LinearRegression(maxIter=100, regParam=1e-4, solver="l-bfgs"),
        "TREES": GBTRegressor(maxIter=20, maxDepth=4, stepSize=0.2, seed=7, validationIndicatorCol="kept_back"),
    }
    runs = None
    for kind, trainer in trainers.items():
        found = _errors(trainer.fit(train).transform(test)).select(
            F.sha2(F.lit(f"{kind}|all stations"), 256).substr(1, 32).alias("run_id"), F.lit("seq-models").alias("experiment"),
            F.lit(f"{kind.lower()}-all-stations").alias("run_name"), F.lit(kind).alias("model_type"), F.lit("FINISHED").alias("status"), "*",
        )
        runs = found if runs is None else runs.unionByName(found)
    return runs.withColumn("score", weighted_score(F.col("test_rmse"), F.col("test_mae"), F.col("test_mse")))


def score_windows(windows: DataFrame, model: WindowModel) -> DataFrame:
    """Predictions from every observed window (each step sees real history), next to the actual targets."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yhat = np.stack(rows["x"].to_list()) @ model.weights.T + model.constants
                yield rows.drop(columns="x").assign(yhat=list(yhat))

    flat = windows.select("site_id", "window_start", "target_start", F.flatten("x").alias("x"), F.flatten("y").alias("y"))
    return flat.mapInPandas(run, "site_id string, window_start timestamp, target_start timestamp, yhat array<double>, y array<double>")


def next_window(model: WindowModel, step_us: int = HOUR_US) -> np.ndarray:
    """The matrix that takes a window's numbers, followed by 1, to those of the window one step later.

    The new row has the forecasts of the model's targets, the last values of all other features, and turned phases.
    """
    width, size = len(INPUTS), model.input_len * len(INPUTS)
    matrix = np.zeros((size + 1, size + 1))
    matrix[: size - width, width:size] = np.eye(size - width)
    last = matrix[size - width : size]
    last[: len(FEATURES), size - width : size - len(PHASES)] = np.eye(len(FEATURES))
    for i, target in enumerate(model.targets):
        last[INPUTS.index(target)] = np.r_[model.weights[i], model.constants[i]]
    for i, length in enumerate(CYCLES_US.values()):
        at, turn = len(FEATURES) + 2 * i, 2 * math.pi * step_us / length
        column = size - width + at
        last[at : at + 2, column : column + 2] = [[math.cos(turn), math.sin(turn)], [-math.sin(turn), math.cos(turn)]]
    matrix[-1, -1] = 1
    return matrix


def steps_ahead(model: WindowModel, horizon: int, step_us: int = HOUR_US) -> np.ndarray:
    """[horizon, targets, numbers of a window and 1]: every later step's forecast straight from a window.

    Each squaring of the one-step matrix doubles the steps that are known.
    """
    power = next_window(model, step_us)
    known = np.column_stack([model.weights[: len(model.targets)], model.constants[: len(model.targets)]])[None]
    while len(known) < horizon:
        known = np.concatenate([known, known @ power])
        power = power @ power
    return known[:horizon]


def forecast_recursive(scaled: DataFrame, model: WindowModel, horizon: int, step_us: int = HOUR_US) -> DataFrame:
    """Forecast past each station's last bin as if predictions were fed back as inputs, step by step.

    Non-predicted features hold their last value and calendar phases move on. Rows are numbered per station with
    bounded time-block tasks, and only the last ``input_len`` of each station go on to the per-station array.
    Stations with fewer rows have no forecast.
    """
    numbered = with_positions(scaled, ["site_id"], "ts", position="__pos", with_count="__n")
    last = numbered.where(F.col("__pos") > F.col("__n") - F.lit(model.input_len))
    rows = F.array_sort(F.collect_list(F.struct("ts", F.array(*[F.col(c) for c in INPUTS]).alias("v"))))
    per_site = last.groupBy("site_id").agg(F.max("ts").alias("last_ts"), rows.alias("rows")).where(F.size("rows") == model.input_len)
    ahead = steps_ahead(model, horizon, step_us)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for sites in batches:
            if len(sites):
                states = np.column_stack([np.stack(sites["x"].to_list()), np.ones(len(sites))])
                yhat = np.einsum("htn,sn->sht", ahead, states).reshape(-1, len(model.targets))
                step = np.tile(np.arange(horizon, dtype=np.int32), len(sites))
                ts = np.repeat(sites["last_ts"].to_numpy(), horizon) + (step.astype(np.int64) + 1) * np.timedelta64(step_us, "us")
                yield pd.DataFrame({"site_id": np.repeat(sites["site_id"].to_numpy(), horizon), "step": step, "ts": ts, "yhat": list(yhat)})

    flat = per_site.select("site_id", "last_ts", F.flatten(F.transform("rows", lambda r: r["v"])).alias("x"))
    return flat.mapInPandas(run, "site_id string, step int, ts timestamp, yhat array<double>")


def attribute_inputs(windows: DataFrame, model: WindowModel, n_baselines: int = 10, seed: int = 11) -> DataFrame:
    """Expected-gradient attribution of each window's last output step to every input step and feature.

    A linear model's gradient is its weights everywhere, so the expectation over the way from a baseline needs no
    sampling. Baselines are normal with standard deviation 0.1 and repeatable. Every window is attributed.
    """
    baseline = np.random.default_rng(seed).normal(0.0, 0.1, (n_baselines, model.weights.shape[1])).mean(axis=0)
    found = None
    for target, weights in zip(model.targets, model.weights[-len(model.targets) :]):
        parts = F.array(*(F.struct(F.lit(float(w)).alias("w"), F.lit(float(b)).alias("b")) for w, b in zip(weights, baseline)))
        value = F.zip_with(F.flatten("x"), parts, lambda x, part: (x - part["b"]) * part["w"])
        own = windows.select("site_id", "window_start", F.lit(target).alias("target"), F.posexplode(value).alias("place", "attribution"))
        found = own if found is None else found.unionByName(own)
    width = len(INPUTS)
    feature = F.get(F.array(*map(F.lit, INPUTS)), F.col("place") % width)
    return found.select(
        "site_id", "window_start", "target", F.floor(F.col("place") / width).cast("int").alias("input_step"), feature.alias("feature"), "attribution"
    )


def attribution_summary(attributions: DataFrame, top: int = 5) -> DataFrame:
    """Long summary (kind, target, key, value): mean |attribution| by feature, by target and feature,
    by input step (targets summed first), the top features, and the target with most variance."""
    a = attributions
    by_feature = a.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("value")).select(
        F.lit("by_feature").alias("kind"), F.lit(None).cast("string").alias("target"), F.col("feature").alias("key"), "value"
    )
    by_tf = a.groupBy("target", "feature").agg(F.avg(F.abs("attribution")).alias("value")).select(
        F.lit("by_target_feature").alias("kind"), "target", F.col("feature").alias("key"), "value"
    )
    summed = a.groupBy("site_id", "window_start", "input_step", "feature").agg(F.sum("attribution").alias("s"))
    by_step = summed.groupBy("input_step").agg(F.avg(F.abs("s")).alias("value")).select(
        F.lit("by_input_step").alias("kind"), F.lit(None).cast("string").alias("target"), F.col("input_step").cast("string").alias("key"), "value"
    )
    ranked = by_feature.withColumn("__r", F.row_number().over(Window.orderBy(F.col("value").desc(), F.col("key"))))
    top_features = ranked.where(F.col("__r") <= top).select(
        F.lit("top_feature").alias("kind"), F.lit(None).cast("string").alias("target"), "key", "value"
    )
    variance = a.groupBy("target").agg(F.var_pop("attribution").alias("value"))
    most = variance.withColumn("__r", F.row_number().over(Window.orderBy(F.col("value").desc(), F.col("target")))).where("__r = 1").select(
        F.lit("most_variable_target").alias("kind"), "target", F.col("target").alias("key"), "value"
    )
    return by_feature.unionByName(by_tf).unionByName(by_step).unionByName(top_features).unionByName(most)
