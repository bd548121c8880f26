"""Exponential smoothing of many series as a parallel prefix over stretches of each series.

Level and slope after a stretch are a linear function of level and slope before it, and so is every one-step error
in between. A task works out that function, and the sum of squared errors as a quadratic form, for one stretch and
every setting; chained in order, they give what the recursion over the whole series gives. The start is the one
of least error. Forms of error (additive, or on logarithms), trend (none, straight, damped) and season (none, fixed) are
compared by the corrected information criterion. No task holds a series.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.operators.autoregression import SEASON, STRETCH, stretches
from cellcast.operators.groups import apply_to_groups
from cellcast.session import materialize

LEVEL_RATES = (0.05, 0.1, 0.2, 0.4, 0.6, 0.8, 0.95)
SLOPE_RATES = (0.01, 0.1)
DAMPING = 0.95
#: (logarithms, seasonal, level rate, slope rate, damping); damping 0 is no trend.
Setting = tuple[bool, bool, float, float, float]
ALL_FORMS: list[Setting] = [
    (log, seasonal, level, slope, damping)
    for log, seasonal, level in product((False, True), (False, True), LEVEL_RATES)
    for slope, damping in [(0.0, 0.0), *product(SLOPE_RATES, (1.0, DAMPING))]
]
#: Stretches times settings that are advanced at once, few enough for a processor's cache.
AT_ONCE = 4096
SIMPLE_FORMS: list[Setting] = [(False, True, level, 0.0, 0.0) for level in LEVEL_RATES]
STATE = (
    "logarithms boolean, seasonal boolean, level_rate double, slope_rate double, damping double, level double, slope double, "
    "sd double, seasons array<double>, next_phase int"
)


def advance(values: np.ndarray, settings: list[Setting]) -> tuple[np.ndarray, np.ndarray]:
    """([settings, 2, 3], [settings, 3, 3]): a stretch as a function of (level, slope, 1) before it.

    ``values`` are [settings, steps]; where one is missing, the state moves on without it. The first result
    gives level and slope after the stretch, the second the sum of squared one-step errors.
    """
    function, errors = advance_many(values[None], np.array([values.shape[1]]), np.arange(len(settings)), settings)
    return function[0], errors[0]


def advance_many(values: np.ndarray, steps: np.ndarray, forms: np.ndarray, settings: list[Setting]) -> tuple[np.ndarray, np.ndarray]:
    """``advance`` for many stretches at once, with a first dimension for them.

    ``values`` are [stretches, forms, steps], each stretch ends after its own number of ``steps``, and ``forms`` says which
    form of the values each setting takes.
    """
    _, _, level_rate, slope_rate, damping = (np.array(c, float) for c in zip(*settings))
    order = np.argsort(-steps, kind="stable")  # the longest first, so that those which still go on are the first ones
    known = ~np.isnan(values[order]).all(axis=1)
    by_step = np.ascontiguousarray(np.where(known[:, None], values[order], 0.0).transpose(2, 0, 1))
    level, slope = np.zeros((2, len(steps), 3, len(settings)))
    level[:, 0] = slope[:, 1] = 1
    errors = np.zeros((len(steps), 3, 3, len(settings)))
    for step, now in enumerate(by_step[: steps.max()]):
        on = slice(np.count_nonzero(steps > step))
        slope[on] *= damping
        level[on] += slope[on]
        error = level[on] * -known[on, step, None, None].astype(float)
        error[:, 2] += now[on][:, forms]
        for i in range(3):  # the form is symmetric
            errors[on, i, i:] += error[:, i, None] * error[:, i:]
        error *= level_rate
        level[on] += error
        error *= slope_rate
        slope[on] += error
    for i, j in ((1, 0), (2, 0), (2, 1)):
        errors[:, i, j] = errors[:, j, i]
    back = np.argsort(order)
    return np.stack([level, slope], axis=1)[back].transpose(0, 3, 1, 2), errors[back].transpose(0, 3, 1, 2)


def chain(parts: list[tuple[int, np.ndarray, np.ndarray]], settings: list[Setting], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The function and errors of a whole series from those of its stretches (number, function, errors), in order."""
    whole = np.tile(np.eye(3), (len(settings), 1, 1))
    errors, reached = np.zeros((len(settings), 3, 3)), 0
    bottom = np.tile([[[0.0, 0.0, 1.0]]], (len(settings), 1, 1))
    for number, function, squares in parts:
        if number > reached:
            fading = np.array([setting[4] for setting in settings])[:, None] ** np.arange(1, length + 1)
            gap = np.tile([[1.0, 0.0, 0.0], [0.0, 0.0, 0.0]], (len(settings), 1, 1))  # a stretch without any value
            gap[:, 0, 1], gap[:, 1, 1] = fading.sum(axis=1), fading[:, -1]
        for _ in range(number - reached):
            whole = np.concatenate([gap, bottom], axis=1) @ whole
        errors += whole.transpose(0, 2, 1) @ squares @ whole
        whole = np.concatenate([function, bottom], axis=1) @ whole
        reached = number + 1
    return whole, errors


def best_start(errors: np.ndarray, trend: bool) -> tuple[np.ndarray, np.ndarray]:
    """((level, slope, 1) before the first value, squared errors) of least error, for one [3, 3] or a stack of them."""
    free = 2 if trend else 1
    start = np.zeros(errors.shape[:-1])
    start[..., 2] = 1
    start[..., :free] = -(np.linalg.pinv(errors[..., :free, :free], 1e-10) @ errors[..., :free, 2:])[..., 0]
    return start, np.maximum(np.einsum("...i,...ij,...j", start, errors, start), 1e-12)


def fit_smoothing(
    panel: DataFrame,
    keys: list[str] = ["site_id", "feature"],
    settings: list[Setting] = ALL_FORMS,
    step_us: int = 3_600_000_000,
    season: int = SEASON,
    length: int = STRETCH,
) -> DataFrame:
    """One model for each series: ``(keys, status, error, n_obs, last_ts)``, its form and rates, and the last state.

    ``panel`` holds ``(keys, ts, y)`` with at most one value a step; gaps are bridged by the model. Logarithms are
    only used for series of positive values. A season is each phase's mean distance from the series' mean. A series of
    under four values has status 'failed'.
    """
    rows, series = stretches(panel, keys, step_us, 0, length)
    phase = F.pmod(F.floor(F.unix_micros("ts") / F.lit(step_us)), F.lit(season)).cast("int")
    rows = rows.withColumns({"phase": phase, "y": F.col("y") / F.col("spread"), "log": F.when(F.col("y") > 0, F.ln(F.col("y") / F.col("spread")))})
    phases = rows.groupBy(*keys, "phase").agg(F.sum("y").alias("y"), F.sum("log").alias("log"), F.count(F.lit(1)).alias("n"), F.count("log").alias("logs"))
    seasons = phases.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("phase", F.struct(F.col("y") / F.col("n"), F.try_divide("log", "logs"))))).alias("by_phase"),
        (F.sum("y") / F.sum("n")).alias("y_mean"), F.try_divide(F.sum("log"), F.sum("logs")).alias("log_mean"),
        (F.sum("n") == F.sum("logs")).alias("positive"), F.sum("log").alias("log_sum"),
    )
    every = F.sequence(F.lit(0), F.lit(season - 1))

    def distances(value: str, mean: str):
        return F.transform(every, lambda p: F.coalesce(F.col("by_phase")[p][value] - F.col(mean), F.lit(0.0)))

    seasons = seasons.select(
        *keys, "positive", "log_sum", distances("col1", "y_mean").alias("y_season"), distances("col2", "log_mean").alias("log_season")
    )
    seasons = materialize(seasons, "series-seasons")  # one row for each series, joined twice
    last = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(step_us))
    rows = rows.withColumn("last", last).join(seasons, keys)
    log_values = {"log": F.col("log"), "log_adjusted": F.col("log") - F.col("log_season")[F.col("phase")]}
    # Python gets numbers only: the seasons' arrays would be most of what is shuffled
    rows = rows.select(
        *keys, "block", "place", "last", "n_obs", F.when(F.col("positive"), F.col("log_sum")).alias("log_sum"),
        "y", (F.col("y") - F.col("y_season")[F.col("phase")]).alias("y_adjusted"),
        *(F.when(F.col("positive"), value).otherwise(0.0).alias(name) for name, value in log_values.items()),
    )
    logs, seasonals, _, _, damping = (np.array(column) for column in zip(*settings))
    forms = 2 * seasonals + logs
    trends = damping > 0
    free = 3 + 2 * trends + (trends & (damping < 1)) + (season - 1) * seasonals

    def add_up(groups: list[pd.DataFrame]) -> Iterator[list[list]]:
        for at in range(0, len(groups), size := max(1, AT_ONCE // len(settings))):
            some = [
                same[["block", "place", "last", "n_obs", "log_sum", "y", "log", "y_adjusted", "log_adjusted"]].to_numpy(float)
                for same in groups[at : at + size]
            ]
            starts = [int(found[0, 0]) * length for found in some]
            steps = np.array([min(length, int(found[0, 2]) - start + 1) for found, start in zip(some, starts)])
            values = np.full((len(some), 4, steps.max()), np.nan)
            for own, found, start in zip(values, some, starts):
                own[:, found[:, 1].astype(int) - start] = np.nan_to_num(found[:, 5:].T)
            for found, function, errors in zip(some, *advance_many(values, steps, forms, settings)):
                yield [[function.ravel(), errors.ravel(), int(found[0, 3]), float(found[0, 4])]]

    def solve(known: pd.DataFrame) -> list[list]:
        n, log_sum = int(known["n_obs"].iat[0]), float(known["log_sum"].iat[0])  # the latter is only known for positive values
        parts = [
            (int(block), np.reshape(function, (-1, 2, 3)), np.reshape(errors, (-1, 3, 3)))
            for block, function, errors in sorted(zip(known["block"], known["function"], known["errors"]), key=lambda part: part[0])
        ]
        whole, errors = chain(parts, settings, length)
        start, squares = np.zeros((len(settings), 3)), np.zeros(len(settings))
        for trend in (False, True):
            start[trends == trend], squares[trends == trend] = best_start(errors[trends == trend], trend)
        usable = np.flatnonzero((n > free + 1) & ~(logs & np.isnan(log_sum)))
        k = free[usable]
        criterion = n * np.log(squares[usable] / n) + 2 * k + 2 * k * (k + 1) / (n - k - 1) + np.where(logs[usable], 2 * log_sum, 0.0)
        best = None
        for i, value in zip(usable.tolist(), criterion.tolist()):
            if best is None or value < best[0] - 1e-9:
                best = value, i
        if best is None:
            return [[None] * 8]
        return [[*settings[best[1]], *(whole[best[1]] @ start[best[1]])[:2], squares[best[1]]]]

    sums = "function array<double>, errors array<double>, n_obs bigint, log_sum double"
    parts = apply_to_groups(rows, [*keys, "block"], add_up, sums)
    names = ("logarithms", "seasonal", "level_rate", "slope_rate", "damping")
    form = "logarithms boolean, seasonal boolean, level_rate double, slope_rate double, damping double"
    models = apply_to_groups(parts, keys, lambda groups: map(solve, groups), f"{form}, level double, slope double, squares double")
    ok = F.col("level_rate").isNotNull()
    log, unit = F.col("logarithms"), F.when(F.col("logarithms"), 1.0).otherwise(F.col("spread"))
    shift = F.when(log, F.ln("spread")).otherwise(0.0)
    return series.join(seasons, keys).join(models, keys).select(
        *keys, F.when(ok, "ok").otherwise("failed").alias("status"), F.when(~ok, "too few values").alias("error"), "n_obs", "last_ts",
        *names,
        (F.col("level") * unit + shift).alias("level"), (F.col("slope") * unit).alias("slope"),
        (F.sqrt(F.col("squares") / F.col("n_obs")) * unit).alias("sd"),
        F.when(
            F.col("seasonal"), F.transform(F.when(log, F.col("log_season")).otherwise(F.col("y_season")), lambda s: s * unit)
        ).otherwise(F.array_repeat(F.lit(0.0), season)).alias("seasons"),
        F.pmod(F.floor(F.unix_micros("last_ts") / F.lit(step_us)) + 1, F.lit(season)).cast("int").alias("next_phase"),
    )


def paths(models: DataFrame, steps: str, keys: list[str]) -> DataFrame:
    """``(keys, step, yhat, sd)`` for steps 0 and on, in the model's units: logarithms where it uses them."""
    ahead = models.where("level is not null").withColumn("step", F.explode(F.sequence(F.lit(0), F.col(steps) - 1)))
    h, damping = F.col("step") + 1, F.col("damping")
    slopes = F.when(damping == 1, h.cast("double")).when(damping > 0, F.try_divide(damping * (1 - F.pow(damping, h)), 1 - damping)).otherwise(0.0)
    season = F.element_at("seasons", (F.pmod(F.col("next_phase") + F.col("step"), F.size("seasons")) + 1).cast("int"))
    sd = F.col("sd") * F.sqrt(1 + F.col("step") * F.col("level_rate") * F.col("level_rate"))
    return ahead.select(*keys, "step", (F.col("level") + slopes * F.col("slope") + season).alias("yhat"), sd.alias("sd"))
