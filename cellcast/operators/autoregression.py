"""Autoregressive models of many series, with orders chosen from one matrix of lagged sums per series.

Each task sums the products of values and their lags over one stretch of a series. Least squares for any set of
lags, also of the differenced series, only needs parts of the sum of these matrices, so all orders are compared
without reading the data again, and no task holds a series.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast.operators.groups import apply_to_groups
from cellcast.session import materialize

LAGS = 4
SEASON = 24
STRETCH = 512
STATE = "p int, d int, seasonal int, coefficients array<double>, sd double, recent array<double>, season int"


def lag_set(season: int) -> list[int]:
    """The lags that sums are kept for: one more than can be chosen, for differences."""
    return sorted({*range(1, LAGS + 2), season, season + 1})


def lag_choices(lags: list[int]) -> list[list[int]]:
    """All lags, then fewer and fewer, for series in which few rows have them all."""
    return [lags, lags[: LAGS + 1], lags[:2], []]


def stretches(panel: DataFrame, keys: list[str], step_us: int, reach: int, length: int = STRETCH) -> tuple[DataFrame, DataFrame]:
    """(rows, series): each stretch of a series with the ``reach`` values before it, and one row about each series.

    Places count steps from the series' first value. Null and non-finite values are left out.
    """
    rows = panel.where(F.col("ts").isNotNull() & (F.abs("y") < float("inf"))).select(*keys, "ts", F.col("y").cast("double").alias("y"))
    spans = rows.groupBy(*keys).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_obs"),
        F.avg("y").alias("mean"), F.coalesce(F.nullif(F.stddev_pop("y"), F.lit(0.0)), F.lit(1.0)).alias("spread"),
    )
    spans = materialize(spans, "series-spans")
    place = F.floor((F.unix_micros("ts") - F.unix_micros("first_ts")) / F.lit(step_us))
    placed = rows.join(spans, keys).withColumn("place", place)
    own = F.floor(F.col("place") / length)
    blocks = F.filter(F.array(own, own + 1), lambda b: F.col("place") >= b * length - reach) if reach else F.array(own)
    return placed.withColumn("block", F.explode(blocks)), spans


def lagged_sums(lags: list[int], length: int):
    def add_up(rows: pd.DataFrame) -> list[list]:
        reach, start = max(lags), int(rows["block"].iloc[0]) * length
        values = np.full(reach + length, np.nan)
        values[rows["place"].to_numpy() - start + reach] = (rows["y"] - rows["mean"]) / rows["spread"]
        columns = [np.ones(length), *(values[reach - lag : reach - lag + length] for lag in [0, *lags])]
        full = np.column_stack(columns)
        counts, sums = [], []
        for known in lag_choices(lags):
            part = full[:, : len(known) + 2]
            part = part[~np.isnan(part).any(axis=1)]
            counts.append(len(part))
            sums.append((part.T @ part).ravel())
        return [[counts, sums]]

    return add_up


def choose_order(sums: np.ndarray, n: int, lags: list[int], season: int) -> tuple[int, int, int, np.ndarray, float] | None:
    """(p, d, seasonal, coefficients of a constant and ``lags``, residual deviation) of the least corrected criterion.

    None if no order has enough rows.
    """
    place = {0: 1} | {lag: i + 2 for i, lag in enumerate(lags)}
    unit = np.eye(len(sums))

    def term(lag: int, d: int) -> np.ndarray:
        """The value at ``lag``, or its difference from the one before, as a combination of what was summed."""
        return unit[place[lag]] - (unit[place[lag + 1]] if d else 0)

    best = None
    for d in (0, 1):
        for seasonal in (0, 1):
            for p in range(LAGS + 1):
                chosen = [*range(1, p + 1), *([season] if seasonal and season > p else [])]
                if any(lag + d not in place for lag in [0, *chosen]):
                    continue
                terms = np.array([unit[0], *(term(lag, d) for lag in chosen)])
                target, k = term(0, d), len(terms) + d + 1
                if n <= k + 1:
                    continue
                gram, moment = terms @ sums @ terms.T, terms @ sums @ target
                weights = np.linalg.lstsq(gram, moment, rcond=1e-10)[0]
                error = max(float(target @ sums @ target - weights @ moment) / n, 1e-12)
                criterion = n * np.log(error) + 2 * k + 2 * k * (k + 1) / (n - k - 1)
                if best is None or criterion < best[0] - 1e-9:
                    # back from differences: the value itself is the target plus what was taken from it
                    whole = weights @ terms + (unit[1] - target)
                    best = criterion, p, d, int(seasonal), np.r_[whole[0], whole[2:]], float(np.sqrt(error))
    return best and best[1:]


def fit_autoregression(
    panel: DataFrame, keys: list[str] = ["site_id", "feature"], step_us: int = 3_600_000_000, season: int = SEASON, length: int = STRETCH
) -> DataFrame:
    """One model for each series: ``(keys, status, error, n_obs, last_ts)`` and what forecasts need.

    ``panel`` holds ``(keys, ts, y)`` with at most one value a step; gaps leave out the rows whose lags they hit. A series
    too short for the season's lags is fitted with fewer; one too short for any has status 'failed'. ``recent`` are the last values, oldest first; a missing one is the mean.
    """
    lags = lag_set(season)
    rows, _ = stretches(panel, keys, step_us, max(lags), length)
    add_up = lagged_sums(lags, length)

    def solve(parts: pd.DataFrame) -> list[list]:
        found = ["failed", "too few complete rows", None, None, None, None, None]
        for i, known in enumerate(lag_choices(lags)):
            total = sum(part[i] for part in parts["sums"]).reshape(len(known) + 2, -1)
            best = choose_order(total, int(sum(counts[i] for counts in parts["counts"])), known, season)
            if best:
                p, d, seasonal, weights, sd = best
                found = ["ok", None, p, d, seasonal, np.r_[weights, np.zeros(len(lags) - len(known))], sd]
                break
        return [found]

    numbers = rows.select(*keys, "block", "place", "y", "mean", "spread")
    sums = apply_to_groups(numbers, [*keys, "block"], lambda groups: map(add_up, groups), "counts array<bigint>, sums array<array<double>>")
    solved = "status string, error string, p int, d int, seasonal int, weights array<double>, sd double"
    models = apply_to_groups(sums, keys, lambda groups: map(solve, groups), solved)
    last = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(step_us))
    own = rows.where(F.col("block") == F.floor(F.col("place") / length)).withColumn("back", last - F.col("place"))
    tails = own.where(F.col("back") < max(lags)).groupBy(*keys, "last_ts", "n_obs", "mean", "spread").agg(
        F.map_from_entries(F.collect_set(F.struct("back", "y"))).alias("tail")  # at most as many as there are lags
    )
    recent = F.transform(F.sequence(F.lit(max(lags) - 1), F.lit(0)), lambda back: F.coalesce(F.col("tail")[back.cast("bigint")], F.col("mean")))
    # from centred and scaled values back to the original ones
    slopes = F.slice("weights", 2, len(lags))
    constant = F.col("weights")[0] * F.col("spread") + F.col("mean") * (1 - F.aggregate(slopes, F.lit(0.0), lambda a, b: a + b))
    return tails.join(models, keys).select(
        *keys, "status", "error", "n_obs", "last_ts", "p", "d", "seasonal",
        F.when(F.col("status") == "ok", F.concat(F.array(constant), slopes)).alias("coefficients"),
        (F.col("sd") * F.col("spread")).alias("sd"), recent.alias("recent"), F.lit(season).alias("season"),
    )


def continue_series(rows: pd.DataFrame, steps: int, lags: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """[models, steps] of forecasts and their standard deviations; all models of a batch advance together."""
    weights, reach = np.stack(rows["coefficients"].to_list()), max(lags)
    values = np.concatenate([np.stack(rows["recent"].to_list()), np.zeros((len(rows), steps))], axis=1)
    shocks = np.zeros_like(values)  # what a shock at the first step does to the later ones
    for at in range(reach, reach + steps):
        values[:, at] = weights[:, 0] + sum(weights[:, i + 1] * values[:, at - lag] for i, lag in enumerate(lags))
        shocks[:, at] = sum(weights[:, i + 1] * shocks[:, at - lag] for i, lag in enumerate(lags)) + (at == reach)
    return values[:, reach:], rows["sd"].to_numpy()[:, None] * np.sqrt(np.cumsum(shocks[:, reach:] ** 2, axis=1))


def paths(models: DataFrame, steps: str, keys: list[str]) -> DataFrame:
    """``(keys, step, yhat, sd)`` for steps 0 and on, as many as column ``steps`` says for each model."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for season, same in rows.groupby("season"):
                counts = same[steps].to_numpy()
                values, deviations = continue_series(same, int(counts.max()), lag_set(int(season)))
                wanted = np.arange(values.shape[1]) < counts[:, None]
                owner, step = np.nonzero(wanted)
                out = same[keys].iloc[owner].reset_index(drop=True)
                yield out.assign(step=step.astype(np.int32), yhat=values[wanted], sd=deviations[wanted])

    schema = T.StructType([*(models.schema[k] for k in keys), *T._parse_datatype_string("step int, yhat double, sd double").fields])
    return models.where("coefficients is not null").select(*keys, steps, "coefficients", "sd", "recent", "season").mapInPandas(run, schema)
