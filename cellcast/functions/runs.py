"""Column expressions over training runs: model types, recipe hashes and the ranking score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellcast.schema import DEFAULT_CONFIG_HASH

# Weights of the ranking score over test metrics: 0.5*rmse + 0.3*mae + 0.2*mse (lower is better).
SCORE_WEIGHTS = {"rmse": 0.5, "mae": 0.3, "mse": 0.2}

# Model types a run may carry, in the order they are matched against experiment names and
# parameter prefixes.
KNOWN_MODEL_TYPES = [
    "PROPHET",
    "AUTOARIMA",
    "AUTOETS",
    "AUTOTHETA",
    "AUTOMFLES",
    "AUTOTBATS",
    "GRU",
    "LSTM",
    "TCN",
    "TETS",
]
STATISTICAL_MODEL_TYPES = ["PROPHET", "AUTOARIMA", "AUTOETS", "AUTOTHETA", "AUTOMFLES", "AUTOTBATS"]


def weighted_score(rmse: Column, mae: Column, mse: Column) -> Column:
    """0.5*rmse + 0.3*mae + 0.2*mse; null when any metric is null."""
    return (
        F.lit(SCORE_WEIGHTS["rmse"]) * rmse
        + F.lit(SCORE_WEIGHTS["mae"]) * mae
        + F.lit(SCORE_WEIGHTS["mse"]) * mse
    )


def model_type(c: Column | str = "model_type") -> Column:
    """Canonical model type: trimmed and upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def config_hash(c: Column | str = "config_hash") -> Column:
    """Recipe hash with a missing value as the default recipe."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(DEFAULT_CONFIG_HASH))


def score_weights_map() -> Column:
    return F.create_map(*[x for k, v in SCORE_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
