"""Per-station cleaning and scaling: imputation, clipping, constants, scalers and their inverse.

Statistics are fitted with one ``groupBy(site_id)`` over the wide table (all features in one
aggregate, partial on the map side) and applied by joining that one-row-per-station table back.
The join is on the station key only; adaptive execution broadcasts the small statistics side when
its measured size allows and otherwise splits a hot station's partition.
A fitted scaler is a plain table ``(site_id, feature, method, center, scale)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.operators.quantiles import exact_quantiles_wide
from cellcast.schema import FEATURES
from cellcast.session import materialize

SCALERS = ("standard", "minmax", "robust", "maxabs")


def _features(df: DataFrame, features: list[str] | None) -> list[str]:
    return [f for f in (features or FEATURES) if f in df.columns]


def _apply(df: DataFrame, stats: DataFrame, keys: list[str], exprs: dict[str, Column]) -> DataFrame:
    joined = df.join(stats, on=keys, how="left")
    cols = [exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns]
    return joined.select(*cols)


def impute_mean(df: DataFrame, keys: list[str] = ["site_id"], features: list[str] | None = None) -> DataFrame:
    """Null feature values become the station's mean of that feature; all-null features stay null."""
    feats = _features(df, features)
    stats = df.groupBy(*keys).agg(*[F.avg(f).alias(f"__mean_{f}") for f in feats])
    return _apply(df, stats, keys, {f: F.coalesce(F.col(f), F.col(f"__mean_{f}")) for f in feats})


def _clamp(x: Column, lo: Column, hi: Column) -> Column:
    """min(max(x, lo), hi) that keeps null values null."""
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, lo), hi))


def fit_quantiles(
    df: DataFrame, probs: list[float], keys: list[str] = ["site_id"], features: list[str] | None = None, stored: bool = False
) -> DataFrame:
    """Per station, the linear-interpolated quantiles of each feature (position q*(n-1)).

    Columns ``__q_<f>`` hold arrays in the order of ``probs``. The features are written once, since the
    selection reads them several times, unless ``df`` is a ``stored`` table already.
    """
    feats = _features(df, features)
    rows = df if stored else materialize(df.select(*keys, *feats), "quantile-input")
    return exact_quantiles_wide(rows, keys, feats, probs)


def clip_iqr(
    df: DataFrame, factor: float = 1.5, keys: list[str] = ["site_id"], features: list[str] | None = None
) -> DataFrame:
    """Clamp each value to the station's Tukey fences [Q1 - f*IQR, Q3 + f*IQR]; nulls stay null.

    The rows are written once, for finding the quartiles and for clamping. So are the fences: Spark then knows their
    size and need not shuffle the rows to join them.
    """
    feats = _features(df, features)
    df = materialize(df, "clip-input")
    q = fit_quantiles(df, [0.25, 0.75], keys, feats, stored=True)
    fences = []
    for f in feats:
        q1, q3 = F.col(f"__q_{f}")[0], F.col(f"__q_{f}")[1]
        reach = F.lit(factor) * (q3 - q1)
        fences += [(q1 - reach).alias(f"__lo_{f}"), (q3 + reach).alias(f"__hi_{f}")]
    exprs = {f: _clamp(F.col(f), F.col(f"__lo_{f}"), F.col(f"__hi_{f}")) for f in feats}
    return _apply(df, materialize(q.select(*keys, *fences), "fences"), keys, exprs)


def clip_percentile(
    df: DataFrame, factor: float = 0.05, keys: list[str] = ["site_id"], features: list[str] | None = None
) -> DataFrame:
    """Clamp each value to the station's f and 1-f quantiles; f must lie in [0, 0.5]."""
    if not (0.0 <= factor <= 0.5) or math.isnan(factor):
        raise ValueError(f"percentile clipping needs 0 <= f <= 0.5, got {factor}")
    feats = _features(df, features)
    q = fit_quantiles(df, [factor, 1.0 - factor], keys, feats)
    exprs = {f: _clamp(F.col(f), F.col(f"__q_{f}")[0], F.col(f"__q_{f}")[1]) for f in feats}
    return _apply(df, q, keys, exprs)


def add_constant(df: DataFrame, value: float = 1.0, features: list[str] | None = None) -> DataFrame:
    """Add a constant to every feature value; nulls stay null."""
    feats = _features(df, features)
    return df.withColumns({f: F.col(f) + F.lit(float(value)) for f in feats})


# ---------------------------------------------------------------------------------------------
# Scalers


def _scale_stats(method: str, f: str) -> list[Column]:
    x = F.col(f)
    if method == "standard":
        return [F.avg(x).alias(f"__c_{f}"), F.stddev_pop(x).alias(f"__s_{f}")]
    if method == "minmax":
        return [F.min(x).alias(f"__c_{f}"), (F.max(x) - F.min(x)).alias(f"__s_{f}")]
    if method == "robust":
        q = F.col(f"__q_{f}")
        return [F.first(q[1]).alias(f"__c_{f}"), F.first(q[2] - q[0]).alias(f"__s_{f}")]
    if method == "maxabs":
        return [F.lit(0.0).alias(f"__c_{f}"), F.max(F.abs(x)).alias(f"__s_{f}")]
    raise ValueError(f"unknown scaling method {method!r}; expected one of {SCALERS}")


def fit_scaler(
    df: DataFrame, method: str = "minmax", keys: list[str] = ["site_id"], features: list[str] | None = None
) -> DataFrame:
    """Fit a scaler per station and feature: rows ``(keys, feature, method, center, scale)``.

    A scale of 0 or null becomes 1, so constant features pass through shifted only.
    """
    feats = _features(df, features)
    if method == "robust":
        # Quantiles come from fit_quantiles, then one row per station is reduced.
        df = fit_quantiles(df, [0.25, 0.5, 0.75], keys, feats)
    wide = df.groupBy(*keys).agg(*[c for f in feats for c in _scale_stats(method, f)])
    entries = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.col(f"__c_{f}").alias("center"), F.col(f"__s_{f}").alias("scale"))
            for f in feats
        ]
    )
    long = wide.select(*keys, F.explode(entries).alias("e"))
    scale = F.col("e.scale")
    return long.select(
        *keys,
        F.col("e.feature").alias("feature"),
        F.lit(method).alias("method"),
        F.col("e.center").cast("double").alias("center"),
        F.when(scale.isNull() | (scale == 0), F.lit(1.0)).otherwise(scale).cast("double").alias("scale"),
    )


def _scaler_wide(scaler: DataFrame, keys: list[str], feats: list[str]) -> DataFrame:
    """One row per station with ``__c_<f>`` and ``__s_<f>`` columns."""
    return scaler.groupBy(*keys).agg(
        *[
            c
            for f in feats
            for c in (
                F.max(F.when(F.col("feature") == f, F.col("center"))).alias(f"__c_{f}"),
                F.max(F.when(F.col("feature") == f, F.col("scale"))).alias(f"__s_{f}"),
            )
        ]
    )


def transform_scaler(
    df: DataFrame, scaler: DataFrame, keys: list[str] = ["site_id"], features: list[str] | None = None
) -> DataFrame:
    """(x - center) / scale with a fitted scaler table; features without a scaler pass through."""
    feats = _features(df, features)
    wide = _scaler_wide(scaler, keys, feats)
    exprs = {
        f: F.when(F.col(f"__s_{f}").isNull(), F.col(f)).otherwise((F.col(f) - F.col(f"__c_{f}")) / F.col(f"__s_{f}"))
        for f in feats
    }
    return _apply(df, wide, keys, exprs)


def scale(
    df: DataFrame, method: str = "minmax", keys: list[str] = ["site_id"], features: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Fit a per-station scaler on ``df`` and apply it; returns (scaled rows, scaler table)."""
    scaler = fit_scaler(df, method, keys, features)
    return transform_scaler(df, scaler, keys, features), scaler


def scale_standard(df: DataFrame, keys: list[str] = ["site_id"]) -> tuple[DataFrame, DataFrame]:
    """(x - mean) / population stddev per station and feature."""
    return scale(df, "standard", keys)


def scale_minmax(df: DataFrame, keys: list[str] = ["site_id"]) -> tuple[DataFrame, DataFrame]:
    """(x - min) / (max - min) per station and feature, unclamped."""
    return scale(df, "minmax", keys)


def scale_robust(df: DataFrame, keys: list[str] = ["site_id"]) -> tuple[DataFrame, DataFrame]:
    """(x - median) / (Q3 - Q1) per station and feature."""
    return scale(df, "robust", keys)


def scale_maxabs(df: DataFrame, keys: list[str] = ["site_id"]) -> tuple[DataFrame, DataFrame]:
    """x / max(|x|) per station and feature."""
    return scale(df, "maxabs", keys)


def inverse_scale_long(
    df: DataFrame,
    scaler: DataFrame,
    value_cols: list[str],
    keys: list[str] = ["site_id"],
    feature: str = "feature",
) -> DataFrame:
    """Return long-format values (one feature per row) to original units: x*scale + center.

    Rows whose (keys, feature) has no scaler, or one fitted on no value, pass through unchanged; NaN stays NaN.
    """
    s = scaler.select(*keys, F.col("feature").alias(feature), F.col("center").alias("__c"), F.col("scale").alias("__s"))
    joined = df.join(s, on=[*keys, feature], how="left")
    exprs = {
        c: F.when(F.col("__c").isNull(), F.col(c)).otherwise(F.col(c) * F.col("__s") + F.col("__c")) for c in value_cols
    }
    return joined.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def drop_sparse(
    df: DataFrame,
    threshold: float = 0.33,
    drop_rows: bool = True,
    keys: list[str] = ["site_id"],
    ts: str = "ts",
    features: list[str] | None = None,
) -> DataFrame:
    """Long table after dropping sparse rows (optional) and then features null throughout a station.

    With ``drop_rows``, a row needs at least ceil(k*(1-threshold)) of its k features present.
    """
    feats = _features(df, features)
    rows = df
    if drop_rows:
        need = math.ceil(len(feats) * (1.0 - threshold))
        present = sum((F.col(f).isNotNull().cast("int") for f in feats), F.lit(0))
        rows = rows.where(present >= need)
    flags = rows.groupBy(*keys).agg(*[(F.count(f) > 0).alias(f"__has_{f}") for f in feats])
    entries = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), F.col(f"__has_{f}").alias("keep"))
            for f in feats
        ]
    )
    kept = F.filter(entries, lambda e: e["keep"])
    long = rows.join(flags, on=keys).select(*keys, ts, F.explode(kept).alias("kv"))
    return long.select(*keys, ts, F.col("kv.feature").alias("feature"), F.col("kv.value").alias("value"))
