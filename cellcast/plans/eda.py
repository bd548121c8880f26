"""The profiling report of every station, as the profiling service presents it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.operators import profile
from cellcast.operators.series import infer_frequency


def _melt(df: DataFrame, section: str, feature: str | None, metrics: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    feat = F.col(feature) if feature else F.lit(None).cast("string")
    return df.select("site_id", F.lit(section).alias("section"), feat.alias("feature"), F.explode(entries).alias("e")).select(
        "site_id", "section", "feature", "e.metric", "e.value"
    )


def eda_profile(clean_wide: DataFrame) -> DataFrame:
    """Missing values, statistics, frequency, correlations, PCA shares and PACF in one long table.

    Each section is its own distributed job over the clean readings; the union only stacks their
    (small) per-station results. Densities and PCA scores stay in their own tables, since they
    have one row per grid point or reading rather than per station.
    """
    missing = _melt(
        profile.missing_report(clean_wide), "missing", None,
        ["n_rows", "missing_cells", "missing_cells_pct", "rows_with_missing", "rows_with_missing_pct"],
    )
    stats = _melt(
        profile.describe_features(clean_wide), "statistics", "feature",
        ["n", "mean", "std", "variance", "median", "mode", "min", "max", "geo_mean", "skewness", "kurtosis"],
    )
    freq = _melt(infer_frequency(clean_wide.select("site_id", "ts")), "frequency", None, ["n_rows", "modal_gap_us", "share"])
    dcor = profile.distance_correlation(clean_wide).select(
        "site_id", F.lit("distance_correlation").alias("section"), F.col("feature_x").alias("feature"),
        F.concat(F.lit("dcor:"), F.col("feature_y")).alias("metric"), F.col("dcor").alias("value"),
    )
    comps = profile.pca_components(clean_wide)[0].select(
        "site_id", F.lit("pca").alias("section"), F.lit(None).cast("string").alias("feature"),
        F.concat(F.lit("explained:"), F.col("component").cast("string")).alias("metric"), F.col("explained").alias("value"),
    )
    pacf = profile.pacf(clean_wide).select(
        "site_id", F.lit("pacf").alias("section"), "feature",
        F.concat(F.lit("lag:"), F.col("lag").cast("string")).alias("metric"), F.col("pacf").alias("value"),
    )
    return missing.unionByName(stats).unionByName(freq).unionByName(dcor).unionByName(comps).unionByName(pacf)
