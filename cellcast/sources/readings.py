"""Landed station readings: the one trustworthy series table everything else builds on.

Capture files land with repeats, late re-measurements, NaN markers and dirty district names.
``clean_readings`` turns them into one row per (site_id, ts). The choice of the surviving row is a
plain ``groupBy(site_id, ts)`` with ``max(struct(...))``: the aggregate is partial on the map side,
and because the key includes the timestamp, even a station holding a third of all rows spreads
over every shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cellcast.schema import FEATURES

CLEAN_COLUMNS = ["site_id", "ts", "district", *FEATURES, "source_file", "ingested_at"]


def null_if_nan(c: Column | str) -> Column:
    """NaN becomes null; other values pass unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def normalize_district(c: Column | str) -> Column:
    """Trim surrounding white space (Unicode classes), upper-case, blank as null."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed == "", F.lit(None)).otherwise(F.upper(trimmed))


def clean_readings(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One row per (site_id, ts) with NaN as null and the latest re-measurement kept.

    Among rows sharing (site_id, ts) the winner has the latest ``ingested_at``, then the greatest
    ``source_file``, then the greatest tuple of the eleven features with null lowest. Exact repeats
    therefore collapse. When an ``Observation`` is given, it receives ``raw_rows`` and
    ``clean_rows`` once the result is computed, so callers can report rows dropped as repeats.
    """
    landed = raw.select(
        "site_id",
        "ts",
        "district",
        "source_file",
        "ingested_at",
        *[null_if_nan(f).alias(f) for f in FEATURES],
    )
    if observation is not None:
        landed = landed.observe(observation, F.count(F.lit(1)).alias("raw_rows"))
    # Struct comparison is field by field with nulls lowest, which is exactly the tie rule.
    winner = F.max(F.struct("ingested_at", "source_file", *FEATURES, "district")).alias("w")
    kept = landed.groupBy("site_id", "ts").agg(winner)
    return kept.select(
        "site_id",
        "ts",
        normalize_district("w.district").alias("district"),
        *[F.col(f"w.{f}").alias(f) for f in FEATURES],
        F.col("w.source_file").alias("source_file"),
        F.col("w.ingested_at").alias("ingested_at"),
    )


def clean_readings_report(raw: DataFrame) -> tuple[DataFrame, Observation]:
    """``clean_readings`` plus an observation that counts raw rows; compare with the clean count."""
    obs = Observation("clean_readings")
    return clean_readings(raw, obs), obs


def write_clean_readings(raw: DataFrame, path: str) -> dict:
    """Materialise the clean table and report how many landed rows were dropped as repeats."""
    clean, obs = clean_readings_report(raw)
    out_obs = Observation("clean_written")
    counted = clean.observe(out_obs, F.count(F.lit(1)).alias("clean_rows"))
    counted.write.mode("overwrite").parquet(path)
    raw_rows = obs.get["raw_rows"]
    clean_rows = out_obs.get["clean_rows"]
    return {"raw_rows": raw_rows, "clean_rows": clean_rows, "dropped_repeats": raw_rows - clean_rows}
