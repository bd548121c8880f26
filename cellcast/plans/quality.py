"""Data-quality report of landed readings per station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.operators.profile import missing_report
from cellcast.operators.series import infer_frequency
from cellcast.schema import CELL_READINGS, FEATURES
from cellcast.session import materialize
from cellcast.sources.readings import clean_readings

LATE_AFTER_US = 3_600_000_000  # a row landing more than an hour after its timestamp is late


def readings_quality_report(raw: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Per station: raw rows, exact repeats, conflicting instants, late rows and the clean series' shape.

    Repeats are counted over all landed columns with NaN equal to NaN (Spark groups NaN keys
    together). Every count is an aggregate on (station, ...) keys, so no step holds a station whole.
    """
    wide = (clean if clean is not None else clean_readings(raw)).select("site_id", "ts", *FEATURES)
    wide = materialize(wide, "clean-readings")
    late = F.unix_micros("ingested_at") - F.unix_micros("ts") > LATE_AFTER_US
    distinct_rows = raw.groupBy(*[f.name for f in CELL_READINGS.fields]).agg(F.count(F.lit(1)).alias("copies"))
    instants = distinct_rows.groupBy("site_id", "ts").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"), F.sum(F.when(late, F.col("copies"))).alias("late")
    )
    landed = instants.groupBy("site_id").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum("versions").alias("distinct_rows"),
        F.count_if(F.col("versions") > 1).alias("conflicting_instants"),
        F.sum("late").alias("late_rows"),
    )
    missing = missing_report(wide).select("site_id", F.col("n_rows").alias("clean_rows"), "missing_cells_pct")
    span = wide.groupBy("site_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    freq = infer_frequency(wide.select("site_id", "ts")).select("site_id", "modal_gap_us", "label")
    out = landed.join(missing, "site_id", "left").join(span, "site_id", "left").join(freq, "site_id", "left")
    return out.select(
        "site_id",
        F.col("raw_rows").cast("long"),
        (F.col("raw_rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.coalesce(F.col("conflicting_instants"), F.lit(0)).cast("long").alias("conflicting_instants"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce(F.col("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
        "missing_cells_pct",
        "modal_gap_us",
        "label",
        "first_ts",
        "last_ts",
    )
