"""Reading landed capture files in CSV, whatever their encoding and column order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.schema import FEATURES
from cellcast.sources.readings import null_if_nan

TEXTS = {"site_id": "site_id", "District": "district"}  # name in the files: name in the result


def _refuse(files: DataFrame, reason: str) -> None:
    named = [r[0] for r in files.select("path").limit(5).collect()]
    if named:
        raise ValueError(f"{reason}: {', '.join(named)}")


def read_series_csv(spark: SparkSession, folder: str, time_col: str = "time", max_columns: int = 64) -> DataFrame:
    """One row per record: ``site_id``, ``ts``, ``district`` and the features as doubles.

    A file is in UTF-8 if all its text is valid UTF-8, else in Latin-1. Its first record names its columns, in any
    order; columns of other names are ignored and absent ones are null. Empty cells and NaN become null. Quoted
    cells may hold line breaks, so a file is read by one task. An empty file, or one without a column ``time_col``,
    is an error that names the file.
    """
    # Latin-1 keeps every byte as one character, so the text can be decoded once the file's encoding is known.
    schema = ", ".join(f"c{i} string" for i in range(max_columns))
    raw = spark.read.csv(folder, schema=schema, encoding="ISO-8859-1", multiLine=True, quote='"', escape='"')
    cells = raw.select(F.input_file_name().alias("path"), F.array(*raw.columns).alias("cells"))
    is_header = F.array_contains("cells", time_col) & F.array_contains("cells", "site_id")
    is_utf8 = F.is_valid_utf8(F.encode(F.concat_ws(",", "cells"), "ISO-8859-1").cast("string"))
    # A maximum of arrays would sort all records by file; headers are few.
    files = cells.groupBy("path").agg(
        F.array_max(F.collect_set(F.when(is_header, F.col("cells")))).alias("names"), F.bool_and(is_utf8).alias("utf8")
    )
    files = files.checkpoint()
    listed = spark.createDataFrame([(name,) for name in raw.inputFiles()], "path string")
    _refuse(listed.join(files, "path", "left_anti"), "empty capture files")
    _refuse(files.where("names is null"), f"capture files without a column {time_col!r}")

    # Where a file has each column is looked up here, once for all its records.
    at = {name: f"at{i}" for i, name in enumerate([*TEXTS, time_col, *FEATURES])}
    found = [F.array_position("names", name).cast("int").alias(place) for name, place in at.items()]
    places = files.select("path", "utf8", *found)

    def cell(name: str) -> Column:
        return F.get("cells", F.col(at[name]) - 1)  # an absent column has place 0, which gives null

    def text(name: str) -> Column:
        return F.when(F.col("utf8"), F.encode(cell(name), "ISO-8859-1").cast("string")).otherwise(cell(name))

    def number(name: str) -> Column:
        return null_if_nan(cell(name).try_cast("double"))

    # One row per file meets the records. Spark takes an array for one text and would send the records instead.
    rows = cells.where(~F.coalesce(is_header, F.lit(False))).join(F.broadcast(places), "path")
    (site, site_as), (district, district_as) = TEXTS.items()
    return rows.select(
        text(site).alias(site_as), F.try_to_timestamp(cell(time_col)).alias("ts"), text(district).alias(district_as),
        *[number(f).alias(f) for f in FEATURES],
    )
