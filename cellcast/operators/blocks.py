"""Row positions and row-ordered windows over series of any length.

A window partitioned by the series key alone runs each series in one task; a station holding a
third of all rows would then hold a third of the job. These helpers number rows and evaluate
row-ordered windows without ever partitioning by the bare series key:

* ``with_positions`` counts rows per (key, time block) with a partial aggregate, turns the counts
  into per-block offsets with a window over the small block table, and numbers rows inside each
  block. The result is the exact 1-based row number within the series, computed in tasks bounded
  by the block size.
* ``with_chunks`` copies each numbered row into the fixed-size row chunks that need it (its own,
  plus neighbours within ``before``/``after`` rows), so that a window partitioned by
  (key, chunk) sees every row a lag or lead of that reach needs. Rows marked ``owned`` are the
  ones whose window result is exact; the copies only serve as context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_US = 3_600_000_000  # one hour of event time per numbering block
DEFAULT_CHUNK_ROWS = 200_000  # rows per window chunk


def with_positions(
    df: DataFrame,
    keys: list[str],
    ts: str = "ts",
    position: str = "position",
    block_us: int = DEFAULT_BLOCK_US,
    with_count: str | None = None,
) -> DataFrame:
    """Add the 1-based row number of each row within its series, ordered by ``ts``.

    ``(keys, ts)`` must be unique. With ``with_count``, also adds the series row count under that
    name (carried through the small block table, so no join on the bare key is needed).
    """
    blk = "__blk"
    rows = df.withColumn(blk, F.floor(F.unix_micros(F.col(ts)) / F.lit(block_us)))
    counts = rows.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("__blkn"))
    series = Window.partitionBy(*keys).orderBy(blk)
    offsets = counts.withColumn(
        "__off", F.coalesce(F.sum("__blkn").over(series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    if with_count:
        offsets = offsets.withColumn(with_count, F.sum("__blkn").over(Window.partitionBy(*keys)))
    offsets = offsets.drop("__blkn")
    joined = rows.join(offsets, on=[*keys, blk], how="inner")
    inside = Window.partitionBy(*keys, blk).orderBy(F.col(ts))
    return joined.withColumn(position, F.col("__off") + F.row_number().over(inside)).drop(blk, "__off")


def with_chunks(
    df: DataFrame,
    position: str = "position",
    before: int = 0,
    after: int = 0,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    chunk: str = "chunk",
    owned: str = "owned",
) -> DataFrame:
    """Replicate rows into every chunk whose owned rows may look ``before`` rows back or ``after`` ahead."""
    if before + after >= chunk_rows:
        raise ValueError("chunk_rows must exceed the window reach")
    p0 = F.col(position) - 1
    first = F.floor((p0 - F.lit(after)) / F.lit(chunk_rows))
    last = F.floor((p0 + F.lit(before)) / F.lit(chunk_rows))
    home = F.floor(p0 / F.lit(chunk_rows))
    return df.withColumn(chunk, F.explode(F.sequence(first, last))).withColumn(owned, F.col(chunk) == home)


def previous_value_window(keys: list[str], chunk: str = "chunk", position: str = "position") -> Window:
    """Window for lags/leads over chunked rows."""
    return Window.partitionBy(*keys, chunk).orderBy(position)
