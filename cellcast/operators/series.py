"""Series-shaping operators: frequency, resampling, lags, windows, splits, folds and samples.

Every operator takes the clean readings table (one row per ``(site_id, ts)``) and works on all
stations at once. Row-ordered steps go through ``blocks`` so that no task holds a whole station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.calendar import calendar_columns, season_length_expr
from cellcast.operators.blocks import with_chunks, with_positions
from cellcast.schema import FEATURES
from cellcast.session import materialize

JITTER_TOLERANCE_US = 10_000  # gaps within 10 ms of the modal gap count as on-grid
SALT_BUCKETS = 64


def _features(df: DataFrame, features: list[str] | None) -> list[str]:
    return [f for f in (features or FEATURES) if f in df.columns]


# ---------------------------------------------------------------------------------------------
# Sampling frequency


def series_gaps(df: DataFrame, keys: list[str] = ["site_id"], ts: str = "ts") -> DataFrame:
    """One row per (keys, gap_us) with the number of consecutive-row gaps of that size."""
    pos = with_positions(df.select(*keys, ts), keys, ts)
    chunked = with_chunks(pos, before=1)
    w = Window.partitionBy(*keys, "chunk").orderBy("position")
    gaps = chunked.withColumn("gap_us", F.unix_micros(ts) - F.unix_micros(F.lag(ts).over(w)))
    gaps = gaps.where(F.col("owned") & (F.col("position") > 1))
    return gaps.groupBy(*keys, "gap_us").agg(F.count(F.lit(1)).alias("n_gaps"))


def infer_frequency(df: DataFrame, keys: list[str] = ["site_id"], ts: str = "ts") -> DataFrame:
    """Modal sampling step per series and the share of rows on that step.

    share = gaps within 10 ms of the modal gap / rows (rows, not gaps), so 30 evenly spaced rows
    give 29/30. Labels: below 0.75 highly irregular, below 0.98 irregular, else regular.
    Series with one row give no row.
    """
    gaps = series_gaps(df, keys, ts)
    modal = gaps.groupBy(*keys).agg(
        F.max(F.struct(F.col("n_gaps").alias("c"), (-F.col("gap_us")).alias("g"))).alias("m"),
        (F.sum("n_gaps") + 1).alias("n_rows"),
    )
    modal = modal.select(*keys, "n_rows", (-F.col("m.g")).alias("modal_gap_us"))
    near = (
        gaps.join(modal, on=keys)
        .where(F.abs(F.col("gap_us") - F.col("modal_gap_us")) <= JITTER_TOLERANCE_US)
        .groupBy(*keys)
        .agg(F.sum("n_gaps").alias("near"))
    )
    out = modal.join(near, on=keys, how="left")
    share = F.coalesce(F.col("near"), F.lit(0)) / F.col("n_rows")
    label = (
        F.when(share < 0.75, "highly_irregular").when(share < 0.98, "irregular").otherwise("regular")
    )
    return out.select(
        *keys,
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("modal_gap_us").cast("long").alias("modal_gap_us"),
        share.alias("share"),
        label.alias("label"),
    )


def season_length(df: DataFrame, keys: list[str] = ["site_id"], ts: str = "ts") -> DataFrame:
    """Season length per series from its modal step: day, week or 365 days, whichever first exceeds it."""
    freq = infer_frequency(df, keys, ts)
    return freq.select(*keys, "modal_gap_us", season_length_expr(F.col("modal_gap_us")).alias("season_length"))


# ---------------------------------------------------------------------------------------------
# Resampling


def resample(
    df: DataFrame,
    every_us: int = 3_600_000_000,
    keys: list[str] = ["site_id"],
    ts: str = "ts",
    features: list[str] | None = None,
) -> DataFrame:
    """Mean per left-closed bin labelled by its start, anchored at 00:00 UTC of each series' first day.

    Empty bins between the first and last non-empty bin are kept as rows with null features and
    ``n_rows = 0``. When the bin width divides a day, every midnight is a valid anchor, so bins are
    computed from the epoch without looking up each series' first day.
    """
    feats = _features(df, features)
    day_us = 86_400_000_000
    micros = F.unix_micros(F.col(ts))
    if day_us % every_us == 0:
        rows = df.withColumn("__bin", F.floor(micros / every_us) * every_us)
    else:
        anchors = df.groupBy(*keys).agg(
            F.unix_micros(F.date_trunc("day", F.min(ts))).alias("__anchor")
        )
        rows = df.join(anchors, on=keys).withColumn(
            "__bin",
            F.col("__anchor") + F.floor((micros - F.col("__anchor")) / every_us) * every_us,
        )
    binned = rows.groupBy(*keys, "__bin").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(f).alias(f) for f in feats]
    )
    span = binned.groupBy(*keys).agg(F.min("__bin").alias("lo"), F.max("__bin").alias("hi"))
    grid = span.select(
        *keys, F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(every_us).cast("long"))).alias("__bin")
    )
    out = grid.join(binned, on=[*keys, "__bin"], how="left")
    return out.select(
        *keys,
        F.timestamp_micros(F.col("__bin")).alias("bin_start"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        *[F.col(f) for f in feats],
    )


def hourly_site_panel(clean: DataFrame) -> DataFrame:
    """Hourly means per station with empty hours kept, plus calendar columns of the bin start."""
    hourly = resample(clean, 3_600_000_000)
    return hourly.select("*", *calendar_columns(F.col("bin_start")))


# ---------------------------------------------------------------------------------------------
# Lags and windows


def add_lags(
    df: DataFrame,
    n_lags: int = 3,
    step: int = 1,
    keys: list[str] = ["site_id"],
    ts: str = "ts",
    features: list[str] | None = None,
) -> DataFrame:
    """Long table of time-based lags: value of each feature exactly ``n * frequency`` earlier.

    The frequency is each series' modal gap. A lag instant with no row (or a null value) gives null.
    The first ``n_lags`` rows of each series are dropped. The lookup is an equi-join on
    ``(keys, ts)``, which spreads any single hot station across all partitions.
    """
    feats = _features(df, features)
    freq = infer_frequency(df, keys, ts).select(*keys, "modal_gap_us")
    lags = list(range(step, n_lags * step + 1, step))
    pos = with_positions(df.select(*keys, ts), keys, ts).where(F.col("position") > n_lags)
    wanted = pos.join(freq, on=keys).select(
        *keys,
        ts,
        F.explode(F.array(*[F.lit(n) for n in lags])).alias("n"),
        F.col("modal_gap_us"),
    )
    wanted = wanted.withColumn(
        "__lag_ts", F.timestamp_micros(F.unix_micros(F.col(ts)) - F.col("n") * F.col("modal_gap_us"))
    )
    source = df.select(*keys, F.col(ts).alias("__lag_ts"), *feats)
    joined = wanted.join(source, on=[*keys, "__lag_ts"], how="left")
    stacked = joined.select(
        *keys,
        ts,
        "n",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in feats])
        ).alias("kv"),
    )
    return stacked.select(
        *keys,
        ts,
        F.col("kv.feature").alias("feature"),
        F.col("n").cast("int").alias("n"),
        F.concat(F.col("kv.feature"), F.lit("_lag_"), F.col("n").cast("string")).alias("name"),
        F.col("kv.value").alias("value"),
    )


def make_windows(
    df: DataFrame,
    input_len: int = 10,
    output_len: int = 1,
    targets: list[str] = ["down"],
    keys: list[str] = ["site_id"],
    ts: str = "ts",
    features: list[str] | None = None,
) -> DataFrame:
    """Stride-1 training windows: ``x`` = ``input_len`` rows of all features, ``y`` = next target rows.

    A series of n rows gives ``n - input_len - output_len + 1`` windows. Rows are numbered and cut
    into overlapping chunks, so each window is built inside a bounded task.
    """
    feats = _features(df, features)
    reach = input_len + output_len
    pos = with_positions(df, keys, ts, with_count="__n")
    chunked = with_chunks(pos, after=reach - 1)
    w = Window.partitionBy(*keys, "chunk").orderBy("position")
    xs = F.collect_list(F.array(*[F.col(f) for f in feats])).over(w.rowsBetween(0, input_len - 1))
    ys = F.collect_list(F.array(*[F.col(t) for t in targets])).over(
        w.rowsBetween(input_len, reach - 1)
    )
    built = chunked.select(
        *keys,
        F.col(ts).alias("window_start"),
        F.lead(F.col(ts), input_len).over(w).alias("target_start"),
        xs.alias("x"),
        ys.alias("y"),
        "owned",
        "position",
        "__n",
    )
    return built.where(F.col("owned") & (F.col("position") <= F.col("__n") - reach + 1)).select(
        *keys, "window_start", "target_start", "x", "y"
    )


# ---------------------------------------------------------------------------------------------
# Splits and folds


def temporal_split(
    df: DataFrame, train: float = 0.8, keys: list[str] = ["site_id"], ts: str = "ts"
) -> DataFrame:
    """Label each row train or test: the first floor(n*train) rows of a series train.

    A ratio outside (0, 1) becomes 0.8; a cut of at most 1 or at least n becomes max(2, floor(0.8n)).
    Returns the input columns plus ``position`` (1-based) and ``split``.
    """
    if not (0.0 < train < 1.0):
        train = 0.8
    pos = with_positions(df, keys, ts, with_count="__n")
    cut = F.floor(F.col("__n") * F.lit(train))
    cut = F.when((cut <= 1) | (cut >= F.col("__n")), F.greatest(F.lit(2), F.floor(F.col("__n") * 0.8))).otherwise(cut)
    return pos.withColumn("split", F.when(F.col("position") <= cut, "train").otherwise("test")).drop("__n")


def rolling_origin_folds(df: DataFrame, keys: list[str] = ["site_id"], ts: str = "ts") -> DataFrame:
    """Expanding-window folds by rows: horizon h = max(1, n//3), max(1, n//h - 1) folds.

    Fold i has cutoff c_i = n - h - (folds-1-i)*h; rows before it train, the next h rows test.
    Folds whose cutoff is below 1 are skipped; series with fewer than 2 rows give no fold.
    """
    pos = with_positions(df.select(*keys, ts), keys, ts, with_count="__n").where(F.col("__n") >= 2)
    n = F.col("__n")
    h = F.greatest(F.lit(1), F.floor(n / 3))
    folds = F.greatest(F.lit(1), F.floor(n / h) - 1)
    r = F.col("position") - 1
    with_h = pos.select(*keys, ts, r.alias("r"), n.alias("n"), h.alias("h"), folds.alias("folds"))
    exploded = with_h.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("folds") - 1)).alias("fold")
    ).withColumn("cutoff", F.col("n") - F.col("h") - (F.col("folds") - 1 - F.col("fold")) * F.col("h"))
    part = F.when(F.col("r") < F.col("cutoff"), "train").when(
        F.col("r") < F.col("cutoff") + F.col("h"), "test"
    )
    rows = exploded.where((F.col("cutoff") >= 1) & part.isNotNull()).withColumn("part", part)
    # A few instants per series: written, so that Spark can send them to the rows instead of moving the rows.
    cuts = exploded.where((F.col("cutoff") >= 1) & (F.col("r") == F.col("cutoff")))
    cuts = materialize(cuts.select(*keys, "fold", F.col(ts).alias("cutoff_ts")), "fold-cutoffs")
    out = rows.join(cuts, on=[*keys, "fold"])
    return out.select(*keys, F.col("fold").cast("int").alias("fold"), ts, "part", "cutoff_ts")


# ---------------------------------------------------------------------------------------------
# Samples and history filters


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int, salt: Column) -> DataFrame:
    """The first ``n`` rows per key under ``order``, in two rounds so no task holds a whole key.

    Round one keeps the top ``n`` of each (key, salt) slice; round two ranks the at most
    ``n * SALT_BUCKETS`` survivors of each key.
    """
    salted = df.withColumn("__salt", salt)
    first = salted.withColumn(
        "__r", F.row_number().over(Window.partitionBy(*keys, "__salt").orderBy(*order))
    ).where(F.col("__r") <= n)
    second = first.withColumn("__r", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return second.where(F.col("__r") <= n).drop("__r", "__salt")


def sample_head(df: DataFrame, n: int = 100, keys: list[str] = ["site_id"], ts: str = "ts") -> DataFrame:
    """The ``min(n, rows)`` earliest rows of each series; ``n = 0`` keeps all."""
    if n == 0:
        return df
    salt = F.pmod(F.xxhash64(F.col(ts)), F.lit(SALT_BUCKETS))
    return top_n_per_key(df, keys, [F.col(ts)], n, salt)


def sample_random(
    df: DataFrame, n: int = 100, seed: int = 42, keys: list[str] = ["site_id"], ts: str = "ts"
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows per series without replacement, repeatable for a seed.

    Each row gets a seeded hash of its key and time; the ``n`` smallest hashes win, so every row
    of a series is equally likely and the same seed and input give the same rows.
    """
    score = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col(ts))
    salt = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(ts)), F.lit(SALT_BUCKETS))
    picked = top_n_per_key(df.withColumn("__score", score), keys, [F.col("__score"), F.col(ts)], n, salt)
    return picked.drop("__score").orderBy(*keys, ts)


def filter_min_history(
    df: DataFrame, input_len: int = 10, output_len: int = 1, keys: list[str] = ["site_id"]
) -> DataFrame:
    """Rows of series with at least ``input_len + output_len`` rows, with the series row count."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(
        F.col("n_rows") >= input_len + output_len
    )
    return df.join(counts, on=keys)
