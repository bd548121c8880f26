"""Serving-tier monitoring from the request log and pool gauges: latency, outcomes, summaries, gauges.

All window results are plain aggregates keyed by a computed window start (tumbling windows are
aligned to the epoch), so they run identically in batch and in a streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_US = 300_000_000  # five-minute tumbling windows
# Upper bounds (seconds) of the service's cumulative latency histogram, before the +Inf bucket.
LATENCY_BUCKETS = [0.01, 0.05, 0.1, 0.25, 0.5, 1.0, 2.0, 5.0, 10.0, 30.0]
# Outcome label per HTTP status of a predict call; null status is a connection error.
OUTCOMES = {200: "completed", 400: "invalid", 429: "rejected", 500: "error", 504: "timeout"}


def predict_calls(calls: DataFrame) -> DataFrame:
    """Predict calls with repeated log lines (same call_id) counted once."""
    return calls.where(F.col("name") == "/predict").dropDuplicates(["call_id"])


def window_start(ts: Column, width_us: int = WINDOW_US) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / width_us) * width_us)


def outcome(status: Column) -> Column:
    expr = F.when(status.isNull(), "connection_error")
    for code, label in OUTCOMES.items():
        expr = expr.when(status == code, label)
    return expr.otherwise("other")


def outcome_counts(calls: DataFrame) -> DataFrame:
    """Calls per (window_start, outcome) over already de-duplicated predict calls."""
    return calls.groupBy(window_start(F.col("ts")).alias("window_start"), outcome(F.col("status_code")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("calls")
    )


def with_rate(counts: DataFrame, width_us: int = WINDOW_US) -> DataFrame:
    return counts.select(
        "window_start", "outcome", F.col("calls").cast("long"), (F.col("calls") / (width_us / 1e6)).alias("rate")
    )


def outcome_rates(calls: DataFrame) -> DataFrame:
    """Predict calls per second for each outcome in five-minute windows."""
    return with_rate(outcome_counts(predict_calls(calls)))


def _histogram_quantile(q: float, counts: list[Column], total: Column) -> Column:
    """Quantile inside the cumulative histogram, interpolating linearly within the chosen bucket."""
    r = F.lit(q) * total
    expr = F.lit(LATENCY_BUCKETS[-1])  # the +Inf bucket reports the highest finite bound
    for i in reversed(range(len(LATENCY_BUCKETS))):
        lo = F.lit(LATENCY_BUCKETS[i - 1] if i else 0.0)
        hi = F.lit(LATENCY_BUCKETS[i])
        c_prev = counts[i - 1] if i else F.lit(0)
        c = counts[i]
        expr = F.when(c >= r, lo + (hi - lo) * (r - c_prev) / (c - c_prev)).otherwise(expr)
    return expr


def latency_quantiles(calls: DataFrame, quantiles: tuple[float, float] = (0.5, 0.95)) -> DataFrame:
    """Per five-minute window, p50 and p95 predict latency estimated from the cumulative histogram."""
    v = F.col("response_time_ms") / 1000.0
    agg = predict_calls(calls).groupBy(window_start(F.col("ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("calls"),
        *[F.count_if(v <= b).alias(f"__le{i}") for i, b in enumerate(LATENCY_BUCKETS)],
    )
    counts = [F.col(f"__le{i}") for i in range(len(LATENCY_BUCKETS))]
    total = F.col("calls")
    return agg.select(
        "window_start",
        F.col("calls").cast("long"),
        _histogram_quantile(quantiles[0], counts, total).alias("p50_s"),
        _histogram_quantile(quantiles[1], counts, total).alias("p95_s"),
    )


def request_summary(calls: DataFrame) -> DataFrame:
    """Per instance: completed, cached, rejected (queue full / busy), timeouts, errors, waits, latest call."""
    c = predict_calls(calls)
    status = F.col("status_code")
    latest = F.max(F.struct("ts", "call_id", "queue_wait_ms", "response_time_ms"))
    last_err = F.max(F.when(F.col("error").isNotNull(), F.struct("ts", "call_id", "error")))
    out = c.groupBy("instance").agg(
        F.count_if((status == 200) & ~F.coalesce(F.col("cached"), F.lit(False))).alias("completed"),
        F.count_if(F.coalesce(F.col("cached"), F.lit(False))).alias("cached"),
        F.count_if((status == 429) & F.coalesce(F.col("error").contains("queue full"), F.lit(False))).alias("rejected_full"),
        F.count_if((status == 429) & ~F.coalesce(F.col("error").contains("queue full"), F.lit(False))).alias("rejected_busy"),
        F.count_if(status == 504).alias("timeouts"),
        F.count_if((status == 500) | status.isNull()).alias("errors"),
        F.avg("queue_wait_ms").alias("mean_wait_ms"),
        latest.alias("__last"),
        last_err.alias("__err"),
    )
    return out.select(
        "instance",
        *[F.col(x).cast("long") for x in ("completed", "cached", "rejected_full", "rejected_busy", "timeouts", "errors")],
        "mean_wait_ms",
        F.col("__last.queue_wait_ms").alias("last_wait_ms"),
        F.col("__last.response_time_ms").alias("last_duration_ms"),
        F.col("__err.error").alias("last_error"),
    )


def with_time_halo(df: DataFrame, ts: str, before_us: int, block_us: int = 3_600_000_000) -> DataFrame:
    """Copy each row into the next time block too when it lies within ``before_us`` of its end.

    A trailing range window partitioned by (key, block) then sees every row it needs; ``owned``
    marks the rows whose result belongs to that block.
    """
    if before_us >= block_us:
        raise ValueError("block must be longer than the window")
    micros = F.unix_micros(F.col(ts))
    home = F.floor(micros / block_us)
    spill = F.floor((micros + before_us) / block_us)
    return df.withColumn("__block", F.explode(F.array_distinct(F.array(home, spill)))).withColumn(
        "__owned", F.col("__block") == home
    )


def rolling_gauges(gauges: DataFrame, range_us: int = 30_000_000) -> DataFrame:
    """Trailing max and mean of queue length, busy workers and utilisation over [t - range, t]."""
    g = gauges.dropDuplicates(["instance", "sampled_at"])
    util = F.when((F.col("workers").isNull()) | (F.col("workers") == 0), F.lit(None).cast("double")).otherwise(
        F.col("busy_workers") / F.col("workers")
    )
    g = with_time_halo(g.withColumn("util", util), "sampled_at", range_us)
    w = Window.partitionBy("instance", "__block").orderBy(F.unix_micros("sampled_at")).rangeBetween(-range_us, 0)
    out = g.select(
        "instance",
        "sampled_at",
        "__owned",
        F.max("queue_length").over(w).alias("max_queue"),
        F.avg("queue_length").over(w).alias("avg_queue"),
        F.max("busy_workers").over(w).alias("max_busy"),
        F.avg("busy_workers").over(w).alias("avg_busy"),
        F.max("util").over(w).alias("max_util"),
        F.avg("util").over(w).alias("avg_util"),
    )
    return out.where("__owned").drop("__owned")
