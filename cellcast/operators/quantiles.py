"""Exact quantiles per group without holding any group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer. Here the two order
statistics around ``q * (n - 1)`` are selected instead, in three aggregates whatever the size of a group:

1. a quantile sketch per group proposes a split point just below and just above each wanted quantile;
2. rows are counted between the split points, which tells exactly where each wanted rank lies;
3. only the values there, about 4 in ``ACCURACY`` of a group, are counted one by one.

The sketch only balances the work: the counts decide, so the result is exact however coarse the sketch is. The split
points and wanted ranks are written as small tables, which lets Spark join them without shuffling the values.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.session import materialize
from cellcast.sources.readings import null_if_nan

ACCURACY = 10_000


def exact_quantiles(values: DataFrame, keys: list[str], value: str, probs: list[float], every_group: bool = False) -> DataFrame:
    """Linear-interpolated quantiles of ``value`` per group: rows (keys, q, quantile, n).

    Nulls and NaN are ignored. Groups without values give no rows, or one row of nulls with ``every_group``.
    ``values`` is read three times, so callers write it first when it is costly to compute.
    """
    vals = values.select(*keys, null_if_nan(F.col(value).cast("double")).alias("__x"))
    if not every_group:
        vals = vals.where("__x is not null")
    near = sorted({min(1.0, max(0.0, p + side * 2.0 / ACCURACY)) for p in probs for side in (-1, 1)})
    splits = vals.groupBy(*keys).agg(F.percentile_approx("__x", near, ACCURACY).alias("__splits"))
    splits = materialize(splits, "quantile-splits")
    passed = [(F.col("__x") > F.col("__splits")[i]).cast("int") for i in range(len(near))]
    placed = vals.where("__x is not null").join(splits, keys).select(*keys, "__x", reduce(add, passed).alias("__part"))

    upto = Window.partitionBy(*keys).orderBy("__part")
    parts = placed.groupBy(*keys, "__part").agg(F.count(F.lit(1)).alias("__c"))
    parts = parts.select(
        *keys, "__part", (F.sum("__c").over(upto) - F.col("__c")).alias("__before"), F.sum("__c").over(upto).alias("__upto"),
        F.sum("__c").over(Window.partitionBy(*keys)).alias("n"),
    )
    position = F.col("q") * (F.col("n") - 1)
    wanted = parts.select("*", F.explode(F.array(*[F.lit(float(p)) for p in sorted(set(probs))])).alias("q"))
    wanted = wanted.select("*", F.explode(F.array_distinct(F.array(F.floor(position), F.ceil(position)))).alias("__rank"))
    wanted = wanted.where((F.col("__before") <= F.col("__rank")) & (F.col("__rank") < F.col("__upto")))
    wanted = materialize(wanted, "quantile-ranks")

    inside = placed.join(wanted.select(*keys, "__part").distinct(), [*keys, "__part"], "left_semi")
    counts = inside.groupBy(*keys, "__part", "__x").agg(F.count(F.lit(1)).alias("__c"))
    upto = Window.partitionBy(*keys, "__part").orderBy("__x")
    counts = counts.select(*keys, "__part", "__x", "__c", F.sum("__c").over(upto).alias("__last"))
    offset = F.col("__rank") - F.col("__before")
    found = wanted.join(counts, [*keys, "__part"]).where(
        (offset < F.col("__last")) & (offset >= F.col("__last") - F.col("__c"))
    )
    low, high = F.min("__x"), F.max("__x")
    share = F.first(position - F.floor(position))
    quantiles = found.groupBy(*keys, "q").agg((low + share * (high - low)).alias("quantile"), F.first("n").alias("n"))
    return splits.select(*keys).join(quantiles, keys, "left") if every_group else quantiles


def exact_quantiles_wide(df: DataFrame, keys: list[str], features: list[str], probs: list[float]) -> DataFrame:
    """Quantiles of several columns per group as one row per group with an array column per feature.

    Column ``__q_<f>`` holds the quantiles in the order of ``probs`` (null when a feature has no values).
    """
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
    long = df.select(*keys, F.inline(entries))
    q = exact_quantiles(long, [*keys, "feature"], "x", probs, every_group=True)

    def of(feature: str, p: float):
        return F.max(F.when((F.col("feature") == feature) & (F.col("q") == float(p)), F.col("quantile")))

    pivoted = q.groupBy(*keys).agg(*[F.array(*[of(f, p) for p in probs]).alias(f"__q_{f}") for f in features])
    return pivoted.select(*keys, *[F.when(F.col(f"__q_{f}")[0].isNotNull(), F.col(f"__q_{f}")).alias(f"__q_{f}") for f in features])
