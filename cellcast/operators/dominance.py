"""Exact sums of absolute differences over groups of any size.

Distance correlation needs, per group of rows, the row sums ``a_i = sum_j |x_i - x_j|`` and the
cross sum ``S = sum_ij |x_i - x_j| |y_i - y_j|``. A group that fits in one task gets both from
sorted prefix sums (``operators/dcor.py``). A larger group is cut into value buckets and the sums
are assembled from bucket aggregates plus the same sums inside buckets:

* Buckets come from a fine equal-width histogram (65,536 bins between the group's min and max)
  whose cumulative counts are cut into runs of about ``target`` rows, at most 1,024 buckets per
  group. Buckets are monotone in the value. A fine bin that crosses the end of a run is a bucket
  of its own, so a group always splits into at least two buckets and every bucket is either
  under the target or one fine bin, which spans 1/65,536 of the group's range and is cut again
  at the next level. A
  bucket holding a single value adds nothing inside itself and is never gathered.
* Row sums: pairs across buckets follow from per-bucket counts and sums (a window over at most
  1,024 bucket rows per group); pairs inside a bucket are the next level's groups.
* Cross sums: with x buckets ``k`` and y buckets ``c``, a pair in different ``k`` and different
  ``c`` has known signs, so those pairs sum from per-cell ``(k, c)`` counts and sums by 2-D prefix
  sums over at most 1,024 x 1,024 cells. Pairs sharing ``k`` or ``c`` are counted by inclusion and
  exclusion: groups ``(k)`` plus groups ``(c)`` minus groups ``(k, c)``, each the next level.

Every level is a few partial aggregates and equi-joins; the driver only loops over levels (one
for groups up to ~500 x ``max_rows`` rows, one more per further factor of ~500).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast.operators.dcor import _cross_sum
from cellcast.session import materialize

FINE_BINS = 1 << 16
MAX_BUCKETS = 1024


def _buckets(df: DataFrame, keys: list[str], value: str, lo: str, hi: str, n: str, target: int, out: str) -> DataFrame:
    """Add ``out``: a bucket index in [0, MAX_BUCKETS) that is monotone in ``value`` per group."""
    span = F.col(hi) - F.col(lo)
    fine = F.least(F.floor((F.col(value) - F.col(lo)) / span * F.lit(FINE_BINS)).cast("int"), F.lit(FINE_BINS - 1))
    df = df.withColumn("__fine", fine)
    hist = df.groupBy(*keys, "__fine").agg(F.count(F.lit(1)).alias("__cnt"), F.first(n).alias("__gn"))
    before = F.coalesce(
        F.sum("__cnt").over(Window.partitionBy(*keys).orderBy("__fine").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    size = F.greatest(F.lit(int(target)), F.ceil(F.col("__gn") / F.lit(MAX_BUCKETS // 2)))
    after = before + F.col("__cnt")
    # A fine bin that reaches past a multiple of ``size`` gets a bucket to itself; the others
    # share one with the neighbours in the same run of ``size`` rows. The index never falls
    # along the value and is below MAX_BUCKETS.
    index = F.floor(before / size) + F.floor(after / size)
    mapping = hist.select(*keys, "__fine", index.cast("int").alias(out))
    return df.join(mapping, [*keys, "__fine"]).drop("__fine")


def _level_stats(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in cols:
        aggs += [F.min(c).alias(f"__lo_{c}"), F.max(c).alias(f"__hi_{c}")]
    # Written, so that Spark knows its size and need not shuffle the rows to join it.
    return materialize(df.groupBy(*keys).agg(*aggs), "level-sizes")


def _leaf_rows(keys: list[str], value: str) -> Column:
    """sum_j |v_i - v_j| within a group, from its running sums in the order of the value."""
    order, group, v = Window.partitionBy(*keys).orderBy(value), Window.partitionBy(*keys), F.col(value)
    upto = F.sum(v).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n_upto = F.row_number().over(order)
    return v * (2 * n_upto - F.count(v).over(group)) - 2 * upto + F.sum(v).over(group)


def row_sums(df: DataFrame, keys: list[str], value: str, out: str, max_rows: int) -> DataFrame:
    """``df`` with ``out`` = sum over the rows of the same ``keys`` group of ``|value_i - value_j|``.

    ``value`` must be non-null. Groups of at most ``max_rows`` rows are summed in one sorted window;
    larger ones are bucketed as described in the module docstring.
    """
    columns = [c for c in df.columns if c != out]
    work = df.select(*columns, F.lit(0.0).alias(out))
    keys = list(keys)
    done: list[DataFrame] = []
    level = 0
    while True:
        stats = _level_stats(work, keys, [value])
        lo, hi = F.col(f"__lo_{value}"), F.col(f"__hi_{value}")
        joined = work.join(stats, keys)
        varies = hi > lo
        big = varies & (F.col("__n") > max_rows)
        done.append(joined.where(~varies).select(*columns, out))
        small = joined.where(varies & ~big)
        done.append(small.select(*columns, (F.col(out) + _leaf_rows(keys, value)).alias(out)))
        if stats.where((F.col(f"__hi_{value}") > F.col(f"__lo_{value}")) & (F.col("__n") > max_rows)).limit(1).count() == 0:
            break
        bcol = f"__rb{level}"
        large = _buckets(joined.where(big), keys, value, f"__lo_{value}", f"__hi_{value}", "__n", max(1, max_rows // 2), bcol)
        per = large.groupBy(*keys, bcol).agg(F.count(F.lit(1)).alias("__c"), F.sum(value).alias("__s"))
        earlier = Window.partitionBy(*keys).orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
        group = Window.partitionBy(*keys)
        per = per.select(
            *keys, bcol, "__c", "__s",
            F.coalesce(F.sum("__c").over(earlier), F.lit(0)).alias("__cb"),
            F.coalesce(F.sum("__s").over(earlier), F.lit(0.0)).alias("__sb"),
            F.sum("__c").over(group).alias("__ct"),
            F.sum("__s").over(group).alias("__st"),
        )
        v = F.col(value)
        cross = (
            v * F.col("__cb") - F.col("__sb")
            + (F.col("__st") - F.col("__sb") - F.col("__s"))
            - v * (F.col("__ct") - F.col("__cb") - F.col("__c"))
        )
        large = large.join(per, [*keys, bcol]).select(*columns, bcol, (F.col(out) + cross).alias(out))
        work = materialize(large, f"row-sums-{level}")
        keys.append(bcol)
        columns.append(bcol)
        level += 1
    original = [c for c in df.columns if c != out]
    result = done[0].select(*original, out)
    for part in done[1:]:
        result = result.unionByName(part.select(*original, out))
    return result


def between_cells(root: list[str]):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        """Pairs of one group in different x and different y buckets, from the cell sums."""
        k = np.unique(pdf["__bk"].to_numpy(), return_inverse=True)[1]
        c = np.unique(pdf["__bc"].to_numpy(), return_inverse=True)[1]
        grid = np.zeros((4, k.max() + 1, c.max() + 1))
        for i, name in enumerate(["__cn", "__cx", "__cy", "__cxy"]):
            np.add.at(grid[i], (k, c), pdf[name].to_numpy(dtype=np.float64))
        lower_k = np.cumsum(grid, axis=1) - grid  # cells with smaller k, same c
        lower_both = np.cumsum(lower_k, axis=2) - lower_k  # smaller k and smaller c
        lower_k_higher_c = lower_k.sum(axis=2, keepdims=True) - lower_both - lower_k

        def paired(o: np.ndarray) -> float:
            n, sx, sy, sxy = grid
            return float(np.sum(o[0] * sxy - sx * o[2] - sy * o[1] + n * o[3]))

        total = 2.0 * (paired(lower_both) - paired(lower_k_higher_c)) * float(pdf["__sgn"].iloc[0])
        row = {r: [pdf[r].iloc[0]] for r in root}
        row["cross"] = [total]
        return pd.DataFrame(row)

    return fn


def _exact_cross(root: list[str]):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        total = _cross_sum(pdf["__x"].to_numpy(dtype=np.float64), pdf["__y"].to_numpy(dtype=np.float64))
        row = {r: [pdf[r].iloc[0]] for r in root}
        row["cross"] = [total * float(pdf["__sgn"].iloc[0])]
        return pd.DataFrame(row)

    return fn


def cross_sums(df: DataFrame, keys: list[str], x: str, y: str, max_rows: int) -> DataFrame:
    """Per ``keys`` group, ``cross`` = sum over ordered pairs of ``|x_i - x_j| * |y_i - y_j|``.

    ``x`` and ``y`` must be non-null. Groups where either value is constant give 0 and are
    omitted from the result.
    """
    root = list(keys)
    out_schema = T.StructType([df.schema[r] for r in root] + [T.StructField("cross", T.DoubleType())])
    work = df.select(*root, F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y"), F.lit(1.0).alias("__sgn"))
    group = list(root)
    partials: list[DataFrame] = []
    level = 0
    while True:
        stats = _level_stats(work, group, ["__x", "__y"])
        varies = (F.col("__hi___x") > F.col("__lo___x")) & (F.col("__hi___y") > F.col("__lo___y"))
        big = varies & (F.col("__n") > max_rows)
        joined = work.join(stats, group)
        small = joined.where(varies & ~big).select(*group, "__sgn", "__x", "__y")
        partials.append(small.groupBy(*group, "__sgn").applyInPandas(_exact_cross(root), out_schema))
        if stats.where(big).limit(1).count() == 0:
            break
        target = max(1, max_rows // 2)
        large = joined.where(big)
        large = _buckets(large, group, "__x", "__lo___x", "__hi___x", "__n", target, "__bk")
        large = _buckets(large, group, "__y", "__lo___y", "__hi___y", "__n", target, "__bc")
        large = materialize(large.select(*group, "__sgn", "__x", "__y", "__bk", "__bc"), f"cross-sums-{level}")
        cells = large.groupBy(*group, "__sgn", "__bk", "__bc").agg(
            F.count(F.lit(1)).cast("double").alias("__cn"),
            F.sum("__x").alias("__cx"),
            F.sum("__y").alias("__cy"),
            F.sum(F.col("__x") * F.col("__y")).alias("__cxy"),
        )
        partials.append(cells.groupBy(*group, "__sgn").applyInPandas(between_cells(root), out_schema))
        lcol = f"__l{level}"
        bk, bc = F.col("__bk").cast("long"), F.col("__bc").cast("long")
        children = [
            (F.lit(0).cast("long") * F.lit(1 << 40) + bk * F.lit(1 << 20), F.col("__sgn")),
            (F.lit(1 << 40).cast("long") + bc, F.col("__sgn")),
            (F.lit(2 << 40).cast("long") + bk * F.lit(1 << 20) + bc, -F.col("__sgn")),
        ]
        parts = [large.select(*group, key.alias(lcol), "__x", "__y", sign.alias("__sgn")) for key, sign in children]
        work = parts[0].unionByName(parts[1]).unionByName(parts[2])
        group.append(lcol)
        level += 1
    result = partials[0]
    for part in partials[1:]:
        result = result.unionByName(part)
    return result.groupBy(*root).agg(F.sum("cross").alias("cross"))
