"""Distance correlation between columns of a table, for groups of any size.

For ``n`` rows with row sums ``a_i = sum_j |x_i - x_j|`` and ``b_i`` likewise, the squared distance covariance is
``S / n^2 + (A / n^2)(B / n^2) - 2 sum_i a_i b_i / n^3``, where ``A`` and ``B`` total the row sums and ``S`` is the
cross sum of absolute differences. A group that fits in a task gets all its pairs there, from rows shuffled once.
For a larger one row sums (``operators/dominance.py``) and cross sums come exactly from value buckets; the rest is
plain aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.operators.dcor import _cross_sum, dependence_table
from cellcast.operators.dominance import between_cells, row_sums
from cellcast.session import materialize

# Rows of one group or bucket that meet in a task; larger ones are cut into buckets.
LEAF_ROWS = 1_000_000


def by_size(rows: DataFrame, keys: list[str], leaf_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """The rows of groups that fit in a task, and those of larger groups if there are any."""
    sizes = materialize(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")), "group-sizes")
    large = sizes.where(F.col("__n") > leaf_rows).select(*keys)
    small = rows.join(sizes.where(F.col("__n") <= leaf_rows).select(*keys), keys)
    return small, None if large.isEmpty() else rows.join(large, keys)


def column_dependence(
    rows: DataFrame, key: str, columns: list[str], pairs: list[tuple[str, str]], leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """Per group and pair of columns ``(key, x, y, n, dcor)``; 0 when either column is constant.

    Within a group a column is either set on every row or null on every row; pairs with a null column give
    no row. Values are standardised first, which leaves the result as it is and keeps the sums well scaled.
    """
    rows = materialize(rows.select(key, *[F.col(c).cast("double").alias(c) for c in columns]), "dependence-rows")
    small, large = by_size(rows, [key], leaf_rows)

    def in_task(group: pd.DataFrame) -> pd.DataFrame:
        values = {c: group[c].to_numpy(float) for c in columns if group[c].notna().any()}
        found = [(group[key].iloc[0], x, y, len(group), dcor) for x, y, dcor in dependence_table(values, pairs)]
        return pd.DataFrame(found, columns=[key, "x", "y", "n", "dcor"])

    schema = f"{key} {rows.schema[key].dataType.simpleString()}, x string, y string, n bigint, dcor double"
    found = small.groupBy(key).applyInPandas(in_task, schema)
    return found if large is None else found.unionByName(_by_buckets(large, key, columns, pairs, leaf_rows))


def _pair_products(wide: DataFrame, key: str, count: int, places: list[tuple[int, int]]) -> DataFrame:
    """Per group and pair, the row count and the sums of values, of row sums and of their products."""
    z, a = ([f"{part}{i}" for i in range(count)] for part in "za")
    left, right = (list(side) for side in zip(*places))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby(key):
                zs, rs = rows[z].to_numpy(float), rows[a].to_numpy(float)
                sums = [zs.sum(0), rs.sum(0), (zs * zs).sum(0), (rs.T @ rs).ravel()]
                yield pd.DataFrame({key: [name], "n": [len(rows)], "sums": [np.concatenate(sums)]})

    parts = wide.mapInPandas(multiply, f"{key} {wide.schema[key].dataType.simpleString()}, n bigint, sums array<double>")
    parts = parts.select(key, "n", F.posexplode("sums").alias("at", "part")).groupBy(key, "at").agg(F.sum("n").alias("n"), F.sum("part").alias("part"))
    totals = parts.groupBy(key).agg(F.first("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("at", "part"))).alias("s"))

    def entry(p: int, i: int, j: int) -> Column:
        at = {"zx": i, "zy": j, "ax": count + i, "ay": count + j, "zxzx": 2 * count + i, "zyzy": 2 * count + j}
        at |= {name: 3 * count + r * count + c for name, r, c in (("axax", i, i), ("ayay", j, j), ("axay", i, j))}
        return F.struct(F.lit(p).alias("__p"), *[F.col("s")[F.lit(k)].alias(name) for name, k in at.items()])

    found = totals.select(key, "n", F.inline(F.array(*[entry(p, i, j) for p, (i, j) in enumerate(places)])))
    return found.where("nanvl(zx, null) is not null and nanvl(zy, null) is not null")  # a column without values


def _pair_cross_sums(wide: DataFrame, key: str, count: int, places: list[tuple[int, int]], target: int) -> DataFrame:
    """Per group and pair ``(key, __p, cross)``, the cross sum of absolute differences.

    Each column is cut into buckets of about ``target`` rows, a value that is a split point being one of its own. The
    rows of a bucket meet once, with all columns: there the pairs of rows that share it are summed for every other
    column. Those that share the buckets of both columns would count twice and are taken off; those that share neither
    follow from the sums of the cells.
    """
    columns = range(count)
    size = wide.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    most = size.agg(F.max("__n")).first()[0]
    parts = max(2, -(-most // target))
    at = [k / parts for k in range(1, parts)]
    splits = materialize(
        wide.groupBy(key).agg(*[F.array_distinct(F.percentile_approx(f"z{i}", at, max(1000, 10 * parts))).alias(f"s{i}") for i in columns]), "splits"
    )

    def bucket(i: int) -> Column:
        z, s = F.col(f"z{i}"), F.col(f"s{i}")
        return F.size(F.filter(s, lambda v: v < z)) + F.size(F.filter(s, lambda v: v <= z))

    placed = wide.join(F.broadcast(splits), key).select(
        key, *[f"z{i}" for i in columns], *[F.when(F.col(f"z{i}").isNotNull(), bucket(i)).alias(f"b{i}") for i in columns]
    )
    copies = F.array(*[F.struct(F.lit(i).alias("__i"), F.col(f"b{i}").alias("__b")) for i in columns if any(i in pair for pair in places)])
    copied = placed.select("*", F.inline(copies)).where("__b is not null")

    def in_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        own, b, found = int(rows["__i"].iloc[0]), int(rows["__b"].iloc[0]), []
        x = rows[f"z{own}"].to_numpy(float)
        for p, (i, j) in enumerate(places):
            other = j if i == own else i
            if own not in (i, j) or rows[f"z{other}"].isna().all():
                continue
            y = rows[f"z{other}"].to_numpy(float)
            inside = _cross_sum(x, y) if x.min() < x.max() else 0.0
            if own != i:
                found.append((p, b, -1, 0.0, 0.0, 0.0, 0.0, inside))
                continue
            cells = rows[f"b{other}"].to_numpy(int)
            order = np.argsort(cells, kind="stable")
            starts = np.flatnonzero(np.r_[True, np.diff(cells[order]) > 0])
            for part in np.split(order, starts[1:]):
                u, v = x[part], y[part]
                both = _cross_sum(u, v) if u.min() < u.max() and v.min() < v.max() else 0.0
                found.append((p, b, int(cells[part[0]]), float(len(part)), u.sum(), v.sum(), float(np.dot(u, v)), inside - both))
                inside = 0.0
        out = pd.DataFrame(found, columns=["__p", "__bk", "__bc", "__cn", "__cx", "__cy", "__cxy", "inside"])
        out.insert(0, key, rows[key].iloc[0])
        return out

    typed = f"{key} {wide.schema[key].dataType.simpleString()}, __p int"
    sums = ", ".join(f"{c} double" for c in ("__cn", "__cx", "__cy", "__cxy", "inside"))
    cells = materialize(copied.groupBy(key, "__i", "__b").applyInPandas(in_bucket, f"{typed}, __bk int, __bc int, {sums}"), "dependence-cells")
    between = cells.where("__bc >= 0").withColumn("__sgn", F.lit(1.0)).groupBy(key, "__p").applyInPandas(between_cells([key, "__p"]), f"{typed}, cross double")
    within = cells.groupBy(key, "__p").agg(F.sum("inside").alias("__inside"))
    return within.join(between, [key, "__p"]).select(key, "__p", (F.col("cross") + F.col("__inside")).alias("cross"))


def _by_buckets(rows: DataFrame, key: str, columns: list[str], pairs: list[tuple[str, str]], leaf_rows: int) -> DataFrame:
    """The same for groups of any size."""
    numbered = materialize(rows.select(key, F.monotonically_increasing_id().alias("__rid"), *columns), "dependence-rows")
    entries = F.array(*[F.struct(F.lit(i).alias("__i"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)])
    long = numbered.select(key, "__rid", F.inline(entries)).where("v is not null")
    stats = long.groupBy(key, "__i").agg(
        F.avg("v").alias("mean"), F.when(F.min("v") < F.max("v"), F.stddev_pop("v")).alias("sd")
    )
    stats = materialize(stats, "dependence-scales")
    z = F.coalesce((F.col("v") - F.col("mean")) / F.col("sd"), F.lit(0.0))
    standard = long.join(stats, [key, "__i"]).select(key, "__i", "__rid", z.alias("z"))
    summed = row_sums(standard, [key, "__i"], "z", "a", leaf_rows)

    cell = F.struct("z", "a")
    wide = summed.groupBy(key, "__rid").agg(*[F.max(F.when(F.col("__i") == i, cell)).alias(f"__c{i}") for i in range(len(columns))])
    flat = [F.col(f"__c{i}.{part}").alias(f"{part}{i}") for part in ("z", "a") for i in range(len(columns))]
    wide = materialize(wide.select(key, *flat), "dependence-sums")
    place = {c: i for i, c in enumerate(columns)}
    places = [(place[x], place[y]) for x, y in pairs]
    sums = _pair_products(wide, key, len(columns), places)
    cross = _pair_cross_sums(wide, key, len(columns), places, max(1, leaf_rows // 4))
    n = F.col("n").cast("double")

    def covariance(total: Column, a: str, b: str) -> Column:
        return total / n**2 + (F.col(a) / n**2) * (F.col(b) / n**2) - 2 * F.col(a + b) / n**3

    def own(v: str, a: str) -> Column:
        return covariance(2 * n * F.col(v + v) - 2 * F.col(v) * F.col(v), a, a)

    scale = F.sqrt(F.greatest(own("zx", "ax"), F.lit(0.0)) * F.greatest(own("zy", "ay"), F.lit(0.0)))
    ratio = F.greatest(covariance(F.col("cross"), "ax", "ay"), F.lit(0.0)) / F.when(scale > 0, scale)
    dcor = F.coalesce(F.sqrt(F.least(ratio, F.lit(1.0))), F.lit(0.0))
    names = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in pairs])
    return sums.join(cross, [key, "__p"], "left").select(
        key, names[F.col("__p")]["x"].alias("x"), names[F.col("__p")]["y"].alias("y"), "n",
        F.when(F.col("cross").isNotNull() & (scale > 0), dcor).otherwise(0.0).alias("dcor"),
    )
