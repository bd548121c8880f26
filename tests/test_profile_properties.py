"""Profiling results against brute-force NumPy versions on small rows built here (with odd rows)."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cellcast.operators.blocks import with_chunks, with_positions
from cellcast.operators.dcor import distance_correlation, distance_correlation_pairs
from cellcast.schema import FEATURES

T0 = datetime(2025, 3, 3)


def wide_rows(spark, n=60, seed=0, sites=("a", "b")):
    """Readings for a few stations: 'b' never reports rb_up_var, a few rows miss values."""
    rng = np.random.default_rng(seed)
    rows = []
    for s in sites:
        base = rng.normal(size=n)
        for i in range(n):
            vals = [float(base[i] * (k + 1) + rng.normal() * 0.3 + k) for k in range(len(FEATURES))]
            if s == "b":
                vals[-1] = None
            if i % 17 == 5:
                vals[2] = None
            rows.append((s, T0 + timedelta(minutes=2 * i), *vals))
    schema = "site_id string, ts timestamp, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def complete_numpy(pdf):
    present = [f for f in FEATURES if pdf[f].notna().any()]
    return pdf.dropna(subset=present).sort_values("ts"), present


@pytest.mark.parametrize("n", [2, 3, 7, 50, 301])
def test_fast_dcor_matches_pairs(n):
    rng = np.random.default_rng(n)
    x = rng.normal(size=n)
    y = np.round(x**2 + rng.normal(size=n), 1)
    assert distance_correlation(x, y) == pytest.approx(distance_correlation_pairs(x, y), abs=1e-9)
    assert distance_correlation(np.ones(n), y) == 0.0


def test_positions_across_blocks(spark):
    df = wide_rows(spark, 45).select("site_id", "ts")
    got = with_positions(df, ["site_id"], "ts", block_us=7 * 60_000_000, with_count="n").toPandas()
    for site, sub in got.groupby("site_id"):
        sub = sub.sort_values("ts")
        assert list(sub.position) == list(range(1, len(sub) + 1))
        assert (sub.n == len(sub)).all()


def test_chunks_give_exact_lags(spark):
    df = wide_rows(spark, 45).select("site_id", "ts", "down")
    pos = with_positions(df, ["site_id"], "ts")
    chunked = with_chunks(pos, before=3, chunk_rows=7)
    from pyspark.sql import Window

    w = Window.partitionBy("site_id", "chunk").orderBy("position")
    got = chunked.withColumn("lag3", F.lag("down", 3).over(w)).where("owned").toPandas()
    for site, sub in got.groupby("site_id"):
        sub = sub.sort_values("ts")
        want = sub.down.shift(3)
        assert np.allclose(sub.lag3.fillna(-9e9), want.fillna(-9e9))


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_quantiles_by_selection(spark, monkeypatch, accuracy):
    from cellcast.operators import quantiles
    from cellcast.operators.cleaning import fit_quantiles

    # A coarse sketch leaves many values between the split points; the result must not change.
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
    df = wide_rows(spark, 120, sites=("a", "b", "c"))
    # Repeated values, a constant feature and a heavy tail stress the rank arithmetic (made-up rows).
    df = df.withColumn("mcs_up", F.round("mcs_up", 0)).withColumn("rb_down", F.lit(2.0)).withColumn("down", F.exp(F.col("down") * 20))
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = fit_quantiles(df, probs).toPandas().set_index("site_id")
    want = df.groupBy("site_id").agg(*[F.percentile(f, F.array(*map(F.lit, probs))).alias(f) for f in FEATURES]).toPandas()
    for site, row in want.set_index("site_id").iterrows():
        for f in FEATURES:
            a, b = got.loc[site, f"__q_{f}"], row[f]
            if b is None:
                assert a is None
            else:
                assert np.allclose(np.array(a, dtype=float), np.array(b, dtype=float), rtol=1e-12, atol=1e-12)
