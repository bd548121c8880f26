"""Bucketed sums of absolute differences agree with the brute-force pair sums."""

import itertools

import numpy as np
import pandas as pd
import pytest

from cellcast.operators.dcor import dependence_table, distance_correlation_pairs
from cellcast.operators.dependence import column_dependence
from cellcast.operators.dominance import cross_sums, row_sums


@pytest.fixture(scope="module")
def groups(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, n in [("a", 300), ("b", 5), ("c", 120), ("d", 40), ("e", 1)]:
        x = rng.normal(size=n)
        y = 0.5 * x + rng.normal(size=n)
        if g == "a":
            x[:100] = 2.0  # one value held by a third of the group
            y[50:80] = -1.0
            x[100:105] = 1e6  # a far outlier stretches the value range
        if g == "d":
            y[:] = 3.0  # constant column
        rows += [(g, float(a), float(b)) for a, b in zip(x, y)]
    pdf = pd.DataFrame(rows, columns=["g", "x", "y"])
    return pdf, spark.createDataFrame(pdf)


@pytest.mark.parametrize("max_rows", [7, 1000])
def test_row_and_cross_sums_match_pairs(groups, max_rows):
    pdf, df = groups
    rs = row_sums(df, ["g"], "x", "a", max_rows).toPandas()
    cs = cross_sums(df, ["g"], "x", "y", max_rows).toPandas()
    assert len(rs) == len(pdf)
    for g, sub in pdf.groupby("g"):
        x, y = sub.x.to_numpy(), sub.y.to_numpy()
        want = np.sort(np.abs(x[:, None] - x[None, :]).sum(1))
        got = np.sort(rs[rs.g == g]["a"].to_numpy())
        np.testing.assert_allclose(got, want, rtol=1e-12, atol=1e-9)
        total = (np.abs(x[:, None] - x[None, :]) * np.abs(y[:, None] - y[None, :])).sum()
        row = cs[cs.g == g]["cross"]
        assert (float(row.iloc[0]) if len(row) else 0.0) == pytest.approx(total, rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("n", [2, 3, 64, 1001])
def test_all_pairs_of_a_group_match_double_centred_distances(n):
    rng = np.random.default_rng(n)
    x = rng.normal(size=n)
    columns = {"x": x, "tied": np.round(x + rng.normal(size=n)), "far": np.exp(5 * rng.normal(size=n)), "flat": np.full(n, 0.1)}
    pairs = [*itertools.combinations(columns, 2), ("x", "absent")]
    got = dependence_table(columns, pairs)
    assert [g[:2] for g in got] == pairs[:-1]
    for a, b, value in got:
        want = 0.0 if "flat" in (a, b) else distance_correlation_pairs(columns[a], columns[b])
        assert value == pytest.approx(want, abs=1e-7)


def test_a_group_that_fits_in_a_task_is_shuffled_once(spark):
    rows = spark.range(100).selectExpr("'s' AS site_id", "cast(id AS double) AS a", "cast(id * id AS double) AS b")
    plan = column_dependence(rows, "site_id", ["a", "b"], [("a", "b")])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_groups_too_large_for_a_task_get_the_same_distance_correlations(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=400)
    x[:150] = 0.5  # one value held by many rows
    frame = pd.DataFrame({"g": "s", "x": x, "y": np.round(x + rng.normal(size=400)), "far": np.exp(5 * rng.normal(size=400)), "flat": 0.1})
    rows = spark.createDataFrame(frame).selectExpr("*", "cast(null AS double) AS absent")
    pairs = [*itertools.combinations(["x", "y", "far", "flat"], 2), ("x", "absent")]
    found = {(r["x"], r["y"]): (r["n"], r["dcor"]) for r in column_dependence(rows, "g", ["x", "y", "far", "flat", "absent"], pairs, 40).collect()}
    assert set(found) == set(pairs[:-1])
    for a, b in found:
        want = 0.0 if "flat" in (a, b) else distance_correlation_pairs(frame[a].to_numpy(), frame[b].to_numpy())
        assert found[a, b] == (400, pytest.approx(want, abs=1e-7))
