"""Exact scores in residues, and mining against a brute-force version on made-up vectors with odd rows."""

import random

import numpy as np
import pytest

from cellcast.llm.hard_negatives import exact_products, mine_hard_negatives, residues, small_primes

SCHEMA = "vec_id bigint, label int, vector array<bigint>, slot int, rank string"


@pytest.mark.parametrize(("width", "largest"), [(1, 1 << 27), (3, 5), (64, 300), (768, 40_000), (5000, 2)])
def test_products_are_exact(width, largest):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-largest, largest + 1, (40, width)) for _ in range(2))
    a[0], a[1], b[0] = largest, -largest, largest
    primes = small_primes(min(width, 4096), width * largest**2)
    assert (exact_products(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()


def brute(rows, anchors, low, high, positives, negatives):
    rows = sorted({(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v) and None not in v})
    out = []
    for i, label, vector in rows:
        if i % anchors == 0:
            scored = [(-sum(x * y for x, y in zip(vector, v)), j, other) for j, other, v in rows if j != i]
            for p, j, _ in sorted(s for s in scored if s[2] == label)[:positives]:
                fit = sorted(s for s in scored if s[2] != label and -low * p <= -100 * s[0] <= -high * p)[:negatives]
                out += [(i, j, rank + 1, n, -p, -score) for rank, (score, n, _) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("anchor_rows", [1000, 3])
def test_mining_equals_brute_force(spark, anchor_rows):
    rng = random.Random(4)
    rows = [(i, rng.randrange(3), [rng.randint(-3, 6) for _ in range(4)]) for i in range(150)]
    rows += [(i, 1, rows[0][2]) for i in range(150, 200)] + [rows[0], rows[5]]  # one vector many times, and repeated rows
    rows += [(200, None, [1] * 4), (207, 1, None), (None, 1, [1] * 4), (214, 2, [1, None, 1, 1]), (221, 2, [9]), (228, 0, [])]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = mine_hard_negatives(frame, "vec_id % 7 = 0", positives=3, negatives=4, anchor_rows=anchor_rows)
    assert sorted(map(tuple, found.collect())) == brute(rows, 7, 30, 90, 3, 4)


def test_mining_an_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 7 = 0").count() == 0
