"""Exact distance correlation of two samples in O(n log n), without forming pairs.

For univariate samples the double-centred distance matrices never need to be built:

* row sums of |x_i - x_j| come from prefix sums over the sorted sample;
* the cross term sum_ij |x_i - x_j| |y_i - y_j| follows from the pairs in the same order by x and by y: sums over
  points with smaller x and y of the weights 1, x, y and x*y. Those dominance sums are computed level by level
  over dyadic blocks of the x order, each level one pass over points sorted by y.

Samples are standardised first (distance correlation is invariant to shifts and positive
rescaling), which keeps the large cancelling sums well conditioned.
"""

from __future__ import annotations

import numpy as np


def _row_sums(v: np.ndarray, order: np.ndarray | None = None) -> np.ndarray:
    """sum_j |v_i - v_j| for every i."""
    n = len(v)
    order = np.argsort(v, kind="stable") if order is None else order
    s = v[order]
    before = np.concatenate(([0.0], np.cumsum(s)[:-1]))
    total = s.sum()
    idx = np.arange(n)
    sums_sorted = s * idx - before + (total - before - s) - s * (n - 1 - idx)
    out = np.empty(n)
    out[order] = sums_sorted
    return out


def _ranks(order: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.arange(len(order))
    return ranks


def _concordant(x: np.ndarray, y: np.ndarray, rank: np.ndarray) -> float:
    """sum of (x_i - x_j) * (y_i - y_j) over the pairs in the same order by x and by y.

    The points come in the order of y, with their ranks by x. Each level splits blocks of ranks into a lower and an upper
    half, both still in the order of y, so no level sorts.
    """
    n = len(x)
    size = 1 << max(n - 1, 1).bit_length()
    # Points beyond the last one fill the blocks; they come last in both orders.
    rank = np.concatenate([rank, np.arange(n, size)])
    x, y = (np.concatenate([v, np.zeros(size - n)]) for v in (x, y))
    half, total = size // 2, 0.0
    while half:
        upper = (rank & half) != 0
        at, lower = np.flatnonzero(upper), np.flatnonzero(~upper)
        xu, yu, ru = x[at], y[at], rank[at]
        xl, yl, rl = x[lower], y[lower], rank[lower]
        nth = np.arange(size // 2)
        start = nth - nth % half  # of the block's lower half
        before = at - nth  # lower points of this and all earlier blocks that come first
        sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (xl, yl, xl * yl)]
        sx, sy, sxy = (v[before] - v[start] for v in sums)
        total += float(np.dot(xu, yu * (before - start) - sy) - np.dot(yu, sx) + np.dot(sxy, ru < n))
        x, y, rank = (np.stack([low.reshape(-1, half), up.reshape(-1, half)], axis=1).ravel() for low, up in ((xl, xu), (yl, yu), (rl, ru)))
        half //= 2
    return total


def _cross_sum(x: np.ndarray, y: np.ndarray, x_rank: np.ndarray | None = None, y_order: np.ndarray | None = None) -> float:
    """sum over all ordered pairs of |x_i - x_j| * |y_i - y_j|."""
    n = len(x)
    if n < 2:
        return 0.0
    order = np.argsort(y, kind="stable") if y_order is None else y_order
    rank = _ranks(np.argsort(x, kind="stable")) if x_rank is None else x_rank
    signed = n * float(np.dot(x, y)) - float(x.sum()) * float(y.sum())
    return 2.0 * (2.0 * _concordant(x[order], y[order], rank[order]) - signed)


def _standardise(v: np.ndarray) -> np.ndarray:
    v = np.asarray(v, dtype=np.float64)
    sd = v.std()
    if not np.isfinite(sd) or sd == 0:
        return v - v.mean()
    return (v - v.mean()) / sd


def dcov2(x: np.ndarray, y: np.ndarray) -> float:
    """Squared sample distance covariance (V-statistic)."""
    n = len(x)
    a = _row_sums(x)
    b = a if y is x else _row_sums(y)
    if y is x:
        # sum_ij (x_i - x_j)^2 = 2n sum x^2 - 2 (sum x)^2
        mean_ab = (2.0 * n * float(np.dot(x, x)) - 2.0 * float(x.sum()) ** 2) / (n * n)
    else:
        mean_ab = _cross_sum(x, y) / (n * n)
    mean_a = a.sum() / (n * n)
    mean_b = b.sum() / (n * n)
    cross_rows = float(np.dot(a, b)) / (n**3)
    return mean_ab + mean_a * mean_b - 2.0 * cross_rows


def distance_correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Distance correlation in [0, 1]; 0 when either sample is constant."""
    x = _standardise(x)
    y = _standardise(y)
    if len(x) == 0:
        return 0.0
    vxy = dcov2(x, y)
    vxx = dcov2(x, x)
    vyy = dcov2(y, y)
    denom = np.sqrt(vxx * vyy) if vxx > 0 and vyy > 0 else 0.0
    if denom <= 0:
        return 0.0
    r2 = max(vxy, 0.0) / denom
    return float(np.sqrt(min(r2, 1.0)))


def dependence_table(columns: dict[str, np.ndarray], pairs: list[tuple[str, str]]) -> list[tuple[str, str, float]]:
    """(x, y, distance correlation) of each pair whose columns are both given; every column is sorted once."""
    known = {}
    for name, values in columns.items():
        z = _standardise(values)
        order = np.argsort(z, kind="stable")
        a = _row_sums(z, order)
        varies = len(z) > 0 and z[order[0]] < z[order[-1]]
        known[name] = z, order, _ranks(order), a, a.sum(), dcov2(z, z) if varies else 0.0
    out = []
    for x, y in pairs:
        if x not in known or y not in known:
            continue
        (zx, _, rank, ax, sum_x, own_x), (zy, order, _, ay, sum_y, own_y) = known[x], known[y]
        n, scale, value = float(len(zx)), np.sqrt(max(own_x, 0.0) * max(own_y, 0.0)), 0.0
        if scale > 0:
            both = _cross_sum(zx, zy, rank, order) / n**2 + (sum_x / n**2) * (sum_y / n**2) - 2.0 * float(np.dot(ax, ay)) / n**3
            value = float(np.sqrt(min(max(both, 0.0) / scale, 1.0)))
        out.append((x, y, value))
    return out


def distance_correlation_pairs(x: np.ndarray, y: np.ndarray) -> float:
    """Reference O(n^2) form, for checking the fast path on small samples."""
    a = np.abs(x[:, None] - x[None, :])
    b = np.abs(y[:, None] - y[None, :])

    def v(p, q):
        return (p * q).mean() + p.mean() * q.mean() - 2 * (p.mean(axis=1) * q.mean(axis=1)).mean()

    d = np.sqrt(v(a, a) * v(b, b))
    return 0.0 if d == 0 else float(np.sqrt(max(v(a, b), 0.0) / d))
