"""Hard negatives of anchor vectors, by exact integer scores from float32 matrix products.

Integer vectors are multiplied in a residue number system: once for each of several primes, so small that a
float32 product of residues is exact. Chinese remaindering, in signed mixed radix, gives back the true scores.
A first pass over all rows finds each anchor's best positives; a second selects, for each of these, the best
rows of other labels whose score lies in a window set by the positive's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.session import materialize

#: Anchors that are searched for at once: their vectors, and five positives of each, pass through the driver.
ANCHOR_ROWS = 16_384
#: Anchors and candidates in one matrix product.
ANCHOR_BLOCK, ROW_BLOCK = 512, 4096
#: Longer vectors are multiplied in parts of so many components.
SPAN = 4096
#: Rows of a larger squared length have scores that could leave 64 bits.
LARGEST = 2.0**55
NONE = np.iinfo(np.int64).min


def small_primes(span: int, bound: int) -> list[int]:
    """The largest primes whose residue products over ``span`` components stay exact in float32.

    Enough of them to tell apart every integer of a size up to ``bound``, with a factor of four to spare.
    """
    half = min(int(np.sqrt((1 << 24) / span)), 2000)  # so that remaindering is exact, too
    primes, product = [], 1
    for n in range(2 * half + 1, 2, -1):
        if n % 2 and all(n % d for d in range(3, int(n**0.5) + 1, 2)):
            primes.append(n)
            product *= n
            if product > 4 * bound + 4:
                return primes
    raise ValueError("scores are too large for this span")


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between ``-prime / 2`` and ``prime / 2`` of whole float32 numbers below 2 ** 24."""
    return values - np.rint(values * np.float32(1 / prime)) * np.float32(prime)


def residues(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [(((matrix + p // 2) % p) - p // 2).astype(np.float32) for p in primes]


def exact_products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """[rows of a, rows of b] inner products from both sides' residues."""
    digits: list[np.ndarray] = []
    scores, place = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for p, left, right in zip(primes, a, b):
        rest = np.zeros(scores.shape, np.float32)
        for at in range(0, left.shape[1], SPAN):
            rest = centred(rest + centred(left[:, at : at + SPAN] @ right[:, at : at + SPAN].T, p), p)
        for q, digit in zip(primes, digits):  # what the digits so far leave, divided by their primes
            rest = centred((rest - digit) * np.float32(centre(pow(q, -1, p), p)), p)
        digits.append(rest)
        scores += rest.astype(np.int64) * place
        place *= p
    return scores


def centre(n: int, p: int) -> int:
    return n - p if n > p // 2 else n


class Best:
    """For each slot its ``k`` best (score, id) so far: higher scores first, then smaller ids."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.scores = np.full((slots, k), NONE)
        self.ids = np.full((slots, k), np.iinfo(np.int64).max)

    def offer(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores [slots from ``first``, rows]; ``NONE`` is no candidate."""
        slots = slice(first, first + len(scores))
        least = self.scores[slots, -1]
        if scores.shape[1] > self.k and (least == NONE).any():
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        slot, at = np.nonzero((scores >= least[:, None]) & (scores != NONE))
        if not len(slot):
            return
        changed = np.unique(slot)
        own = np.repeat(changed, self.k)
        slot = np.r_[own, slot]
        score = np.r_[self.scores[slots][changed].ravel(), scores[slot[len(own) :], at]]
        ids = np.r_[self.ids[slots][changed].ravel(), ids[at]]
        order = np.lexsort((ids, ~score, slot))  # ~ turns the order round, also of ``NONE``
        starts = np.searchsorted(slot[order], changed)
        kept = order[(starts[:, None] + np.arange(self.k)).ravel()]
        self.scores[first + changed] = score[kept].reshape(-1, self.k)
        self.ids[first + changed] = ids[kept].reshape(-1, self.k)

    def rows(self) -> pd.DataFrame:
        slot, at = np.nonzero(self.scores != NONE)
        return pd.DataFrame({"slot": slot, "vec_id": self.ids[slot, at], "score": self.scores[slot, at]})


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of ``width`` integers; shorter vectors end in zeros."""
    sizes = vectors.str.len().to_numpy()
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.concatenate([*vectors, np.zeros(0, np.int64)])
    return out


def scan(select: Callable, anchors: pd.DataFrame, width: int, primes: list[int], slots: int, k: int):
    """A task: the best ``k`` of its rows for each slot, where ``select(scores, allowed rows)`` fills slots."""
    left = residues(as_matrix(anchors["vector"], width), primes)
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(len(ids) * slots, k)
        for batch in batches:
            for start in range(0, len(batch), ROW_BLOCK):
                rows = batch.iloc[start : start + ROW_BLOCK]
                right, row_ids = residues(as_matrix(rows["vector"], width), primes), rows["vec_id"].to_numpy()
                for at in range(0, len(ids), ANCHOR_BLOCK):
                    part = slice(at, at + ANCHOR_BLOCK)
                    scores = exact_products([r[part] for r in left], right, primes)
                    alike = labels[part, None] == rows["label"].to_numpy()
                    select(best, at, part, scores, alike, ids[part, None] != row_ids, row_ids)
        yield best.rows()

    return run


def best_rows(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    anchor_rows: int = ANCHOR_ROWS,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all anchors.

    ``vectors`` has vec_id and label (whole numbers) and an array of whole numbers, ``vector``; ``is_anchor`` is a
    condition on vec_id. Positives are an anchor's best other rows of its label. Negatives are the best rows of other
    labels that score at least ``window[0]`` and at most ``window[1]`` percent of the positive. Ties go to
    the smaller id. Rows with a null, also within the vector, or of a squared length above ``LARGEST`` take no part.
    Shorter vectors count as padded with zeros, and equal rows as one. An anchor without positives has no rows.
    """
    usable = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<bigint>"))
    usable = usable.where("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    usable = usable.withColumn("length", F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * double(x))"))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(usable.where(F.col("length") <= LARGEST).distinct().repartition(parts), "integer-vectors")
    size = rows.agg(
        F.max("length").alias("length"), F.max(F.size("vector")).alias("width"), F.count_if(F.expr(is_anchor)).alias("anchors")
    ).first()
    width, (low, high) = size["width"] or 0, window
    primes = small_primes(max(1, min(width, SPAN)), int((size["length"] or 0) * (1 + 1e-9)))
    groups = max(1, -(-size["anchors"] // anchor_rows))
    rows = rows.drop("length")

    def take_positives(best, at, part, scores, alike, other, row_ids):
        best.offer(at, np.where(alike & other, scores, NONE), row_ids)

    found = []
    for group in range(groups):
        anchors = rows.where(is_anchor).where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(groups)) == group).toPandas()
        task = scan(take_positives, anchors, width, primes, 1, positives)
        pairs = best_rows(rows.mapInPandas(task, "slot bigint, vec_id bigint, score bigint"), positives).toPandas()
        bounds = np.full((2, len(anchors), positives), NONE)
        score, place = pairs["score"].to_numpy(), (pairs["slot"].to_numpy(), pairs["rank"].to_numpy() - 1)
        bounds[0][place], bounds[1][place] = -(-score * low // 100), score * high // 100

        def take_negatives(best, at, part, scores, alike, other, row_ids, bounds=bounds):
            for j in range(positives):
                least, most = bounds[:, part, j, None]
                fits = ~alike & other & (scores >= least) & (scores <= most)
                best.offer(j * bounds.shape[1] + at, np.where(fits, scores, NONE), row_ids)

        task = scan(take_negatives, anchors, width, primes, positives, negatives)
        mined = best_rows(rows.mapInPandas(task, "slot bigint, vec_id bigint, score bigint"), negatives)
        pairs["anchor_id"] = anchors["vec_id"].to_numpy()[place[0]]
        pairs["slot"] += place[1] * len(anchors)
        known = vectors.sparkSession.createDataFrame(
            pairs[["slot", "anchor_id", "vec_id", "score"]], "slot bigint, anchor_id bigint, positive_id bigint, positive_score bigint"
        )
        found.append(
            materialize(
                mined.join(F.broadcast(known), "slot").select(  # ``positives`` rows for each anchor of the group
                    "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score"),
                ),
                "hard-negatives",
            )
        )
    return reduce(DataFrame.union, found)
