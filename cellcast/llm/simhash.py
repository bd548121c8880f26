"""Near-duplicate documents by SimHash, compared with bit-sliced Hamming distances.

Fingerprints within ``radius`` bits agree in at least two of ``radius + 2`` bit groups, so each pair
of groups gives a bucket key under which such fingerprints meet. In a task, buckets are laid side by
side as bit planes (word ``w`` of plane ``p`` holds bit ``p`` of 64 fingerprints); one fingerprint is
compared with 64 others at a time, and carry-save counters keep all distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.components import connected_components
from cellcast.session import materialize

HASH_SEED = 42
#: Shingles counted at once, so that a very long text takes no more memory than a short one.
CHUNK = 1 << 16
#: Fingerprints compared all with all in one go; small buckets share a tile, large ones take several.
TILE = 512
#: Fingerprints of one bucket in one group of a task; a larger bucket is dealt out by pairs of parts.
PART = 2048
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: bytes | None, width: int) -> int:
    """The text's fingerprint: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.translate(LOWER).split() if text else []
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(width: int):
    """A column function: 64-bit SimHash of a binary text, as a signed long."""

    @F.arrow_udf("bigint")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = np.array([simhash(t.as_py(), width) for t in texts], np.uint64)
            yield pa.array(values.view(np.int64), pa.int64())

    return of


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """[64, words]: bit b of plane p, word w is bit p of fingerprint 64 w + b."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def within(prints: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """[prints, words]: bits set for the plane's fingerprints within ``radius`` (under 8) of each print.

    ``ones``, ``twos`` and ``fours`` are the bits of a counter for every pair; two differing planes at
    a time go through a carry-save adder. ``far`` holds pairs whose count passed the radius. A block of 64 is
    abandoned once all its pairs have; the rest of the planes is only read for the others.
    """
    own = np.where(prints[None, :] >> np.arange(64, dtype=np.uint64)[:, None] & np.uint64(1), ALL, np.uint64(0))
    shape, width, blocks = (len(prints), planes.shape[1]), planes.shape[1], np.arange(planes.shape[1])
    ones, twos, fours, far = (np.zeros(shape, np.uint64) for _ in range(4))
    limit = [ALL if radius >> k & 1 else np.uint64(0) for k in range(3)]
    for p in range(0, 64, 2):
        a, b = planes[p] ^ own[p][:, None], planes[p + 1] ^ own[p + 1][:, None]
        both = a ^ b
        carry = (a & b) | (ones & both)
        ones ^= both
        over = twos & carry
        twos ^= carry
        far |= fours & over
        fours ^= over
        if p % 16 == 14:
            # count > radius, from the highest bit down
            more, same = np.zeros(shape, np.uint64), np.full(shape, ALL)
            for bit, want in zip((fours, twos, ones), limit[::-1], strict=True):
                more |= same & bit & ~want
                same &= ~(bit ^ want)
            far |= more
            near = (far != ALL).any(axis=0)
            if not near.all():
                blocks, planes = blocks[near], planes[:, near]
                ones, twos, fours, far = (counter[:, near] for counter in (ones, twos, fours, far))
                shape = far.shape
                if not len(blocks):
                    break
    found = np.zeros((len(prints), width), np.uint64)
    found[:, blocks] = ~far
    return found


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """(lowest, other) for every fingerprint connected to a lower one by links among ``prints``."""
    planes = bit_planes(prints)
    near = np.vstack([within(prints[i : i + TILE], planes, radius) for i in range(0, len(prints), TILE)])
    spare = planes.shape[1] * 64 - len(prints)
    if spare:  # padding
        near[:, -1] &= ALL >> np.uint64(spare)
    links, seen = [], np.zeros(len(prints), bool)
    for i in np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1):
        if seen[i]:
            continue
        group, edge = np.zeros(planes.shape[1] * 64, bool), np.array([i])
        group[i] = True
        while len(edge):
            reached = np.unpackbits(np.bitwise_or.reduce(near[edge], axis=0).view(np.uint8), bitorder="little").view(bool)
            edge = np.flatnonzero(reached & ~group)
            group |= reached
        members = np.flatnonzero(group)
        seen[members] = True
        values = np.sort(prints[members].view(np.int64))
        links += [(int(values[0]), int(v)) for v in values[1:]]
    return links


def bucket_keys(fingerprint: str, radius: int):
    """An array of bucket keys, one for each pair of ``radius + 2`` groups of the 64 bits."""
    groups = radius + 2
    edges = [round(64 * i / groups) for i in range(groups + 1)]
    parts = [
        F.shiftrightunsigned(F.col(fingerprint), low).bitwiseAND((1 << (high - low)) - 1)
        for low, high in zip(edges, edges[1:], strict=False)
    ]
    pairs = enumerate(combinations(range(groups), 2))
    return F.array(*(F.shiftleft(F.shiftleft(parts[a], 22) + parts[b], 6) + F.lit(t) for t, (a, b) in pairs))


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Not every pair is a link: within a tile only a spanning star of each connected group is kept. A
    bucket of over ``PART`` values is cut into parts and each pair of parts is one group of rows, so no
    task needs the whole bucket.
    """
    if not 0 <= radius < 7:
        raise ValueError("the radius must be from 0 to 6 bits")
    keyed = prints.select("fingerprint", F.explode(bucket_keys("fingerprint", radius)).alias("key"))
    large = materialize(
        keyed.groupBy("key").count().where(F.col("count") > PART).select("key", F.ceil(F.col("count") / PART).alias("parts")),
        "large-buckets",
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    dealt = (
        keyed.join(large, "key", "left")
        .select("key", "fingerprint", F.coalesce(part, F.lit(0)).alias("part"), other.alias("other"))
        .select("key", "fingerprint", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by group; whole groups share a tile until it is full."""
        held: list[np.ndarray] = []

        def flush() -> pd.DataFrame:
            values = np.unique(np.concatenate(held)).view(np.uint64)
            held.clear()
            return pd.DataFrame(spanning_links(values, radius), columns=["src", "dst"])

        size, open_key = 0, None
        for batch in batches:
            keys = batch[["key", "low", "high"]].to_numpy()
            values = batch["fingerprint"].to_numpy(np.int64)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            for start, end in zip(starts, np.r_[starts[1:], len(values)], strict=True):
                key = tuple(keys[start])
                if key != open_key and size >= TILE:
                    yield flush()
                    size = 0
                open_key = key
                held.append(values[start:end])
                size += end - start
        if size:
            yield flush()

    tiles = dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return tiles.mapInPandas(compare, "src bigint, dst bigint").distinct()


def near_duplicates(
    documents: DataFrame, width: int = 4, radius: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; ``component_id`` is the
    smallest id reachable over links, the document's own if it has none. Texts of fewer than ``width``
    words are one shingle; null and wordless texts have fingerprint 0 and are linked like any other.
    Rows that repeat an id and text stay repeated. Other columns of the input are ignored.
    """
    own = materialize(
        documents.select(F.col(doc_id).alias("doc_id"), fingerprint(width)(F.col(text).cast("binary")).alias("fingerprint")),
        "fingerprints",
    )
    firsts = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(firsts.select("fingerprint"), radius))
    rooted = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    linked = materialize(rooted.where("root is not null"), "rooted-fingerprints")
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named = linked.join(smallest, "root").select("fingerprint", "component_id")
    return own.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
