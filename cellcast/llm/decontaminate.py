"""Find benchmark passages inside training documents with Wu-Manber multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern (a shorter item is one
pattern). Patterns of one length share a shift table over two-word blocks: a block that ends no
pattern tells how many words the search may skip; a block that ends some pattern selects the bucket
of patterns with that suffix, and comparing the words themselves confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.session import materialize

#: Benchmark text that one pass over the documents searches for; more text takes more passes.
BLOCK_BYTES = 4 << 20

#: Lower-cases A-Z and turns every ASCII byte that is neither letter nor digit into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

OVERLAP = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"
OVERLAP_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def split_words(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class ShiftTable:
    """Patterns of one length, as tuples of word numbers (from 1; 0 is any word of no pattern)."""

    def __init__(self, length: int, patterns: dict[tuple[int, ...], set[int]], n_words: int):
        self.length, self.base = length, n_words + 1
        self.block = min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[int, int] = {}
        self.buckets: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                key = self.key(pattern, end)
                self.shift[key] = min(self.shift.get(key, self.skip), length - end)
            self.buckets.setdefault(self.key(pattern, length), {})[pattern] = items

    def key(self, words, end: int) -> int:
        return words[end - 1] if self.block == 1 else words[end - 2] * self.base + words[end - 1]

    def search(self, words: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """(start, end, items) of each occurrence."""
        end, n, shift, skip, base = self.length, len(words), self.shift, self.skip, self.base
        single = self.block == 1
        while end <= n:
            key = words[end - 1] if single else words[end - 2] * base + words[end - 1]
            step = shift.get(key, skip)
            if step:
                end += step
                continue
            items = self.buckets[key].get(tuple(words[end - self.length : end]))
            if items is not None:
                yield end - self.length, end, items
            end += 1


class Patterns:
    """All windows of a block of benchmark items, with one shift table for each pattern length."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.names = [name for name, _ in items]
        self.numbers: dict[bytes, int] = {}
        by_length: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for i, (_, text) in enumerate(items):
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(text)]
            length = min(window, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                by_length.setdefault(length, {}).setdefault(tuple(words[start : start + length]), set()).add(i)
        self.tables = [ShiftTable(n, patterns, len(self.numbers)) for n, patterns in by_length.items()]

    def occurrences(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside any occurrence, and the names of the items that occur."""
        numbers = list(map(self.numbers.get, words, repeat(0)))
        spans, found = [], set()
        for table in self.tables:
            for start, end, items in table.search(numbers):
                spans.append((start, end))
                found |= items
        return spans, {self.names[i] for i in found} - {None}


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as disjoint spans in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def search_block(items: list[tuple[str | None, bytes]], window: int):
    """A column function that adds one block's occurrences to those that earlier blocks found."""

    @F.arrow_udf(OVERLAP)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        patterns = Patterns(items, window)
        for texts, before in batches:
            rows = []
            for text, found in zip(texts, before, strict=True):
                words = split_words(text.as_py())
                spans, names = patterns.occurrences(words)
                if found.is_valid:
                    old = found.as_py()
                    spans += [(s["start"], s["end"]) for s in old["spans"]]
                    names |= set(old["items"])
                merged = [{"start": s, "end": e} for s, e in merge_spans(spans)] if spans else []
                rows.append({"n_words": len(words), "spans": merged, "items": sorted(names)})
            yield pa.array(rows, OVERLAP_TYPE)

    return search.asNondeterministic()  # else a filter on the result would run the search again


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    text: str = "text",
    item_id: str = "item_id",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``documents`` with a column ``overlap``: word count, spans of benchmark words, item ids.

    Spans count words, end exclusive, and do not overlap. Null and empty texts have no words. Items
    without words never occur; an item without an id marks words but is not listed; an id on several
    rows is listed once. Repeated documents keep their rows. An input column named ``overlap`` is
    replaced. The benchmark is searched in blocks of about ``block_bytes``, each a pass over the
    documents, so that what a task holds doesn't grow with the benchmark.
    """
    items = benchmark.select(
        F.col(item_id).cast("string").alias("id"), F.col("text").cast("binary").alias("text")
    ).where("octet_length(text) > 0")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_bytes))
    found = documents.withColumn("overlap", F.lit(None).cast(OVERLAP))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        search = search_block([(r["id"], bytes(r["text"])) for r in rows], window)
        found = found.withColumn("overlap", search(F.col(text).cast("binary"), F.col("overlap")))
        if block + 1 < blocks:
            found = materialize(found, "overlaps")
    return found


def hit_words(overlap: Column) -> Column:
    """How many words lie inside the spans."""
    return F.aggregate(overlap["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(overlap: Column) -> Column:
    """At least one word in twenty comes from the benchmark."""
    hit = hit_words(overlap)
    return (hit > 0) & (hit * 20 >= overlap["n_words"])
