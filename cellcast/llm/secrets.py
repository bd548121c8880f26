"""Find credentials in texts: known forms by pattern, other values by how hard they are to guess.

A value in a credential context (``passphrase = ...``) counts as a secret if the cheapest way to guess
it is still expensive. The guess cost is the least total over all ways to cut the value into words,
dates, repeats, keyboard walks and brute-force spans, found by dynamic programming. Words are those of
the documents themselves, and the more documents hold one, the cheaper it is.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.session import materialize

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth|(?:api|access|private|secret)[_-]?key)"""
    r"""["']?[\x20\t]*[:=][\x20\t]*(?:"([^"\s]{8,})"|'([^'\s]{8,})'|([^\s"'<>,;]{8,}))""",
    re.IGNORECASE | re.ASCII,
)
#: Bits from which a value counts as a secret: beyond what an online attacker can try.
SECRET_BITS = 36.0

#: Words that people use in passwords and placeholders, the most frequent first.
COMMON_WORDS = (
    "password pass admin user root test example change changeme secret token login welcome master hello love "
    "dragon monkey letmein sunshine princess football baseball shadow superman batman qwerty access default guest "
    "demo sample value your here none null true false key the and my is server database mysql postgres oracle "
    "summer winter spring autumn january february march april june july august september october november december "
    "monday friday sunday london paris berlin company public private local host name code home work star"
).split()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0?[1-9]|1[0-2])(?:[-/.]?(?:0?[1-9]|[12]\d|3[01]))?)?")

WORD_BITS = {word: log2(rank + 1) for rank, word in enumerate(COMMON_WORDS, 1)}
LONGEST_WORD = max(map(len, COMMON_WORDS))
NEXT_KEY = {(a, b) for row in KEYBOARD_ROWS for a, b in (*zip(row, row[1:]), *zip(row[1:], row))}
SUBSTITUTES = str.maketrans("@430157$", "aaeoistS".lower())
#: Letters of the shortest word that is looked up in the documents; brute force finds shorter ones as fast.
WORD_LETTERS = 5
WORD = re.compile(r"[^\W\d_]+")
#: Choosing what kind of segment comes next.
SEGMENT_BITS = 2.0

SPANS = "array<struct<start: int, kind: int, end: int>>"
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))


def character_bits(c: str) -> float:
    return log2(10) if c.isdigit() else log2(26) if c.islower() or c.isupper() else log2(33)


def guess_bits(value: str, enough: float = float("inf"), words: dict[str, float] | None = None) -> float:
    """Log2 of the guesses that the cheapest segmentation of ``value`` needs; ``enough`` if it needs as many or more.

    ``words`` has the bits of whole words besides the most common ones. The work is linear in the length. Repeats and walks end near where they can go no further: going on
    costs less than anything else, but for the start of the next word.
    """
    n, low = len(value), value.lower()
    plain = low.translate(SUBSTITUTES) if len(low) == n else low
    held = {m.start(): (m.end(), words[m[0].lower()]) for m in WORD.finditer(value) if m[0].lower() in words} if words else {}
    best = [0.0] + [enough] * n
    brute = enough  # the cheapest way to here that ends in a brute-force span, which may go on
    reached = walk = 0
    repeats = [0] * 5

    def reach(end: int, bits: float) -> None:
        nonlocal reached
        if bits < best[end]:
            best[end], reached = bits, max(reached, end)

    for i in range(n):
        if reached < i and brute >= enough:
            return enough
        here = best[i] + SEGMENT_BITS
        brute = min(brute, here) + character_bits(value[i])
        reach(i + 1, brute)
        if here >= enough:
            continue
        for end in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            bits = WORD_BITS.get(low[i:end], WORD_BITS.get(plain[i:end], -2.0) + 1)
            if bits >= 0:
                reach(end, here + bits + (value[i:end] != low[i:end]))
        if i in held:
            end, bits = held[i]
            reach(end, here + bits + (value[i:end] != low[i:end]))
        if date := DATE.match(value, i):
            reach(date.end(), here + (log2(120) if date.end() - i == 4 else log2(120 * 365)))
        walk = max(walk, i + 1)
        while walk < n and (low[walk - 1], low[walk]) in NEXT_KEY:
            walk += 1
        for end in range(max(i + 3, walk - LONGEST_WORD), walk + 1):
            reach(end, here + log2(47) + log2(end - i))
        for unit in range(1, min(4, n - i) + 1):
            last = max(repeats[unit], i + unit)
            while last < n and value[last] == value[last - unit]:
                last += 1
            repeats[unit] = last
            for times in range((last - i) // unit, 1, -1):
                end = i + times * unit
                if end < max(i + 3, last - LONGEST_WORD):
                    break
                reach(end, here + sum(map(character_bits, value[i : i + unit])) + log2(times))
    return best[n]


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, sorted; kinds are positions in ``KINDS``, ends exclusive."""
    spans = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        known = sorted((s, e) for s, _, e in spans)
        starts, reach = [s for s, _ in known], list(accumulate((e for _, e in known), max))
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            before = bisect_right(starts, start)  # known spans that start no later; the furthest may cover the value
            if not (before and reach[before - 1] >= end) and guess_bits(text[start:end], SECRET_BITS) >= SECRET_BITS:
                spans.append((start, 3, end))
    return sorted(spans)


def span_column(text: Column) -> Column:
    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (find_spans(t.as_py() or "") for t in texts)
            yield pa.array([[{"start": s, "kind": k, "end": e} for s, k, e in spans] for spans in found], SPANS_TYPE)

    return scan.asNondeterministic()(text)  # else each use of the result would scan again


def words_of(text: Column) -> Column:
    """The distinct words of a text in lower case, without short ones."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))
    return F.filter(words, lambda w: F.length(w) >= WORD_LETTERS)


def ordinary_values(guesses: DataFrame, texts: DataFrame) -> DataFrame:
    """The values in ``guesses`` that are cheap to guess for who knows the words of ``texts``.

    A word counts if two texts hold it. One that c texts hold is among the first (all words of all texts) / c.
    """
    held = texts.select(F.explode(words_of(F.col("text"))).alias("word")).groupBy("word").count()
    held = materialize(held.where("count > 1"), "words")
    total = held.agg(F.sum("count")).first()[0] or 1
    known = (
        guesses.select("value", F.explode(words_of(F.col("value"))).alias("word"))
        .join(held, "word")
        .groupBy("value")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", F.log2(F.lit(total) / F.col("count"))))).alias("words"))
    )

    @F.udf("boolean", useArrow=True)
    def cheap(value, words):
        return guess_bits(value, SECRET_BITS, words) < SECRET_BITS

    return known.where(cheap("value", "words")).select("value")


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a column ``secrets``: spans (start, kind, end) in code points, in order.

    Kinds are positions in ``KINDS``. Spans of different kinds may overlap. A null or empty text has
    none; an input column named ``secrets`` is replaced. Values made of words that other documents hold
    outside of such spans are no secrets.
    """
    guess = KINDS.index("guess")

    def value(span: Column) -> Column:
        return F.substring(F.col(text), span["start"] + 1, span["end"] - span["start"])

    found = documents.withColumn("secrets", span_column(F.col(text)))
    found = found.withColumn("_guesses", F.transform(F.filter("secrets", lambda s: s["kind"] == guess), value))
    lists = materialize(found.where(F.size("_guesses") > 0).select("_guesses").distinct(), "guesses")
    values = lists.select("_guesses", F.explode(F.array_distinct("_guesses")).alias("value"))
    ordinary = ordinary_values(values.select("value").distinct(), found.select(redact(F.col(text), F.col("secrets")).alias("text")))
    ordinary = values.join(ordinary, "value").groupBy("_guesses").agg(F.collect_list("value").alias("_ordinary"))
    # only documents with such values are joined, the others stay where they are
    judged = found.where(F.size("_guesses") > 0).join(materialize(ordinary, "ordinary-values"), "_guesses", "left")
    secret = F.filter("secrets", lambda s: (s["kind"] != guess) | ~F.array_contains("_ordinary", value(s)))
    kept = F.when(F.col("_ordinary").isNull(), F.col("secrets")).otherwise(secret)
    judged = judged.withColumn("secrets", kept).drop("_ordinary")
    return found.where(F.size("_guesses") == 0).unionByName(judged).drop("_guesses")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each secret replaced by ``mark``; overlapping spans become one mark."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(
            F.concat(done["text"], kept, F.when(span["start"] >= done["at"], F.lit(mark)).otherwise("")).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    joined = F.aggregate(spans, start, step, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)
