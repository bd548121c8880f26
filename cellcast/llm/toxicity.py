"""Toxic documents by two character language models with Kneser-Ney smoothing.

One model is counted on toxic documents and one on ordinary ones, over letters folded to 32 symbols. Both
back off to the same shorter contexts, counted over all labelled documents by how many different contexts
a sequence follows, so a rare expression is judged by its parts. Words are the expressions compared: how
much likelier the toxic model finds them than the ordinary one. A text's most telling words, and its
length-normalised log likelihoods, place it on a logistic curve fitted with models that did not see it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.llm.texts import fit_logistic, logistic, text_groups

#: Symbols in a counted sequence, and bits of a symbol: a table has 2 ** (4 * 5) places at any input size.
ORDER, BITS = 4, 5
PLACES = 1 << (ORDER * BITS)
DISCOUNT = 0.75
#: Log likelihood ratios above which a word counts as telling.
TELLING = (2.0, 4.0, 6.0)
#: Labelled documents that the logistic curve is fitted on, the first by a hash of their ids.
CURVE_DOCUMENTS = 20_000

#: Space and marks are 0, letters 1 to 26, digits 27; other characters fall into 28 to 31 by their last byte.
SKIP = 255
SYMBOLS = np.zeros(256, np.uint8)
SYMBOLS[97:123] = SYMBOLS[65:91] = np.arange(1, 27)
SYMBOLS[48:58] = 27
SYMBOLS[128:192] = 28 + np.arange(64) % 4
SYMBOLS[192:] = SKIP


def sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes of the last ``ORDER`` symbols at each place, word starts, each text's first word).

    A word ends with one 0, and a text without words is one word of a single 0.
    """
    raw = SYMBOLS[np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)]
    text_end = np.zeros(len(raw), bool)
    text_end[np.cumsum([len(t) + 1 for t in texts]) - 1] = True
    kept = raw != SKIP
    symbols, text_end = raw[kept], text_end[kept]
    blank = symbols == 0
    kept = ~(blank & np.r_[True, blank[:-1]]) | text_end
    symbols, text_end = symbols[kept], text_end[kept]
    codes = symbols.astype(np.int32)
    for back in range(1, ORDER):
        codes[back:] |= symbols[:-back].astype(np.int32) << (BITS * back)
    ends = np.flatnonzero(symbols == 0)
    starts = np.r_[0, ends[:-1] + 1]
    last = np.flatnonzero(text_end[ends])
    return codes, starts, np.r_[0, last[:-1] + 1]


def shared_chances(seen: np.ndarray) -> np.ndarray:
    """Chance of each symbol after each context of ``ORDER - 2`` symbols, from the sequences seen at all."""
    levels, counts = [], seen.astype(np.int64)
    for _ in range(ORDER - 1):
        counts = (counts > 0).reshape(1 << BITS, -1).sum(axis=0)
        levels.append(counts)
    chances = np.full(1, 1 / (1 << BITS))
    for counts in reversed(levels):
        chances = interpolate(counts, chances)
    return chances


def interpolate(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Discounted chances of each sequence's last symbol; what the discount frees goes to ``shorter``."""
    counts = counts.reshape(-1, 1 << BITS)
    total = counts.sum(axis=1, keepdims=True)
    freed = np.where(total > 0, DISCOUNT * (counts > 0).sum(axis=1, keepdims=True) / np.maximum(total, 1), 1.0)
    shorter = np.broadcast_to(shorter.reshape(-1, 1 << BITS) if len(shorter) > 1 else shorter, (len(shorter) >> BITS or 1, 1 << BITS))
    lower = np.tile(shorter, (len(counts) // len(shorter), 1))
    return (np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1) + freed * lower).ravel()


def log_ratios(toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """For each sequence, how much likelier its last symbol is in toxic than in ordinary text."""
    shared = shared_chances(toxic + ordinary)
    return (np.log(interpolate(toxic, shared)) - np.log(interpolate(ordinary, shared))).astype(np.float32)


def describe(texts: list[bytes], ratios: np.ndarray) -> np.ndarray:
    """What the curve takes: telling words at several levels, the most telling one, the mean, the length."""
    codes, starts, first = sequences(texts)
    words = np.add.reduceat(ratios[codes], starts)
    length = np.diff(np.r_[starts[first], len(codes)])
    return np.column_stack(
        [np.log1p(np.add.reduceat(np.maximum(words - level, 0), first)) for level in TELLING]
        + [np.maximum.reduceat(words, first), np.add.reduceat(words, first) / length, np.log(length)]
    )


@dataclass
class ToxicityModel:
    """Log ratios and the curve; without both labels every score is ``prior``."""

    prior: float
    ratios: np.ndarray | None = None
    curve: np.ndarray | None = None

    def score(self, texts: list[bytes]) -> np.ndarray:
        if self.curve is None:
            return np.full(len(texts), self.prior)
        return logistic(describe(texts, self.ratios) @ self.curve[:-1] + self.curve[-1])


def count_sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sequence counts of a task's documents by label and half, as one row for each place in use."""
    counts: dict[tuple[int, int], np.ndarray] = {}
    for rows in batches:
        for (label, half), same in rows.groupby(["label", "half"]):
            table = counts.setdefault((label, half), np.zeros(PLACES, np.int64))
            for group in text_groups(pa.array(same["text"], pa.binary())):
                table += np.bincount(sequences(group)[0], minlength=PLACES)
    for (label, half), table in counts.items():
        used = np.flatnonzero(table)
        yield pd.DataFrame({"label": label, "half": half, "place": used, "count": table[used]})


def fit_toxicity(documents: DataFrame, labels: DataFrame, curve_documents: int = CURVE_DOCUMENTS) -> ToxicityModel:
    """Count both models over all labelled documents, then fit the curve on up to ``curve_documents``.

    ``documents`` has doc_id and text, ``labels`` doc_id and a 0/1 label; rows with a null in either are
    not used. Each half of the documents is described by the models of the other half for the curve.
    """
    labels = labels.where("doc_id is not null and label is not null").withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)))
    texts = documents.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    counted = (
        texts.join(labels.hint("merge"), "doc_id")  # labels grow with the documents, so they are never broadcast
        .select("label", F.col("half").cast("int"), "text")
        .mapInPandas(count_sequences, "label int, half int, place int, count bigint")
        .groupBy("label", "half", "place")
        .agg(F.sum("count").alias("count"))
        .toPandas()  # at most four tables of ``PLACES`` rows
    )
    tables = np.zeros((2, 2, PLACES))
    np.add.at(tables, (counted["label"], counted["half"], counted["place"]), counted["count"])
    if not tables.sum(axis=(1, 2)).all():
        return ToxicityModel(float(tables[1].any()) if len(counted) else 0.5)
    others = [log_ratios(tables[1, 1 - half], tables[0, 1 - half]) for half in (0, 1)]
    known_ids = texts.select("doc_id").distinct()  # labels without a document would take up places in the sample
    sample = labels.join(known_ids.hint("merge"), "doc_id").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(curve_documents)

    def describe_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for half, same in rows.groupby("half"):
                at = 0
                for group in text_groups(pa.array(same["text"], pa.binary())):
                    part = same.iloc[at : at + len(group)]
                    at += len(group)
                    yield pd.DataFrame(
                        {"doc_id": part["doc_id"], "label": part["label"], "inputs": list(describe(group, others[half]))}
                    )

    known = (
        texts.join(F.broadcast(sample), "doc_id")  # at most ``curve_documents`` small rows
        .select("doc_id", "label", "half", "text")
        .mapInPandas(describe_rows, "doc_id bigint, label int, inputs array<double>")
        .orderBy("doc_id")
        .toPandas()
    )
    curve = fit_logistic(np.stack(known["inputs"].to_numpy()), known["label"].to_numpy())
    return ToxicityModel(float(known["label"].mean()), log_ratios(tables[1].sum(axis=0), tables[0].sum(axis=0)), curve)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The chance, 0 to 1, that a whole text is toxic; a null text is scored as an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.score(group) for group in text_groups(texts)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score.asNondeterministic()(text.cast("binary"))
