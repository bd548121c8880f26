"""Document quality from a linear-chain conditional random field that labels every line good or bad.

A line is described by counts of character classes, repetition and the same figures of its neighbours.
The field is trained on documents whose lines all take the document's label. Forward-backward gives each
line's probability of being good; their mean, weighted by line length, places the document, and a logistic
curve fitted on the training documents turns that place into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.llm.texts import fit_logistic, logistic, text_groups
from cellcast.session import materialize

#: Labelled documents that the field is fitted on, the first by a hash of their ids.
TRAINING_DOCUMENTS = 6000
#: Lines of all of them together. Documents that would pass this are left out of the sample.
TRAINING_LINES = 400_000
STEPS = 150
RATE = 0.1
PENALTY = 1e-4

SPACE, LOWER, UPPER, DIGIT, STOP, LOUD, MARK, WIDE, END = range(9)
CLASSES = np.full(256, MARK, np.uint8)
CLASSES[[9, 11, 12, 13, 32]] = SPACE
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58], CLASSES[128:] = LOWER, UPPER, DIGIT, WIDE
CLASSES[[ord(c) for c in ".,;:'\"()-?"]] = STOP
CLASSES[ord("!")], CLASSES[10] = LOUD, END
N_FEATURES = 14


@dataclass
class Lines:
    """Lines of several texts, one after another; a text without any character has one empty line."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def repetition(line: bytes, seen: set[int]) -> tuple[float, float]:
    """Share of a line's words that repeat an earlier word of it; whether the text had the line before."""
    words = line.split()
    known = hash(line) in seen
    seen.add(hash(line))
    return (1 - len(set(words)) / len(words) if words else 0.0), float(known and len(words) > 0)


def describe_lines(texts: list[bytes]) -> Lines:
    split = [t.split(b"\n") for t in texts]
    counts = np.array([len(s) for s in split], np.int64)
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    classes = CLASSES[data]
    ends = np.flatnonzero(data == 10)
    starts = np.r_[0, ends[:-1] + 1]
    sizes = np.stack([np.add.reduceat(classes == k, starts, dtype=np.int32) for k in range(END)], axis=1)
    total = sizes.sum(axis=1)
    share = sizes / np.maximum(total, 1)[:, None]
    words = sizes[:, SPACE] + 1
    repeats = []
    for lines in split:
        seen: set[int] = set()
        repeats += [repetition(line, seen) for line in lines]
    own = np.column_stack(
        [
            share,
            np.log1p(total) / 5,
            np.minimum(total / words, 30) / 10,
            (sizes[:, MARK] + sizes[:, LOUD]) / words,
            np.array(repeats).reshape(-1, 2),
        ]
    )
    own = np.column_stack([own, np.ones(len(own))])
    return Lines(own[:, : N_FEATURES - 1], total.astype(float), counts)


def with_neighbours(lines: Lines) -> np.ndarray:
    """A line's own features, squares of them, those of the lines before and after, and a constant."""
    own, first = lines.features, np.cumsum(lines.counts) - lines.counts
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + lines.counts - 1] = 0
    return np.column_stack([own, own**2, before, after, np.ones(len(own))])


class Chain:
    """Places of all lines by their number in the text, so that every text advances one line at a time."""

    def __init__(self, counts: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        first = (np.cumsum(counts) - counts)[order]
        going = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
        self.steps = [first[:n] + t for t, n in enumerate(going)]

    def marginals(self, good: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected count of each (label, next label).

        ``good`` is each line's log odds by its features, ``moves`` the log weight of each label pair.
        """
        own = np.column_stack([np.zeros_like(good), good])
        ahead, behind, pairs = own.copy(), np.zeros_like(own), np.zeros((2, 2))
        for at in self.steps[1:]:
            ahead[at] += np.logaddexp(ahead[at - 1, :1] + moves[0], ahead[at - 1, 1:] + moves[1])
        for at in self.steps[:0:-1]:
            later = own[at] + behind[at]
            behind[at - 1] = np.logaddexp(later[:, :1] + moves[:, 0], later[:, 1:] + moves[:, 1])
            joint = ahead[at - 1][:, :, None] + moves + later[:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        both = ahead + behind
        return logistic(both[:, 1] - both[:, 0]), pairs


@dataclass
class QualityModel:
    """Fitted field and the curve from mean line quality to score; without a field every score is ``prior``."""

    prior: float
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: np.ndarray | None = None
    moves: np.ndarray | None = None
    curve: np.ndarray | None = None

    def place(self, lines: Lines) -> np.ndarray:
        """Mean probability of a good line in each text, weighted by line length."""
        inputs = (with_neighbours(lines) - self.centre) / self.spread
        good, _ = Chain(lines.counts).marginals(inputs @ self.weights, self.moves)
        first, weight = np.cumsum(lines.counts) - lines.counts, lines.lengths + 1
        return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)

    def score(self, texts: list[bytes]) -> np.ndarray:
        if self.weights is None:
            return np.full(len(texts), self.prior)
        place = self.place(describe_lines(texts))
        return logistic(self.curve[0] * place + self.curve[1])


def fit_field(lines: Lines, labels: np.ndarray) -> QualityModel:
    """Maximum likelihood with every line of a text labelled as the text is, by gradient steps (Adam)."""
    prior = float(labels.mean()) if len(labels) else 0.5
    if prior in (0.0, 1.0) or not len(labels):
        return QualityModel(prior)
    inputs = with_neighbours(lines)
    centre, spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    centre[-1], spread[-1] = 0, 1
    inputs = (inputs - centre) / spread
    truth, chain = np.repeat(labels, lines.counts).astype(float), Chain(lines.counts)
    kept = np.bincount(labels.astype(int), weights=lines.counts - 1, minlength=2)
    point = np.zeros(inputs.shape[1] + 4)
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, STEPS + 1):
        good, pairs = chain.marginals(inputs @ point[:-4], point[-4:].reshape(2, 2))
        slope = np.r_[inputs.T @ (truth - good), (np.diag(kept) - pairs).ravel()] / len(truth) - PENALTY * point
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        point += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model = QualityModel(prior, centre, spread, point[:-4], point[-4:].reshape(2, 2))
    model.curve = fit_logistic(model.place(lines)[:, None], labels)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS, lines: int = TRAINING_LINES) -> QualityModel:
    """Fit on at most ``limit`` labelled documents of ``lines`` lines in all.

    ``documents`` has doc_id and text, ``labels`` doc_id and a 0/1 label; rows with a null in either are
    not used. Without both labels the model scores every text by the share of label 1, or 0.5.
    """
    texts = documents.where("text is not null").select("doc_id", "text")
    known = labels.where("doc_id is not null and label is not null").join(texts.select("doc_id").distinct().hint("merge"), "doc_id")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    @F.arrow_udf("struct<features: binary, lengths: binary, lines: int>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for text in texts.to_pylist():
                own = describe_lines([text])
                row = own.features.astype(np.float32).tobytes(), own.lengths.tobytes(), int(own.counts[0])
                rows.append(dict(zip(("features", "lengths", "lines"), row, strict=True)))
            yield pa.array(rows, pa.struct([("features", pa.binary()), ("lengths", pa.binary()), ("lines", pa.int32())]))

    described = describe.asNondeterministic()(F.col("text").cast("binary")).alias("l")
    described = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "label", described)  # at most ``limit`` ids and labels
    examples = materialize(described.withColumn("row", F.monotonically_increasing_id()), "quality-examples")
    chosen, taken = [], 0
    for row in examples.orderBy(F.xxhash64("doc_id"), "doc_id", "label", "row").select("row", "l.lines").collect():
        if taken + row["lines"] <= lines:
            chosen.append((row["row"],))
            taken += row["lines"]
    wanted = documents.sparkSession.createDataFrame(chosen, "row bigint")
    rows = examples.join(F.broadcast(wanted), "row").orderBy("doc_id", "label", "row").collect()
    if not rows:
        return QualityModel(0.5)
    features = np.concatenate([np.frombuffer(r["l"]["features"], np.float32) for r in rows])
    lengths = np.concatenate([np.frombuffer(r["l"]["lengths"]) for r in rows])
    counts = np.array([r["l"]["lines"] for r in rows])
    known = Lines(features.reshape(len(lengths), -1).astype(float), lengths, counts)
    return fit_field(known, np.array([r["label"] for r in rows]))


def quality_score(model: QualityModel, text: Column) -> Column:
    """The chance, 0 to 1, that a whole text is good; a null text is scored as an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.score(group) for group in text_groups(texts)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score.asNondeterministic()(text.cast("binary"))
