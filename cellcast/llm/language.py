"""Language of a text: averaged embeddings of hashed subwords under a linear softmax.

A subword is two, three or four neighbouring bytes of a lower-case word, its ends included. Stochastic
gradient descent learns embeddings and softmax on a bounded sample of labelled documents. A part of the
sample is kept back: it sets the temperature that turns outputs into chances, and the chance below which a
prediction is marked as uncertain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.llm.texts import GROUP_BYTES

#: Labelled documents in the training sample. Each comes as its distinct subwords, so at most 6 bytes a bucket.
SAMPLE_DOCUMENTS = 3000
BUCKETS = 1 << 15
WIDTH = 16
PASSES = 4
RATE = 0.5
#: Share of the documents kept back that may fall below the limit of certain predictions.
REJECTED = 0.005
UNKNOWN = "und"

#: Bytes of a subword; letters in either case, all others in ASCII count as the gap between words.
SIZES = (2, 3, 4)
LETTERS = np.zeros(256, np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def subwords(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, (places where subwords end, their buckets); places count the bytes of ``data``."""
    letters = LETTERS[np.frombuffer(data, np.uint8)]
    places = np.flatnonzero((letters > 0) | np.r_[True, letters[:-1] > 0])  # a gap counts once
    codes = letters[places].astype(np.uint32)
    inner, packed = codes > 0, codes
    for size in range(2, max(SIZES) + 1):
        packed = packed[1:] | (codes[: len(codes) - size + 1] << np.uint32(8 * (size - 1)))
        whole = np.ones(len(packed), bool)
        for back in range(1, size - 1):
            whole &= inner[back : len(inner) - size + 1 + back]
        if size in SIZES:
            mixed = (packed[whole] + np.uint32(size)) * np.uint32(2654435761)
            yield places[size - 1 :][whole], ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822519)) >> np.uint32(17)


def pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """(row numbers, starts, joined bytes) of whole texts in groups, or of one long text cut into parts.

    Cuts are at spaces, which belong to both parts, so no subword is lost; only a single word of a whole group's
    size is cut inside.
    """
    rows, starts, joined, size = [], [], [], 0
    for row, text in enumerate(texts):
        text = text.as_py() or b""
        if size and size + len(text) > GROUP_BYTES:
            yield np.array(rows), np.array(starts), b"\0".join(joined) + b"\0"
            rows, starts, joined, size = [], [], [], 0
        while len(text) > GROUP_BYTES:
            cut = text.rfind(b" ", 1, GROUP_BYTES) + 1 or GROUP_BYTES
            yield np.array([row]), np.array([0]), text[:cut]
            text = text[cut - 1 :]
        rows.append(row)
        starts.append(size)
        joined.append(text)
        size += len(text) + 1
    if rows:
        yield np.array(rows), np.array(starts), b"\0".join(joined) + b"\0"


def softmax(outputs: np.ndarray) -> np.ndarray:
    chances = np.exp(outputs - outputs.max(axis=-1, keepdims=True))
    return chances / chances.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages in order, each bucket's part in their outputs, and what calibration found."""

    languages: list[str]
    outputs: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    limit: float = 0.0

    def chances(self, texts: pa.Array) -> np.ndarray:
        """[texts, languages]; a text without subwords gets the chances that the bias gives."""
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for rows, starts, data in pieces(texts):
            for places, buckets in subwords(data):
                if len(places):
                    cuts = np.searchsorted(places, starts)
                    used = np.diff(np.r_[cuts, len(places)])
                    counts[rows] += used
                    some = used > 0
                    for k, part in enumerate(self.outputs):
                        sums[rows[some], k] += np.add.reduceat(part[buckets], cuts[some], dtype=np.float64)
        return softmax((sums / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature)


def as_examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's distinct buckets and their shares of its subwords."""
    for rows in batches:
        found = []
        for text in rows["text"]:
            counts = np.zeros(BUCKETS, np.int64)
            for _, _, data in pieces(pa.array([text], pa.binary())):
                for _, buckets in subwords(data):
                    counts += np.bincount(buckets, minlength=BUCKETS)
            used = np.flatnonzero(counts)
            shares = (counts[used] / max(counts.sum(), 1)).astype(np.float32)
            found.append((used.astype(np.uint16).tobytes(), shares.tobytes()))
        yield pd.DataFrame({"lang": rows["lang"], "kept_back": rows["kept_back"]}).assign(
            buckets=[b for b, _ in found], shares=[s for _, s in found]
        )


def fit_softmax(examples: list[tuple[int, np.ndarray, np.ndarray]], languages: int, seed: int = 0):
    """(embeddings @ weights, bias) after ``PASSES`` over (language, buckets, shares) examples, one at a time."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 1, (BUCKETS, WIDTH)).astype(np.float32)
    weights, bias = np.zeros((WIDTH, languages), np.float32), np.zeros(languages, np.float32)
    for step in range(PASSES):
        rate = RATE * (1 - step / PASSES)
        for i in rng.permutation(len(examples)):
            language, buckets, shares = examples[i]
            vectors = embeddings[buckets]
            average = shares @ vectors
            error = softmax(average @ weights + bias)
            error[language] -= 1
            # divided by the squared shares, a document moves its average alike, however many subwords it has
            back = rate / (shares @ shares) * (weights @ error)
            weights -= rate * np.outer(average, error)
            bias -= 0.01 * rate * error
            embeddings[buckets] = vectors - shares[:, None] * back
    return embeddings @ weights, bias


def calibrate(outputs: np.ndarray, languages: np.ndarray) -> tuple[float, float]:
    """(temperature of the highest likelihood, chance that all but ``REJECTED`` of the predictions reach)."""
    rows = np.arange(len(outputs))
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(np.maximum(softmax(outputs / t)[rows, languages], 1e-12)).sum() for t in tried]
    temperature = float(tried[int(np.argmin(loss))])
    return temperature, float(np.quantile(softmax(outputs / temperature).max(axis=1), REJECTED))


def prepared(text: Column) -> Column:
    return F.lower(text).cast("binary")


def fit_language(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from documents (doc_id, text, lang) with a text and a language, about ``sample`` of them.

    Languages get equal shares of the sample as far as they have documents; a hash of the text picks them.
    """
    labelled = documents.where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy("lang").collect()}  # one row a language
    languages = list(counts)
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((len(languages), BUCKETS), np.float32), np.zeros(len(languages)))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / len(counts) / n))))
    place = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 20)) / (1 << 20)
    rows = (
        labelled.where(place < share[F.col("lang")])
        .select(prepared(F.col("text")).alias("text"), "lang", (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("kept_back"))
        .mapInPandas(as_examples, "lang string, kept_back boolean, buckets binary, shares binary")
        .toPandas()
        .sort_values(["lang", "buckets", "shares"], ignore_index=True)  # the same order on every run
    )
    number = {lang: k for k, lang in enumerate(languages)}
    examples = [
        (number[r.lang], np.frombuffer(r.buckets, np.uint16), np.frombuffer(r.shares, np.float32))
        for r in rows.itertuples()
    ]
    held = rows["kept_back"].to_numpy()
    if held.all() or not held.any():  # too few to keep any back
        held = np.zeros(len(rows), bool)
    outputs, bias = fit_softmax([e for e, kept in zip(examples, held) if not kept], len(languages))
    tests = [e for e, kept in zip(examples, held) if kept] or examples
    temperature, limit = calibrate(np.stack([s @ outputs[b] + bias for _, b, s in tests]), np.array([k for k, _, _ in tests]))
    return LanguageModel(languages, np.ascontiguousarray(outputs.T), bias, temperature, limit)


def predict_language(model: LanguageModel, text: Column) -> Column:
    """struct(lang, score, certain) of a whole text.

    A null text, one without a letter, or any text if the model knows no language is ``und`` with score 0. ``certain``
    is false where the score is below the model's limit.
    """

    @F.arrow_udf("lang string, score double, certain boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chances = model.chances(texts)
            best = chances.argmax(axis=1)
            score = chances[np.arange(len(best)), best]
            names = pa.array(model.languages, pa.string()).take(pa.array(best))
            yield pa.StructArray.from_arrays([names, pa.array(score), pa.array(score >= model.limit)], ["lang", "score", "certain"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("certain"))
    if not model.languages:
        return unknown
    return F.when(text.rlike(r"\p{L}"), predict.asNondeterministic()(prepared(text))).otherwise(unknown)
