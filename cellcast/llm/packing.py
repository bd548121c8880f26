"""Pack tokenised documents into fixed-length training sequences by rounds of best-fit packing.

Each task packs its own pieces with best-fit decreasing. Sequences that are nearly full are done; the
others become items of the next round, which packs them in fewer, fuller tasks. Only counts reach the
driver, and a task never holds more than ``ITEMS_PER_TASK`` items, however many documents there are.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.session import materialize

ITEMS_PER_TASK = 50_000
#: A sequence with at most this share of its capacity free takes no part in further rounds.
NEARLY_FULL = 0.002
#: Distinct runs whose ids a process remembers before it starts anew; later stages share its memory with them.
REMEMBERED_RUNS = 200_000

PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"
#: A piece inside a sequence row: members are kept as these records, back to back.
MEMBER = np.dtype(
    [("doc_id", "<i8"), ("no_id", "?"), ("piece", "<i4"), ("start", "<i8"), ("length", "<i8"), ("ids_crc32", "<i8")]
)
MEMBER_ROWS = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
)


#: How the word-level vocabulary cuts lower-case Latin-1 text: contractions, letters, single digits, other marks.
LATIN_RUNS = re.compile(
    r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿªµº]+|[0-9²³¹¼½¾]|[^\t-\r \x85\xa0a-zß-öø-ÿªµº0-9²³¹¼½¾]+"
)
#: Byte-level vocabularies write a printable byte as its Latin-1 character and the others, in order, from 256 on.
UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(UNPRINTABLE)}
#: Text on which a vocabulary shows whether it cuts text that way.
SAMPLE = "Don't STOP: the 42nd café's naïve x_1 = [½ñ]!!\tOk\n\n  end... 's 'Tis ÀÉ\xa0ß"


class RunIds(dict):
    """Ids of runs of letters or marks, as 32-bit bytes, by the vocabulary's merges; filled on demand."""

    def __init__(self, tokenizer):
        self.merge = tokenizer.model.tokenize

    def __missing__(self, run: str) -> bytes:
        tokens = self.merge(run.encode().decode("latin-1").translate(BYTE_CHARACTERS))
        ids = self[run] = array("I", [t.id for t in tokens]).tobytes()
        return ids


class WordEncoder:
    """Token ids of a text as little-endian 32-bit bytes, the same as the tokenizer's own.

    Texts repeat most of their words, so under a vocabulary that cuts Latin text as ``LATIN_RUNS`` does,
    each distinct run is merged once and then looked up. Words with other characters, and all texts
    under other vocabularies, go through the tokenizer itself.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ids = RunIds(self.tokenizer)
        self.by_runs = self.run_ids(SAMPLE) == self.whole_ids(SAMPLE)

    def whole_ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def run_ids(self, text: str) -> bytes:
        return b"".join(map(self.ids.__getitem__, LATIN_RUNS.findall(text.lower())))

    def encode(self, text: str) -> bytes:
        if not self.by_runs or "<|" in text:  # the names of special tokens are written so
            return self.whole_ids(text)
        if len(self.ids) > REMEMBERED_RUNS:
            self.ids.clear()
        if is_latin(text):
            return self.run_ids(text)
        words = text.replace("\n", " ").split(" ")
        return b"".join(self.run_ids(w) if is_latin(w) else self.whole_ids(w) for w in words)


def is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, which keeps its words from one task to the next."""
    return WordEncoder(path)


def token_pieces(tokenizer: str, capacity: int, end_id: int):
    """A column function: the pieces of a text's ids plus ``end_id``, cut only if over ``capacity``."""
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf(PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(tokenizer)
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.encode(text.as_py() or "") + end
                cuts = [ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
                rows.append(
                    [
                        {"piece": i, "start": i * capacity, "length": len(c) // 4, "ids_crc32": zlib.crc32(c)}
                        for i, c in enumerate(cuts)
                    ]
                )
            yield pa.array(
                rows,
                pa.list_(
                    pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
                ),
            )

    return pieces.asNondeterministic()  # else each field of a piece would tokenise again


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Item numbers by bin: longest item first, each into the fullest bin that still has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has r free
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[target].append(item)
        else:
            room, target = capacity, len(bins)
            bins.append([item])
        by_room[room - length].append(target)
        rooms |= 1 << (room - length)
    return bins


def pack_task(capacity: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            lengths = np.concatenate([b["used"].to_numpy(np.int64) for b in rows])
            members = [m for b in rows for m in b["members"]]
            bins = best_fit(lengths, capacity)
            for i in range(0, len(bins), 10_000):
                part = bins[i : i + 10_000]
                yield pd.DataFrame(
                    {"used": [int(lengths[b].sum()) for b in part], "members": [b"".join(members[j] for j in b) for b in part]}
                )

    return pack


def as_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A piece as a sequence that holds nothing else."""
    for rows in batches:
        record = np.zeros(len(rows), MEMBER)
        record["no_id"] = rows["doc_id"].isna()
        record["doc_id"] = rows["doc_id"].fillna(0).astype("int64")
        for name in ("piece", "start", "length", "ids_crc32"):
            record[name] = rows[name]
        yield pd.DataFrame({"used": rows["length"], "members": [r.tobytes() for r in record]})


def as_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sequences back to one row for each piece, with its place."""
    for rows in batches:
        if not len(rows):
            continue
        records = [np.frombuffer(m, MEMBER) for m in rows["members"]]
        out = np.concatenate(records)
        offsets = np.concatenate([np.cumsum(r["length"]) - r["length"] for r in records])
        ids = pd.Series(out["doc_id"], dtype="Int64").mask(out["no_id"])
        yield pd.DataFrame(
            {"doc_id": ids}
            | {name: out[name] for name in ("piece", "start", "length", "ids_crc32")}
            | {"sequence_id": np.repeat(rows["sequence_id"].to_numpy(), [len(r) for r in records]), "offset": offsets}
        )


def pack_sequences(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    items_per_task: int = ITEMS_PER_TASK,
) -> DataFrame:
    """One row for each piece of a document: which sequence holds it, and where.

    ``tokenizer`` is the path of a ``tokenizers`` file, present on every executor. A null or empty
    text is the end id alone. Repeated rows and rows without an id are packed like any other. Other
    columns of the input are ignored; an empty table gives an empty result.
    """
    pieces = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.explode(token_pieces(tokenizer, capacity, end_id)(F.col(text))).alias("p"),
    ).select("doc_id", "p.*")
    schema = "used bigint, members binary"
    left = materialize(pieces.mapInPandas(as_items, schema), "pieces")
    count, done = left.count(), []
    while True:
        tasks = max(1, -(-count // items_per_task))
        packed = left.repartition(tasks, F.xxhash64("members")).mapInPandas(pack_task(capacity), schema)
        packed = materialize(packed, "sequences")
        full = F.col("used") >= capacity * (1 - NEARLY_FULL)
        rest = packed.where(~full)
        before, count = count, rest.count()
        # fewer items in as many tasks, or hardly fewer: another round would not save sequences
        if tasks == 1 or count > 0.98 * before:
            done.append(packed)
            break
        done.append(packed.where(full))
        left = rest
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.union(more)
    return sequences.withColumn("sequence_id", F.monotonically_increasing_id()).mapInPandas(as_rows, MEMBER_ROWS)
