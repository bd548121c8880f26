"""Repair of the turn structure of conversations at the least cost, as a stream over their rows.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.
Each row is kept (K), given another role (R) or deleted (D), and turns without text may be inserted (I). A
Viterbi search carries the cheapest edits for each state of that pattern. Its survivors share a tree of
backpointers with reference counts: edits are given out, and forgotten, as soon as all survivors descend
from them, so memory follows what is undecided, not the conversation.

Among equally cheap repairs the one whose letters come first in the alphabet wins. Survivors are numbered by the
order of their complete letters. None is the start of another, since each ends with its own edit of the same row,
so a tie is settled by these numbers, however far back the letters differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What the repaired turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
INSERT_COST, ROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
#: Most that the rest of a conversation can cost more from one state (row) than from another (column). A survivor
#: behind by more than that has lost.
LEAD = ((0, 0, 2, 0), (7, 0, 2, 4), (5, 2, 0, 2), (3, 0, 2, 0))

SPACE = r"\x20\x09-\x0D"
EDITS = "conv_id bigint, turn bigint, edit string, was string, role string, text string, fault string, cost int"
SUMMARY = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


@cache
def moves(state: int, initial: str, fault: str | None) -> list[tuple[int, str, str | None, int]]:
    """(cost, letters, new role, next state) of every edit of a row, after up to two insertions."""
    found, spent, letters = [], 0, ""
    for _ in range(3):
        late = TRUNCATED_COST if fault == "truncated" else 0
        found.append((spent + DELETE_COST, letters + "D", None, state))
        if fault not in ("blank", "duplicate"):
            role, after = FOLLOWS[state]
            found.append((spent + ROLE_COST + late, letters + "R", role, after))
            if initial == "s" and state == NOTHING:
                found.append((spent + late, letters + "K", None, SYSTEM))
            elif initial == role[0]:
                found.append((spent + late, letters + "K", None, after))
        state, spent, letters = FOLLOWS[state][1], spent + INSERT_COST, letters + "I"
    return found


class Node:
    """One row's edit; ``children`` are the edits of the next row that build on it."""

    __slots__ = ("parent", "children", "state", "letters", "role", "row", "uses")

    def __init__(self, parent: Node | None, state: int, letters: str = "", role: str | None = None, row: tuple | None = None):
        self.parent, self.state, self.letters, self.role, self.row = parent, state, letters, role, row
        self.children: set[Node] = set()
        self.uses = 1  # by a survivor; each child is one more


class Repair:
    """The search over one conversation: ``add`` its rows in order, then ``finish``; both return decided edits."""

    def __init__(self):
        self.root = Node(None, NOTHING)
        self.best = {NOTHING: (0, 0, self.root)}  # state: (cost, place in the order of letters, node)

    def add(self, row: tuple, initial: str, fault: str | None) -> list[tuple]:
        ways: dict[int, tuple] = {}
        for state, (cost, place, node) in self.best.items():
            for more, letters, role, after in moves(state, initial, fault):
                way = (cost + more, place, letters, role, node)
                if after not in ways or way[:3] < ways[after][:3]:
                    ways[after] = way
        cheapest = [(way[0], state) for state, way in ways.items()]
        ways = {s: way for s, way in ways.items() if all(way[0] <= cost + LEAD[other][s] for cost, other in cheapest)}
        before, self.best = self.best, {}
        for place, (state, way) in enumerate(sorted(ways.items(), key=lambda item: item[1][1:3])):
            cost, _, letters, role, parent = way
            node = Node(parent, state, letters, role, row)
            parent.children.add(node)
            parent.uses += 1
            self.best[state] = (cost, place, node)
        for _, _, node in before.values():
            self.release(node)
        return self.decided()

    def release(self, node: Node) -> None:
        """Give up one use; what nothing uses any more leaves the tree."""
        node.uses -= 1
        while node.uses == 0 and node.parent is not None:
            parent = node.parent
            parent.children.discard(node)
            parent.uses -= 1
            node = parent

    def decided(self) -> list[tuple]:
        """Edits that all survivors share, in order; the last of them becomes the root."""
        out = []
        while self.root.uses == 1 and len(self.root.children) == 1:
            (child,) = self.root.children
            out += edits(self.root.state, child)
            child.parent, self.root = None, child
        return out

    def finish(self) -> list[tuple]:
        """Choose the cheapest survivor, completed by insertions, and give out the rest."""
        ends = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
        _, _, letters, state = min((cost + INSERT_COST * len(ends[s]), place, ends[s], s) for s, (cost, place, _) in self.best.items())
        node = self.best[state][2]
        for other, (_, _, lost) in self.best.items():
            if other != state:
                self.release(lost)
        path = []
        while node is not self.root:
            path.append(node)
            node = node.parent
        out = []
        for node in reversed(path):
            out += edits(node.parent.state, node)
        return out + insertions(state, letters)


def insertions(state: int, letters: str) -> list[tuple]:
    """Rows (turn, edit, was, role, text, fault, cost) of inserted turns."""
    out = []
    for _ in letters:
        role, state = FOLLOWS[state]
        out.append((None, "I", None, role, "", None, INSERT_COST))
    return out


def edits(state: int, node: Node) -> list[tuple]:
    """Rows of one node: its insertions, then what became of its row."""
    turn, role, text, fault = node.row
    edit = node.letters[-1]
    cost = {"K": 0, "R": ROLE_COST, "D": DELETE_COST}[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
    return insertions(state, node.letters[:-1]) + [(turn, edit, role, node.role or role, text, fault, cost)]


def ordered_rows(turns: DataFrame) -> DataFrame:
    """Rows of a conversation together and in order, each with its first fault.

    Order is by turn, nulls first, then by role and text. A null role or text is one space.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    )
    repeated = F.col("fault").eqNullSafe("duplicate")  # of equal rows the first is not the repeat
    return rows.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", repeated)


def record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000, characters: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    batch, held = [], 0
    for row in rows:
        batch.append(row)
        held += sum(len(value) for value in row if isinstance(value, str))
        if len(batch) == size or held > characters:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*batch), schema)], schema=schema)
            batch, held = [], 0
    if batch:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*batch), schema)], schema=schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


EDIT_TYPES = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64())]
    + [(name, pa.string()) for name in ("edit", "was", "role", "text", "fault")]
    + [("cost", pa.int32())]
)
SUMMARY_TYPES = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def repair_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def stream() -> Iterator[tuple]:
        repair, current = None, None
        for conv_id, turn, role, text, fault in rows_of(batches):
            if repair is None or conv_id != current:
                if repair:
                    yield from ((current, *edit) for edit in repair.finish())
                repair, current = Repair(), conv_id
            yield from ((conv_id, *edit) for edit in repair.add((turn, role, text, fault), role[:1], fault))
        if repair:
            yield from ((current, *edit) for edit in repair.finish())

    yield from record_batches(stream(), EDIT_TYPES)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each edit (conv_id, turn, edit, was, role, text, fault, cost) of conversations.

    ``turns`` has conv_id, turn, role and text. A conversation's edits lie in one partition, one after
    another in order: rows with K and R, and inserted ones (I, without a turn), are the repaired conversation; rows
    with D are not part of it. ``was`` is the role before. Blank rows and repeats of an earlier role and text are always
    deleted. Rows without a conv_id are one conversation; an empty role can't be kept. While a long run of rows has only
    roles that can't be kept, their repair depends on the end of the run, and so long they are held.
    """
    return ordered_rows(turns).mapInArrow(repair_turns, EDITS)


class Summary:
    """What is known of a conversation from its edits so far."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.first, self.last, self.turns = conv_id, None, None, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = 0
        self.before: str | None = None
        self.audit: list[str] = []
        self.digest, self.any = hashlib.sha256(), False

    def add(self, turn, edit, was, role, text, fault, cost) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            self.illegal += self.before is not None and self.before + was[:1] not in ("su", "ua", "au")
            self.before = was[:1]
        if edit != "D":
            self.digest.update(f"{chr(10) * self.any}{role}:{text}".encode())
            self.any = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def stream() -> Iterator[tuple]:
        summary = None
        for conv_id, *edit in rows_of(batches):
            if summary is None or conv_id != summary.conv_id:
                if summary:
                    yield summary.row()
                summary = Summary(conv_id)
            summary.add(*edit)
        if summary:
            yield summary.row()

    yield from record_batches(stream(), SUMMARY_TYPES)


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``: faults found, cost, edits and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours whose roles can't
    follow each other, both before the repair. The digest is SHA-256 of the repaired ``role:text`` lines.
    """
    return repaired.mapInArrow(summarise, SUMMARY)
