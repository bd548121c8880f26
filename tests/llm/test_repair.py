"""Conversation repair against an exhaustive search over edits, on made-up turns with odd rows."""

import hashlib
import itertools
import random
import re

from cellcast.llm.repair import Repair, repair_conversations, summarise_repairs

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string, edit int"
INSERTS = [roles for k in range(3) for roles in itertools.product("ua", repeat=k)]


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, letters, repaired roles and texts) over every combination of edits."""
    best = None
    marks = faults(rows)

    def search(i, cost, letters, turns):
        nonlocal best
        if best and cost > best[0]:
            return
        for inserted in INSERTS:
            new, spent, log = turns + [(r, "") for r in inserted], cost + 2 * len(inserted), letters + "I" * len(inserted)
            if i == len(rows):
                if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in new)) and (best is None or (spent, log) < best[:2]):
                    best = spent, log, new
                continue
            (role, text), late = rows[i], marks[i] == "truncated"
            search(i + 1, spent + 3, log + "D", new)
            if marks[i] not in ("blank", "duplicate"):
                search(i + 1, spent + late, log + "K", new + [(role, text)])
                for other in "ua":
                    search(i + 1, spent + 2 + late, log + "R", new + [(other, text)])

    search(0, 0, "", [])
    return best


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up(rng, length):
    return [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No!", "well", " ", "So?"])) for _ in range(length)]


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(3)
    for _ in range(120):
        rows = made_up(rng, rng.randint(0, 4))
        repair, found = Repair(), []
        for i, ((role, text), fault) in enumerate(zip(rows, faults(rows))):
            found += repair.add((i, role, text, fault), role[0], fault)
        found += repair.finish()
        cost, letters, turns = cheapest(rows)
        assert (sum(e[-1] for e in found), "".join(e[1] for e in found)) == (cost, letters), rows
        assert [(e[3][0], e[4]) for e in found if e[1] != "D"] == [(r[0], t) for r, t in turns]


def test_decided_edits_leave_memory():
    repair, waiting, longest = Repair(), 0, 0
    for i in range(5000):
        role = "assistant" if i % 2 and i % 7 else "user"
        waiting += 1 - sum(e[1] != "I" for e in repair.add((i, role, f"{i}.", None), role[0], None))
        longest = max(longest, waiting)
    assert longest < 20


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi."), (1, 5, "user", "And?"),
        (2, None, None, None), (2, 3, "user", "Cut of"), (2, 3, "user", "Cut of"), (2, 4, "assistant", "é." * 3000),
        (None, 1, "", "Who?"),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = {r["conv_id"]: r for r in summarise_repairs(repair_conversations(turns)).collect()}
    assert tuple(found[1])[1:8] == (2, 0, 0, 0, 0, 2, "KKKKI")
    assert found[1]["repaired_sha256"] == digest("system:Be kind.\nuser:Hello.\nassistant:Hi.\nuser:And?\nassistant:")
    assert tuple(found[2])[1:8] == (0, 1, 1, 1, 2, 7, "DKDK")
    assert found[2]["repaired_sha256"] == digest("user:Cut of\nassistant:" + "é." * 3000)
    assert (found[None]["cost"], found[None]["audit"]) == (3, "D")
    assert found[None]["repaired_sha256"] == digest("")
    assert summarise_repairs(repair_conversations(turns.limit(0))).count() == 0
