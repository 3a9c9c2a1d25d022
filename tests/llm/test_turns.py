"""Conversation repair against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re

from tillroll.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
SPACE = " \t\n\x0b\x0c\r"


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen
                   else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """``(cost, audit, repaired turns)`` by trying every edit at every turn."""
    found, marks = [], faults(rows)

    def go(at, cost, audit, kept):
        if found and cost > min(found)[0] or cost > 3 * len(rows):
            return
        initials = "".join(role[:1] or "?" for role, _ in kept)
        if not re.fullmatch(r"(s?(ua)*u?)?", initials):
            return
        if at == len(rows) and re.fullmatch(r"(s?(ua)+)?", initials):
            found.append((cost, audit, kept))
        for role in ("user", "assistant"):
            go(at, cost + 2, audit + "I", [*kept, (role, "")])
        if at < len(rows):
            _, role, text = rows[at]
            go(at + 1, cost + 3, audit + "D", kept)
            if marks[at] not in ("blank", "duplicate"):
                late = marks[at] == "truncated"
                go(at + 1, cost + late, audit + "K", [*kept, (role, text)])
                for other in ("user", "assistant"):
                    go(at + 1, cost + 2 + late, audit + "R", [*kept, (other, text)])

    go(0, 0, "", [])
    return min(found)


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    cost, audit, kept = cheapest(rows)
    known = {t for t, *_ in rows if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    marks, initials = faults(rows), [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return gaps, *(marks.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def test_equals_a_search_through_all_edits(spark):
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Hi.", "Why? \n", "well", "so\x85", " ", "", None]
    talks = {i: [(rng.choice([0, 1, 2, 3, 5, None]), rng.choices(roles, [6, 6, 2, 1, 1, 1])[0], rng.choice(texts))
                 for _ in range(rng.randrange(1, 7))] for i in range(300)}
    rows = [(i, *row, "x") for i, talk in talks.items() for row in talk]
    ids = spark.createDataFrame([(i,) for i in [*talks, 1000, 1000]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in turns.repair_reports(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    want = {i: expected(talk) for i, talk in talks.items()}
    want[1000] = (0,) * 6 + ("", hashlib.sha256().hexdigest())
    assert got == want


def test_long_conversation_is_settled_as_it_comes():
    repair, rows, settled, most = turns.Repair(1), [], 0, 0
    for i in range(20_000):
        new = list(repair.add(i, "user" if i % 2 == 0 or i % 97 == 0 else "assistant", f"{i}.", None))
        settled += sum(r[1] != "I" for r in new)
        rows += new
        most = max(most, i + 1 - settled)
    rows += repair.finish()
    assert most < 200
    kept = [r[2] for r in rows if r[1] != "D"]
    assert kept == ["user", "assistant"] * (len(kept) // 2)
    assert sum(r[1] != "I" for r in rows) == 20_000


def test_empty_table_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turns.repair_reports(none, none).collect() == []
    lone = spark.createDataFrame([(None, None, None, None, None), (None, None, "user", "Hi.", None)], SCHEMA)
    (row,) = turns.repair_reports(lone, lone).collect()
    assert (row.conv_id, row.blank, row.audit) == (None, 1, "DKI")
