"""Repairs the structure of chat conversations with the cheapest edits.

A training conversation has an optional system turn, then user and assistant in turn, ending
with the assistant. Damaged ones are brought into that form by keeping, deleting or
re-labelling turns and by inserting empty ones. The edits are the shortest path through four
states (nothing yet, after system, after user, after assistant), found turn by turn.

The best path into each state is a leaf of a tree of backpointers. A node goes when nothing
refers to it any more, and once all leaves share an ancestor, the edits up to it are settled
and written. Only the unsettled end of a conversation is in memory, however long it is.

Equally cheap paths are told apart by their complete unsettled edits, read as text. No
such text begins another one, so their order never changes as both grow. It is therefore
kept as a rank for each leaf instead of being read anew at every turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.workers import ship_by_value

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# The turn that has to follow in each state, and the state it leads to.
_NEXT = {
    _START: ("user", _USER), _SYSTEM: ("user", _USER),
    _USER: ("assistant", _ASSISTANT), _ASSISTANT: ("user", _USER),
}
# Any state can follow the future of any other by deleting a system turn and inserting two
# turns at most, so a path further behind than that can never become the cheapest.
_MOST_BEHIND = COST[DELETE] + 2 * COST[INSERT]
# Turns to insert at the end of a conversation.
_MISSING = {_START: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}

_EDITS = pa.schema([
    ("conv_id", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()),
    ("cost", pa.int64()), ("turn", pa.int64()), ("given_role", pa.string()), ("fault", pa.string()),
])
_EDITS_DDL = (
    "conv_id long, edit string, role string, text string, cost long, turn long,"
    " given_role string, fault string"
)
_REPORT = pa.schema([
    ("conv_id", pa.int64()),
    *((name, pa.int64()) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")),
    ("audit", pa.string()), ("repaired_sha256", pa.string()),
])
_REPORT_DDL = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long,"
    " cost long, audit string, repaired_sha256 string"
)


@lru_cache(maxsize=None)
def _moves(initial: str, fault: str | None) -> list[tuple[int, str, int, int]]:
    """``(state before, edits, state after, cost)`` of every way past one turn."""
    late = TRUNCATED_COST if fault == TRUNCATED else 0
    moves = []
    for before in _NEXT:
        state = before
        for n in range(3):
            edits, cost = INSERT * n, COST[INSERT] * n
            moves.append((before, edits + DELETE, state, cost + COST[DELETE]))
            if fault not in (BLANK, DUPLICATE):
                role, after = _NEXT[state]
                moves.append((before, edits + REROLE, after, cost + COST[REROLE] + late))
                if initial == role[0]:
                    moves.append((before, edits + KEEP, after, cost + late))
                if initial == "s" and state == _START:
                    moves.append((before, edits + KEEP, _SYSTEM, cost + late))
            state = _NEXT[state][1]
    return moves


class _Node:
    """The edits at one turn, after those of ``parent``."""

    __slots__ = ("parent", "references", "state", "edits", "turn")

    def __init__(self, parent, state, edits, turn):
        self.parent, self.state, self.edits, self.turn = parent, state, edits, turn
        self.references = set()
        if parent:
            parent.references.add(self)

    def release(self) -> None:
        node = self
        while node.parent and not node.references:
            node.parent.references.discard(node)
            node.parent, node = None, node.parent


class Repair:
    """The repair of one conversation, fed turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.settled = _Node(None, _START, "", None)
        self.leaves = {_START: (0, 0, self.settled)}  # state: cost, rank, node

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        """Take the next turn and give the rows of all edits that are now settled."""
        best = {}
        for before, edits, after, cost in _moves(role[:1], fault):
            if before in self.leaves:
                so_far, rank, node = self.leaves[before]
                path = (so_far + cost, rank, edits)
                if after not in best or path < best[after][0]:
                    best[after] = path, node
        limit = min(path[0] for path, _ in best.values()) + _MOST_BEHIND
        order = sorted(
            (state for state in best if best[state][0][0] <= limit), key=lambda state: best[state][0][1:]
        )
        old, given = self.leaves, (turn, role, text, fault)
        self.leaves = {
            state: (best[state][0][0], rank, _Node(best[state][1], state, best[state][0][2], given))
            for rank, state in enumerate(order)
        }
        for _, _, node in old.values():
            node.release()
        while len(self.settled.references) == 1:
            (node,) = self.settled.references
            yield from self._rows(node)
            node.parent, self.settled = None, node

    def finish(self) -> Iterator[tuple]:
        """The rows of all other edits."""
        _, _, state = min(
            (cost + COST[INSERT] * _MISSING[state], rank, state)
            for state, (cost, rank, _) in self.leaves.items()
        )
        open_nodes, node = [], self.leaves[state][2]
        while node is not self.settled:
            open_nodes.append(node)
            node = node.parent
        for node in reversed(open_nodes):
            yield from self._rows(node)
        yield from self._rows(_Node(self.leaves[state][2], _START, INSERT * _MISSING[state], None))

    def _rows(self, node: _Node) -> Iterator[tuple]:
        state = node.parent.state
        for edit in node.edits:
            role, after = _NEXT[state]
            if edit == INSERT:
                state = after
                yield self.conv_id, edit, role, "", COST[edit], None, None, None
                continue
            turn, given, text, fault = node.turn
            late = TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0
            new = {KEEP: given, REROLE: role, DELETE: None}[edit]
            yield self.conv_id, edit, new, None if edit == DELETE else text, COST[edit] + late, turn, given, fault


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edits():
        repair = None
        for conv_id, *turn in _tuples(batches):
            if repair is None or repair.conv_id != conv_id:
                if repair:
                    yield from repair.finish()
                repair = Repair(conv_id)
            yield from repair.add(*turn)
        if repair:
            yield from repair.finish()

    return _batches(edits(), _EDITS)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """All edits, in order: ``conv_id, edit, role, text, cost, turn, given_role, fault``.

    ``edit`` is ``K`` (kept), ``R`` (other role), ``D`` (deleted) or ``I`` (inserted, with an
    empty text); ``role`` and ``text`` are those of the repaired turn. ``fault`` is ``blank``,
    ``duplicate`` (role and text seen earlier) or ``truncated`` (no closing ``.``, ``!`` or
    ``?``), the first that applies. Blank and duplicate turns are always deleted.

    Turns are taken by ``turn``, nulls first, then by role and text. A null role or text is
    empty, and rows without a ``conv_id`` form one conversation. All edits of a conversation
    stay in one partition and in order. An empty table gives an empty result; other columns
    are ignored.
    """
    ship_by_value()
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("seen"), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    faulty = turns.withColumn("seen", seen).select("conv_id", "turn", "role", "text", fault.alias("fault"))
    in_order = faulty.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return in_order.mapInArrow(_repair, _EDITS_DDL)


class _Report:
    """Counts and digests of one conversation's edits."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.cost, self.illegal, self.audit = conv_id, 0, 0, []
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first = self.last = self.before = None
        self.turns, self.digest, self.joint = 0, hashlib.sha256(), ""

    def add(self, edit, role, text, cost, turn, given, fault) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != DELETE:
            self.digest.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        if self.before is not None:
            self.illegal += self.before[:1] + given[:1] not in ("su", "ua", "au")
        self.before = given
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        counts = gaps, *self.faults.values(), self.illegal, self.cost
        return self.conv_id, *counts, "".join(self.audit), self.digest.hexdigest()


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reports():
        report = None
        for conv_id, *edit in _tuples(batches):
            if report is None or report.conv_id != conv_id:
                if report:
                    yield report.row()
                report = _Report(conv_id)
            report.add(*edit)
        if report:
            yield report.row()

    return _batches(reports(), _REPORT)


def repair_reports(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """What was wrong with every conversation and how it was repaired.

    One row for each distinct ``conv_id`` of ``conv_ids``: missing turn numbers (``gaps``),
    turns by fault, neighbours whose roles do not follow each other (``illegal``), the
    ``cost`` and letters of the edits (``audit``), and the SHA-256 of the repaired turns. A
    conversation without rows has zeros and the digest of an empty text.
    """
    reports = repair_conversations(conversations).mapInArrow(_report, _REPORT_DDL)
    ids = conv_ids.select(F.col("conv_id").cast("long").alias("id")).distinct()
    nothing = F.lit(hashlib.sha256().hexdigest())
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    return ids.join(reports, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"),
    )
