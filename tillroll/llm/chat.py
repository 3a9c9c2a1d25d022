"""Conversations as training text, assembled column by column.

Template of a turn: ``### role: text</turn>`` and a line end. A backslash breaks up control
strings inside roles and texts, so they cannot pass for the template's own, and removing
the backslashes gives back the original.

Rows are dealt by conversation and sorted by turn. Each task then streams over them: for a
batch it computes where every header and text goes and copies the bytes into one buffer
allocated beforehand. A long conversation comes out in several parts, so memory does not
depend on its length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import ship_by_value

OPEN, COLON, CLOSE = "### ", ": ", "</turn>\n"
_BATCH_BYTES = 4_000_000
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): (.*)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    """Break up backslashes and control strings with a backslash; null becomes empty."""
    texts = pc.fill_null(texts, "")
    for plain, broken in (("\\", "\\\\"), ("#", "\\#"), ("</turn>", "<\\/turn>")):
        texts = pc.replace_substring(texts, plain, broken)
    return texts


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes, and the offsets of its rows in them."""
    column = pa.concat_arrays([column.cast(pa.large_string())])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def assemble(columns: list[pa.Array]) -> pa.Array:
    """Row-wise concatenation of string columns, copied into one preallocated buffer."""
    parts = [_bytes_of(c) for c in columns]
    lengths = np.stack([np.diff(offsets) for _, offsets in parts], axis=1)
    ends = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(int(ends[-1]), np.uint8)
    begins = ends[:-1].reshape(lengths.shape)
    for k, (data, offsets) in enumerate(parts):
        # Each source byte moves as far as its segment does.
        source = np.arange(offsets[0], offsets[-1])
        out[source + np.repeat(begins[:, k] - offsets[:-1], lengths[:, k])] = data[offsets[0] : offsets[-1]]
    rows = ends[:: len(columns)].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(rows), pa.py_buffer(out))


def format_turns(roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Formatted turns, and where in each (code points) the trained-on text starts and ends.

    Only assistant texts are trained on; other turns get an empty span.
    """
    n, roles_out = len(roles), pc.replace_substring(escape(roles), ":", "\\:")
    texts = escape(texts)
    fixed = lambda s: pa.array([s] * n, pa.string())
    turns = assemble([fixed(OPEN), roles_out, fixed(COLON), texts, fixed(CLOSE)])
    start = pc.add(pc.utf8_length(roles_out), len(OPEN) + len(COLON))
    trained = pc.fill_null(pc.equal(roles, "assistant"), False)
    end = pc.if_else(trained, pc.add(start, pc.utf8_length(texts)), start)
    return turns, start, end


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn_text, loss_start, loss_end``: a conversation's rows, in turn order.

    A conversation's text is its ``turn_text`` values one after another; they lie in one
    partition, in order. Equal turn numbers are ordered by role, then text; repeated rows
    are kept; a null role or text is empty; null ids form one conversation.
    """
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, int(len(batch) * _BATCH_BYTES / max(1, batch.nbytes)))
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                turns, start, end = format_turns(part["role"], part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["conv_id"], turns.cast(pa.string()), start.cast(pa.int32()), end.cast(pa.int32())],
                    ["conv_id", "turn_text", "loss_start", "loss_end"])

    dealt = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
    return dealt.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(
        run, "conv_id long, turn_text string, loss_start int, loss_end int")


class _Digest:
    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, turn: str, start: int, end: int) -> None:
        role, text = map(unescape, _TURN.fullmatch(turn).groups())
        trained = unescape(turn[start:end])
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(trained.encode())
        self.n_turns, self.loss_chars, self.chars = self.n_turns + 1, self.loss_chars + len(trained), self.chars + len(turn)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, read back from its formatted text."""
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in _DIGESTS.split(", "))])
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = _Digest(conv_id)
                current.add(*turn)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    return format_conversations(conversations).mapInArrow(run, _DIGESTS)
