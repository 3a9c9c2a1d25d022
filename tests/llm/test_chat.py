"""Chat formatting gives back every role and text, on made-up turns with control strings."""

from __future__ import annotations

import hashlib
import itertools

from tillroll.llm import chat


def test_roles_and_texts_come_back(spark):
    pieces = ["a: b", "\\", ":", "### x: ", "</turn>\n", "\\: ", "é", "assistant", "", None]
    rows = [(i, 0, *pair, "x") for i, pair in enumerate(itertools.product(pieces, pieces))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turn_text string")
    got = {r.conv_id: r.turns_sha256 for r in chat.conversation_digests(table).collect()}
    assert got == {i: hashlib.sha256(f"{role or ''}\n{text or ''}\n".encode()).hexdigest() for i, _, role, text, _ in rows}


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(none).collect() == []
