"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import hashlib
import random

from tillroll.llm import passages


def test_equals_brute_force(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcé ", k=n))
    shared = [text(n) for n in (49, 60, 130, 400)]
    docs = [(i, text(rng.randrange(90)) + rng.choice(shared) + text(30) + rng.choice(shared)) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "a" * 300), (53, "a" * 120), (54, shared[3]), (55, shared[3])]
    first, expected = {}, {}
    for i, t in docs:
        data = (t or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        expected[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for group_bytes in (10**7, 1500):
        rows = passages.remove_repeated_passages(table, group_bytes).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == expected


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    passage = "".join(random.Random(2).choices("abcdefg ", k=90))
    rows = [(3, passage), (3, passage), (None, passage), (None, "x" + passage), (7, passage + "é")]
    schema = "doc_id long, text string"
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, schema), 100).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 90), (0, 90), (3, 0), (3, 0), (7, 90)]
    assert passages.remove_repeated_passages(spark.createDataFrame([], schema)).collect() == []
