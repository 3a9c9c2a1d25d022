"""Removal of repeated word sequences against a brute-force version."""

from __future__ import annotations

import random

from tillroll.llm import repeats

SCHEMA = "doc_id long, text string, kept string"


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Every window of 20 words against all windows that start earlier."""
    last = 2**63
    texts = [(last if i is None else i, (t or "").encode().split()) for i, t, *_ in rows]
    holders = {}
    for doc, words in texts:
        for at in range(len(words) - 19):
            w = tuple(words[at : at + 20])
            holders[w] = min(holders.get(w, last), doc)
    result = []
    for (doc, words), (doc_id, *_) in zip(texts, rows):
        gone, seen = [False] * len(words), set()
        for at in range(len(words) - 19):
            w = tuple(words[at : at + 20])
            if holders[w] < doc or w in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(w)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        result.append((doc_id, len(words), sum(gone), kept))
    return sorted(result, key=str)


def removed(spark, rows, group_bytes):
    docs = spark.createDataFrame(rows, SCHEMA)
    return sorted((tuple(r) for r in repeats.remove_repeated_words(docs, group_bytes).collect()), key=str)


def test_equals_brute_force(spark):
    rng = random.Random(7)
    text = lambda n: rng.choice([" ", "\n", " \t "]).join(rng.choices("ab É\x85 c d Ef g".split(" "), k=n))
    shared = [text(n) for n in (12, 19, 20, 21, 33, 150)]
    rows = [
        (i, " ".join([text(rng.randrange(25)), rng.choice(shared), text(rng.randrange(4)), rng.choice(shared)]), "x")
        for i in rng.sample(range(-40, 60), 70)
    ]
    rows += [(100, None, None), (101, "", "x"), (102, " \n", "x"), (103, "one", "x"), (104, "a " * 300, "x")]
    rows += [(None, shared[5], "x"), (None, shared[5], "x"), (None, shared[5] + " end", "x")]
    rows += [(200, text(60), "x")] * 3 + [(200, shared[4], "x"), (2**62, text(4000), "x")]
    want = brute_force(rows)
    assert sum(r[2] for r in want) > 1000
    assert removed(spark, rows, 10**7) == want
    assert removed(spark, rows, 700) == want


def test_a_passage_in_every_document_stays_once(spark):
    passage = " ".join(f"w{i}" for i in range(45))
    rows = [(i, f"{i} {passage} {i}", None) for i in range(500)]
    got = removed(spark, rows, 2000)
    assert got == brute_force(rows)
    assert sorted(r[2] for r in got) == [0] + [45] * 499


def test_empty_table(spark):
    assert removed(spark, [], 1000) == []
