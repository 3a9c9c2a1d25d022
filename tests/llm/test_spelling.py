"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tillroll.llm import spelling

SCHEMA = "text string, word string, n string"


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b))) and len(b) == len(a) + 1


def expected(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in runs.items() if len(w) >= 6 and c >= 5}
    near = {w: [o for o in n if one_edit_apart(w, o)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def test_equals_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randrange(5, 11))) for _ in range(250)} | {"àéîõüÿ", "àéîõü÷", "ÀéîõüÝ"}
    words = sorted(words)
    texts = [" ".join([w] * (5 ** rng.randrange(4) * rng.randrange(1, 6))) for w in words]
    texts += ["Straßen-straßen_STRAßEN straßen7straßen straßem " * 2, None, "", "a" * 5000]
    texts += ["abcdefgh " * 700, "abcdefg " * 130, "abcdef " * 25, "xabcdef " * 5]
    got = spelling.spelling_variants(spark.createDataFrame([(t, None, None) for t in texts], SCHEMA))
    rows = sorted((tuple(r) for r in got.collect()), key=lambda r: r[0])
    want = expected(texts)
    assert rows == want
    assert ("xabcdef", "abcdef", "abcdefgh") in [r[:3] for r in want]


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
