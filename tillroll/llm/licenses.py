"""Licence statements in texts, wrapped over lines or not.

Two regressions over word n-grams read every sentence, however long. The first adds up each
word's evidence that a licence is granted; a statement is a stretch of words with enough of it.
The second names the statement's family, or none of those listed, and one of the family's
templates must agree. Its probabilities are calibrated on statements in wordings that it did not
learn from, licences of no listed family among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import share, shared, ship_by_value

UNKNOWN = "unknown"
# Versions stay whole, without their last zeros: 2.0 is 2, but 2.1 is not.
_WORDS = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_SILENT = {"the", "a", "an", "version", "v", "international"}
_SENTENCE_END = re.compile(r"[.!?][\"')\]]{0,3}\s(?=\s*[^\w\s]{0,3}\s?[A-Z])|\n[^\w\n]*\n")

# How each family is called, and texts that belong to it alone.
STATEMENTS = {
    "MIT": (["the MIT License", "the MIT/X11 license", "the Expat license"],
            ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"]),
    "Apache-2.0": (["the Apache License, Version 2.0", "the Apache Software License 2.0"], []),
    "MPL-2.0": (["the Mozilla Public License, v. 2.0"], []),
    "EPL-2.0": (["the Eclipse Public License 2.0"], []),
    "BSD": (["the BSD License", "the 3-clause BSD license", "BSD-2-Clause", "BSD-3-Clause"],
            ["Redistribution and use in source and binary forms, with or without modification, are permitted"]),
    "ISC": (["the ISC License"], ["Permission to use, copy, modify, and/or distribute this software for any purpose"]),
    "Unlicense": (["the Unlicense"], ["This is free and unencumbered software released into the public domain"]),
    "CC0-1.0": (["CC0 1.0", "CC0", "the Creative Commons Zero license"], []),
}
for _kind, _short, _version in [("", "GPL", "2.0"), ("", "GPL", "3.0"), ("Lesser ", "LGPL", "2.1"), ("Lesser ", "LGPL", "3.0"),
                                ("Affero ", "AGPL", "3.0")]:
    _name = f"the GNU {_kind}General Public License"
    STATEMENTS[f"{_short}-{_version}"] = ([
        f"{_name}, version {_version}", f"the GNU {_short} version {_version}", f"{_short}v{_version}",
        f"{_name} as published by the Free Software Foundation, either version {_version}",
        f"{_name} as published by the Free Software Foundation; version {_version}"], [])
for _short, _long in [("", ""), ("-NC", "-NonCommercial"), ("-SA", "-ShareAlike"), ("-ND", "-NoDerivatives"),
                      ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives")]:
    STATEMENTS[f"CC-BY{_short}-4.0"] = (
        [f"a Creative Commons Attribution{_long} 4.0 International License"], [])
for _family, (_names, _) in STATEMENTS.items():
    _names.append(_family)
_OTHERS = ["the GNU General Public License, version 1", "the GNU Lesser General Public License, version 4", "CC BY-SA 3.0",
           "CC BY-NC 2.5", "the Apache License 1.1", "the Mozilla Public License 1.1", "the Artistic License 2.0",
           "the Company Source License", "a Creative Commons Attribution 2.0 License", "the zlib license",
           *(f"{name}-{like}" for like in ["like terms", "style license"] for name in ["BSD", "MIT", "ISC", "GPL", "Apache"])]
_LEARNT = ["Released under {}.", "Licensed under {}", "This work is licensed under {}.", "distributed under the terms of {}",
           "SPDX-License-Identifier: {}", "License: {}", "{} licensed"]
_HELD_OUT = ["available under {} for everyone", "This program is published under {}, see the file",
             "redistribute it and modify it under the terms of {}"]
# Sentences with words of grants that grant nothing.
_MENTIONS = ["{} is older than most.", "Compare {} with the others", "Many people dislike {}."]
_ORDINARY = ["They were released under escort.", "She renewed her driving license last year", "The license was lost.",
             "Under the terms of the treaty the border moved.", "It was published under a false name.", "his license",
             "A license is required for every vehicle.", "The film was released in May.", "The goods were distributed by train.",
             "You may obtain a copy of the License at the address below", "See the License for the specific language",
             "The prisoners are under guard.", "under the table", "The doctor was licensed in two states.",
             "Bring tea and/or coffee.", "We can modify the plan and/or drop it, or wait", "This is free for you and others."]


def split_words(text: str) -> list[str]:
    """The words that tell licences apart, in lower case."""
    words = []
    for word in _WORDS.findall(text.lower().replace("licence", "license")):
        if word[0].isdigit():
            while word.endswith(".0"):
                word = word[:-2]
        elif word in ("gplv", "lgplv", "agplv"):
            word = word[:-1]
        if word not in _SILENT:
            words.append(word)
    return words


def ngrams(words: list[str]) -> set[str]:
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class Regression:
    """Softmax regression over the n-grams of word lists; those only ``more`` rows have are left out."""

    def __init__(self, rows: list[tuple[list[str], str]], more: list[tuple[list[str], str]] = [], epochs: int = 300,
                 rate: float = 0.5):
        self.classes = sorted({c for _, c in rows})
        self.place = {g: i for i, g in enumerate(sorted(set().union(*(ngrams(w) for w, _ in rows))))}
        x, y = self.table([*rows, *more])
        # Every class counts alike, however many examples it has.
        share_of = (y / y.sum(axis=0)).sum(axis=1, keepdims=True) / y.shape[1]
        self.weights = np.zeros((x.shape[1], y.shape[1]))
        for _ in range(epochs):
            self.weights -= rate * (x.T @ ((softmax(x @ self.weights) - y) * share_of) * 5 + 1e-4 * self.weights)

    def table(self, rows: list[tuple[list[str], str]]) -> tuple[np.ndarray, np.ndarray]:
        return np.stack([self.features(w) for w, _ in rows]), np.eye(len(self.classes))[[self.classes.index(c) for _, c in rows]]

    def features(self, words: list[str]) -> np.ndarray:
        x = np.zeros(len(self.place) + 1)
        x[[self.place[g] for g in ngrams(words) if g in self.place]] = 1
        x[-1] = 1
        return x


class LicenseModel:
    """Finds statements that grant a licence, and names their families."""

    def __init__(self, ordinary: list[str]):
        self.templates = {
            f: [(ngrams(split_words(t)), 1.0) for t in names] + [(ngrams(split_words(t)), 0.7) for t in texts]
            for f, (names, texts) in STATEMENTS.items()}
        names = [n for names, _ in STATEMENTS.values() for n in names] + _OTHERS
        texts = [t for _, texts in STATEMENTS.values() for t in texts]
        grants = [f.format(n) for n in names for f in _LEARNT] + texts
        others = [f.format(n) for n in names for f in _MENTIONS] + names + _ORDINARY * 5
        known = [(split_words(t), "grant") for t in grants] + [(split_words(t), "none") for t in others]
        found = Regression(known)
        # Some of the texts' own lines may grant a licence; those are no examples of ordinary ones.
        plain = [w for w in map(split_words, ordinary) if np.argmax(found.features(w) @ found.weights) == 1]
        found = Regression(known, [(w, "none") for w in plain])
        weights = found.weights[:, 0] - found.weights[:, 1]
        self.evidence = {g: float(weights[i]) for g, i in found.place.items()}
        self.needed = -float(weights[-1])
        # Pairs of words that alone suffice for a grant, whatever it names.
        own = set(split_words(" ".join(_LEARNT)))
        self.openings = {g for g in self.evidence if " " in g and own.issuperset(g.split())
                         and sum(self.evidence[x] for x in [g, *g.split()]) > self.needed}
        # The most that a word can add, with the word before it.
        self.most = {}
        for gram, value in self.evidence.items():
            word = gram.split()[-1]
            more = max(self.evidence[word], 0.0) + (max(value, 0.0) if " " in gram else 0.0)
            for spelt in (word, f"{word}.0", f"{word}v", word.replace("license", "licence")):
                self.most[spelt] = max(self.most.get(spelt, 0.0), more)
        self.family = Regression(self.examples(_LEARNT, _OTHERS[::2]))
        x, y = self.family.table(self.examples(_HELD_OUT, _OTHERS[1::2]))
        # So many right answers do not prove that the next one is certain.
        y += (1 / y.shape[1] - y) / (len(y) + 2)
        z = x @ self.family.weights
        self.heat = min(np.geomspace(0.05, 20, 100), key=lambda heat: -(np.log(softmax(z / heat) + 1e-12) * y).sum())

    @staticmethod
    def examples(frames: list[str], others: list[str]) -> list[tuple[list[str], str]]:
        rows = [(frame.format(n), f) for f, (names, _) in STATEMENTS.items() for n in names for frame in frames]
        rows += [(t, f) for f, (_, texts) in STATEMENTS.items() for t in texts]
        return [(split_words(t), f) for t, f in rows + [(frame.format(n), UNKNOWN) for n in others for frame in frames]]

    def statements(self, text: str) -> Iterator[tuple[int, str]]:
        """``(line number, statement)`` of everything in ``text`` that grants a licence."""
        start = line = counted = 0
        for end in [*(m.end() for m in _SENTENCE_END.finditer(text)), len(text)]:
            for grant, first, last in self.grants(text[start:end]):
                line += text.count("\n", counted, start + grant)
                counted = start + grant
                yield line, text[start + first : start + last]
            start = end

    def grants(self, sentence: str) -> Iterator[tuple[int, int, int]]:
        """Where each grant of a sentence begins, and the part of the sentence that is about it.

        A licence may be named before the words that grant it, so the first part begins with
        the sentence; others begin with their grant.
        """
        # Most sentences cannot reach the evidence needed, whatever the order of their words.
        if sum(map(self.most.get, _WORDS.findall(sentence.lower()), repeat(0.0))) <= self.needed:
            return
        placed = [(m.start(), word) for m in _WORDS.finditer(sentence) for word in split_words(m.group())]
        words = [word for _, word in placed]
        if sum(self.evidence.get(g, 0.0) for g in ngrams(words)) <= self.needed:
            return
        # The grant starts with the stretch of most evidence; every word costs a little, so it starts near.
        first = start = 0
        total = best = 0.0
        for i, word in enumerate(words):
            if total <= 0:
                total, start = 0.0, i
            total += self.evidence.get(word, 0.0) - 0.5 + self.evidence.get(f"{words[i - 1]} {word}" if i > start else "", 0.0)
            if total > best:
                best, first = total, start
        grant, begin, mark = placed[first][0], 0, None
        for (place, word), following in zip(placed[first:], words[first + 1 :]):
            if f"{word} {following}" in self.openings:
                # Another grant follows if the one before has named its licence.
                if mark is not None and self.classify(sentence[mark:place])[0] != UNKNOWN:
                    yield grant, begin, place
                    grant = begin = place
                mark = place
        yield grant, begin, len(sentence)

    def classify(self, statement: str) -> tuple[str, float, float]:
        """Family (or unknown), its probability, and the overlap with its best template.

        A family none of whose templates agrees is ruled out; its probability counts for unknown.
        """
        words = split_words(statement)
        found = ngrams(words)
        chance = dict(zip(self.family.classes, softmax(self.family.features(words) @ self.family.weights / self.heat).tolist()))
        overlap = {f: max((len(t & found) / len(t) for t, least in templates if len(t & found) >= least * len(t)), default=0.0)
                   for f, templates in self.templates.items()}
        family = max(chance, key=chance.get)
        if overlap.get(family):
            return family, chance[family], overlap[family]
        return UNKNOWN, 1 - sum(chance[f] for f, share in overlap.items() if share), 0.0


def license_statements(docs: DataFrame, sample_rows: int = 500) -> DataFrame:
    """``doc_id, line_no, family, probability, overlap`` of every licence statement.

    ``line_no`` is the line it starts on, from 0. Licences of no listed family are ``unknown``;
    null and empty texts have none. The first lines of at most ``sample_rows`` texts serve as
    ordinary sentences in training.
    """
    ship_by_value()
    sample = docs.select(F.substring_index("text", "\n", 1).alias("t")).filter(
        ~F.lower("t").contains("licen") & (F.length("t") < 2000)).limit(sample_rows)
    model = share(docs.sparkSession, LicenseModel([r.t for r in sample.collect()]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                for n, statement in shared(model).statements(text or ""):
                    rows.append((doc_id, n, *shared(model).classify(statement)))
            yield pd.DataFrame(rows, columns=["doc_id", "line_no", "family", "probability", "overlap"]).astype(
                {"doc_id": "Int64", "line_no": "int32", "probability": "float64", "overlap": "float64", "family": "object"})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, line_no int, family string, probability double, overlap double")
