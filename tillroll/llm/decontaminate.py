"""Benchmark passages in training documents, also edited ones.

Word n-grams of the test items are looked up in every document. Seeds made only of words
that most documents contain say nothing and are left out, so a seed always holds a rare
word. Where a seed matches, the item is aligned with the passage around it
(Smith-Waterman), which tolerates changed, added and missing words.

Test items are taken in blocks of bounded size; each block is sent to the executors and
compared with all documents, so neither documents nor items are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import share, shared, ship_by_value

SEED_WORDS = 4
MIN_SCORE = 0.5
BLOCK_CHARS = 8_000_000
COMMON_SHARE = 0.5
_WORDS = re.compile(r"\w+")
_MATCH, _MISMATCH, _GAP = 2, -1, 1
_RESULT = "doc_id long, item_id long, score double, word_start int, word_end int"


def split_words(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: share of the item's full score, start and end in ``passage``."""
    n = len(passage)
    steps = np.arange(n + 1) * _GAP
    row, start = np.zeros(n + 1, np.int64), np.arange(n + 1)
    best, span = 0, (0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, _MATCH, _MISMATCH)
        above = row[1:] - _GAP
        score = np.concatenate([[0], np.maximum(np.maximum(diagonal, above), 0)])
        origin = np.concatenate([[0], np.where(diagonal >= above, start[:-1], start[1:])])
        origin = np.where(score > 0, origin, np.arange(n + 1))
        # A gap in the item carries a score to the right at a fixed cost per word.
        carried = np.maximum.accumulate(score + steps)
        source = np.maximum.accumulate(np.where(score + steps == carried, np.arange(n + 1), 0))
        row, start = carried - steps, origin[source]
        if (top := int(row.argmax())) and row[top] > best:
            best, span = int(row[top]), (int(start[top]), top)
    return best / (_MATCH * max(1, len(item))), *span


class ItemBlock:
    """Seeds of a block of test items, for lookups in numpy."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.words: dict[str, int] = {}
        self.items = []
        for item_id, text in items:
            ids = [self.words.setdefault(w, len(self.words)) for w in split_words(text)]
            self.items.append((item_id, np.array(ids, dtype=np.int64)))

    def index(self, common: np.ndarray) -> None:
        """Seeds of every item, but for those made of ``common`` words alone.

        An item left without any seed keeps them all.
        """
        codes, owners, places = [], [], []
        for k, (_, ids) in enumerate(self.items):
            found = self.seeds(ids)
            rare = ~np.lib.stride_tricks.sliding_window_view(common[ids], SEED_WORDS).all(1) if len(found) else np.zeros(0, bool)
            at = np.flatnonzero(rare) if rare.any() else np.arange(len(found))
            codes.append(found[at])
            owners.append(np.full(len(at), k))
            places.append(at)
        code = np.concatenate([*codes, np.zeros(0, np.uint64)]).astype(np.uint64)
        order = np.argsort(code, kind="stable")
        self.code = code[order]
        self.owner = np.concatenate([*owners, np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.place = np.concatenate([*places, np.zeros(0, np.int64)]).astype(np.int64)[order]

    @staticmethod
    def seeds(ids: np.ndarray) -> np.ndarray:
        """A mixed 64-bit code for every run of seed words; alignment settles collisions."""
        n = max(0, len(ids) - SEED_WORDS + 1)
        code = np.zeros(n, np.uint64)
        for i in range(SEED_WORDS):
            code = code * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n].astype(np.uint64) + np.uint64(1)
        return code

    def encode(self, text: str | None) -> np.ndarray:
        get = self.words.get
        return np.array([get(w, -1) for w in split_words(text)], dtype=np.int64)

    def matches(self, text: str | None) -> Iterator[tuple[int, float, int, int]]:
        """``(item_id, score, word_start, word_end)``: each item's best passage."""
        ids = self.encode(text)
        code = self.seeds(ids)
        if not len(code) or not len(self.code):
            return
        known = np.lib.stride_tricks.sliding_window_view(ids >= 0, SEED_WORDS).all(1)
        at = np.flatnonzero(known)
        first, last = (np.searchsorted(self.code, code[at], side) for side in ("left", "right"))
        hits: dict[int, set[int]] = {}
        for i, a, b in zip(at[last > first], first[last > first], last[last > first]):
            for j in range(a, b):
                hits.setdefault(int(self.owner[j]), set()).add(int(i - self.place[j]))
        for k, begins in hits.items():
            item_id, item = self.items[k]
            slack = 5 + len(item) // 4
            best, end, start = (0.0, 0, 0), None, 0
            windows = []
            for begin in sorted(begins):
                low, high = max(0, begin - slack), min(len(ids), begin + len(item) + slack)
                if end is not None and low <= end:
                    end = max(end, high)
                else:
                    if end is not None:
                        windows.append((start, end))
                    start, end = low, high
            for low, high in [*windows, (start, end)]:
                score, a, b = align(item, ids[low:high])
                if score > best[0]:
                    best = score, low + a, low + b
            yield item_id, *best


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[ItemBlock]:
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter(F.length("text") > 0)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + total // block_chars
    for k in range(n):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).distinct()
        yield ItemBlock([tuple(r) for r in part.toLocalIterator()])


def _common_words(docs: DataFrame, block: ItemBlock) -> np.ndarray:
    """Which of the block's words occur in over half of all documents."""
    sent = share(docs.sparkSession, block)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(len(shared(sent).words) + 1, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[np.unique(shared(sent).encode(text))] += 1
                n += 1
        seen[-1] = n
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"word": at, "texts": seen[at]})

    # Encoding marks unknown words -1, the slot that then takes the number of texts.
    counts = docs.select("text").mapInPandas(count, "word long, texts long").groupBy("word").agg(
        F.sum("texts").alias("texts"))
    texts = np.zeros(len(block.words) + 1, np.int64)
    for row in counts.toLocalIterator():
        texts[row.word] = row.texts
    return texts[:-1] > COMMON_SHARE * texts[-1]


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``doc_id, item_id, score, word_start, word_end`` of every leaked test item.

    ``score`` is the alignment's share of the item's full score. Items shorter than a seed
    are too short to prove a leak and never match; null texts match nothing. Repeated rows
    of ``docs`` each give their matches.
    """
    ship_by_value()
    found = []
    for block in _blocks(benchmark, block_chars):
        block.index(_common_words(docs, block))
        sent = share(docs.sparkSession, block)

        def scan(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (doc_id, *m)
                    for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"])
                    for m in shared(sent).matches(text)
                    if m[1] >= min_score
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "word_start", "word_end"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64", "score": "float64", "word_start": "int32", "word_end": "int32"})

        found.append(docs.select("doc_id", "text").mapInPandas(scan, _RESULT))
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a test item, whatever their ids."""
    ship_by_value()
    kept = docs
    for block in _blocks(benchmark, BLOCK_CHARS):
        block.index(_common_words(docs, block))
        sent = share(docs.sparkSession, block)
        kept = kept.filter(_is_clean(sent)(F.col("text")))
    return kept


def _is_clean(sent: Broadcast) -> Callable[[Column], Column]:
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([all(m[1] < MIN_SCORE for m in shared(sent).matches(t)) for t in texts], dtype=bool)

    return F.pandas_udf(run, "boolean")
