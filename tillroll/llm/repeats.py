"""Removal of word sequences that the corpus already holds, by fixed-block anchors.

A window is 20 consecutive words. Wherever a window stands, it covers one whole block of the
grid that cuts its document into blocks of 10 words. So the blocks of that grid are indexed,
and every rolling run of 10 words in the corpus looks itself up: a repeated window always has
such a hit. Hits are then extended: all windows around them are compared by a 128-bit hash,
and what the first holder of a window keeps, all later ones lose.

Documents are dealt into groups of a bounded size. A group never sends texts to the others,
only packed, sorted hashes, each once however often it occurs in the group; it gets back what
the other groups know about them. A passage that stands in a third of all documents therefore
costs one hash a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import ship_by_value

WINDOW = 20
BLOCK = WINDOW // 2
GROUP_BYTES = 8_000_000
_NO_ID = 2**63 - 1
_ALIGNED, _TWICE = np.uint64(1), np.uint64(2)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _rolling(words: np.ndarray, size: int, factor: np.uint64) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    n = max(len(words) - size + 1, 0)
    h = np.zeros(n, np.uint64)
    for i in range(size if n else 0):
        h = h * factor + words[i : i + n]
    return _mixed(h)


def _packed(values: np.ndarray, width: int) -> bytes:
    """Sorted numbers byte by byte: first all highest bytes, which hardly differ."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :].T.tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    columns = np.frombuffer(data, np.uint8).reshape(width, -1)
    octets = np.zeros((columns.shape[1], 8), np.uint8)
    octets[:, 8 - width :] = columns.T
    return octets.view(">u8").ravel().astype(np.uint64)


class _Group:
    """The words of a group of texts, one after the other."""

    def __init__(self, texts: pd.Series):
        self.words, lengths, numbers = [], [], {}
        codes = []
        for text in texts:
            found = (text or "").encode().split()
            self.words.append(found)
            lengths.append(len(found))
            codes += [numbers.setdefault(w, len(numbers)) for w in found]
        hashed = b"".join(xxhash.xxh3_128_digest(w) for w in numbers)
        both = np.frombuffer(hashed, "<u8").reshape(-1, 2)
        self.hashes = both[np.array(codes, np.int64)]
        self.starts = np.cumsum([0, *lengths])
        self.row = np.repeat(np.arange(len(lengths)), lengths)

    def _whole(self, size: int) -> np.ndarray:
        """Which runs of ``size`` words lie within one text."""
        n = max(len(self.row) - size + 1, 0)
        return self.row[:n] == self.row[size - 1 : size - 1 + n]

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where runs of a block's length start, their 46-bit hashes, and which of them
        are blocks of the grid."""
        at = np.flatnonzero(self._whole(BLOCK))
        h = _rolling(self.hashes[:, 0], BLOCK, _FACTORS[0])[at] >> np.uint64(16)
        on_grid = (at - self.starts[self.row[at]]) % BLOCK == 0
        return at, h & ~(_ALIGNED | _TWICE), on_grid

    def windows(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and 128-bit hashes of the windows that cover a hit."""
        at, h, _ = self.anchors()
        hit = np.zeros(len(self.row) + 1, np.int64)
        hit[at[np.isin(h, hits)] + 1] = 1
        seen = np.cumsum(hit)
        whole = self._whole(WINDOW)
        n = len(whole)
        starts = np.flatnonzero(whole & (seen[BLOCK + 1 : BLOCK + 1 + n] > seen[:n]))
        both = [_rolling(self.hashes[:, k], WINDOW, _FACTORS[k])[starts] for k in (0, 1)]
        return starts, np.stack(both, axis=1)


def _buckets(sorted_hashes: np.ndarray, bits: int, buckets: int) -> Iterator[tuple[int, slice]]:
    """Equal ranges of the hash space and where each one lies in the sorted hashes."""
    limits = [(i << bits) // buckets for i in range(1, buckets)]
    cuts = [0, *np.searchsorted(sorted_hashes, np.array(limits, np.uint64)), len(sorted_hashes)]
    for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            yield bucket, slice(a, b)


def _distinct(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the pairs (equal ones as they came), where each distinct one begins in it,
    and the number of its distinct pair for every place."""
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    s = pairs[order]
    new = np.ones(len(s), bool)
    new[1:] = (s[1:] != s[:-1]).any(axis=1)
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _local_windows(group: _Group, docs: np.ndarray, hits: np.ndarray):
    """The distinct windows around hits, and the smallest id that holds each one here."""
    starts, hashes = group.windows(hits)
    order, begins, number = _distinct(hashes)
    owner = docs[group.row[starts]][order]
    least = np.minimum.reduceat(owner, begins) if len(begins) else owner
    return starts[order], hashes[order][begins], number, owner, least


def _ask_for_anchors(buckets: int):
    def run(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        _, h, on_grid = _Group(texts["text"]).anchors()
        distinct, place, count = np.unique(h, return_inverse=True, return_counts=True)
        grid = np.zeros(len(distinct), bool)
        grid[place[on_grid]] = True
        marked = distinct | grid * _ALIGNED | (count > 1) * _TWICE
        rows = [(key[0], b, _packed(marked[s], 6)) for b, s in _buckets(distinct, 48, buckets)]
        return pd.DataFrame(rows, columns=["group", "bucket", "asked"])

    return run


def _find_anchors(asked: pd.DataFrame) -> pd.DataFrame:
    """For every group, its runs that equal a block of the grid elsewhere."""
    parts = [_unpacked(a, 6) for a in asked["asked"]]
    marked = np.concatenate(parts)
    h = marked & ~(_ALIGNED | _TWICE)
    distinct, place, count = np.unique(h, return_inverse=True, return_counts=True)
    grid, twice = np.zeros(len(distinct), bool), count > 1
    grid[place[marked & _ALIGNED > 0]] = True
    twice[place[marked & _TWICE > 0]] = True
    found = np.split((grid & twice)[place], np.cumsum([len(p) for p in parts])[:-1])
    answers = [_packed(p[f] & ~(_ALIGNED | _TWICE), 6) for p, f in zip(parts, found)]
    return pd.DataFrame({"group": asked["group"], "hits": answers})


def _hits(parts: pd.Series) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(_unpacked(p, 6) for p in parts)])


def _ask_for_windows(buckets: int):
    def run(key: tuple, texts: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        hits = np.sort(_hits(notes["hits"]))
        _, distinct, _, _, least = _local_windows(_Group(texts["text"]), texts["doc"].to_numpy(), hits)
        # The group's own hits travel with its questions, for the last step to use again.
        rows = [(key[0], -1 - key[0], _packed(hits, 6), b"", b"")]
        for b, s in _buckets(distinct[:, 0], 64, buckets):
            # Flipping the sign bit keeps the order of ids as unsigned numbers.
            ids = least[s].view(np.uint64) ^ np.uint64(1 << 63)
            rows.append((key[0], b, _packed(distinct[s, 0], 8), _packed(distinct[s, 1], 8), _packed(ids, 8)))
        return pd.DataFrame(rows, columns=["group", "bucket", "asked", "rest", "ids"])

    return run


def _find_windows(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
    """For every window a group asks for, whether another group has it under a smaller id."""
    if key[0] < 0:
        return asked.rename(columns={"asked": "answer"})[["group", "bucket", "answer"]]
    firsts, rests, ids = ([_unpacked(p, 8) for p in asked[c]] for c in ("asked", "rest", "ids"))
    order, begins, number = _distinct(np.stack([np.concatenate(firsts), np.concatenate(rests)], axis=1))
    own = np.concatenate(ids)
    earlier = np.zeros(len(own), bool)
    earlier[order] = np.minimum.reduceat(own[order], begins)[number] < own[order]
    parts = np.split(earlier, np.cumsum([len(f) for f in firsts])[:-1])
    answers = [np.packbits(p).tobytes() for p in parts]
    return pd.DataFrame({"group": asked["group"], "bucket": asked["bucket"], "answer": answers})


def _remove(buckets: int):
    def run(key: tuple, texts: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        group, docs = _Group(texts["text"]), texts["doc"].to_numpy()
        hits = _hits(notes["answer"][notes["bucket"] < 0])
        starts, distinct, number, owner, least = _local_windows(group, docs, hits)
        answers = dict(zip(notes["bucket"], notes["answer"]))
        elsewhere = np.zeros(len(distinct), bool)
        for b, s in _buckets(distinct[:, 0], 64, buckets):
            bits = np.unpackbits(np.frombuffer(answers[b], np.uint8), count=s.stop - s.start)
            elsewhere[s] = bits.astype(bool)
        row = group.row[starts]
        again = np.zeros(len(starts), bool)
        again[1:] = (number[1:] == number[:-1]) & (row[1:] == row[:-1])
        gone = starts[elsewhere[number] | (least[number] < owner) | again]
        change = np.zeros(len(group.row) + WINDOW + 1, np.int64)
        change[gone] += 1
        change[gone + WINDOW] -= 1
        keep = np.cumsum(change) == 0
        kept = [
            b" ".join(compress(words, keep[a : a + len(words)].tolist())).decode()
            for words, a in zip(group.words, group.starts)
        ]
        n_words = np.diff(group.starts)
        n_kept = [int(keep[a:b].sum()) for a, b in zip(group.starts, group.starts[1:])]
        return pd.DataFrame(
            {"doc": docs, "named": texts["named"], "n_words": n_words, "n_removed": n_words - n_kept, "kept": kept}
        )

    return run


def remove_repeated_words(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    A word goes if it is covered by a window that also starts earlier: in a row with a
    smaller ``doc_id``, or further up in the same text. Windows are judged on the texts as
    given. ``kept`` holds the other words, joined by single spaces.

    A null text has no words. A null id counts as larger than any other. Rows with the same
    id take no words from each other, so repeated rows all give the same result. An empty
    table gives an empty result; columns other than ``doc_id`` and ``text`` are ignored.

    A task holds about ``group_bytes`` of text (or one longer text) at a time. Groups exchange one row
    for every pair of group and hash range, so raise it for corpora of many terabytes.
    """
    ship_by_value()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // group_bytes + 1
    # Copies of one row are dealt over the groups too, by where they were read.
    spread = F.xxhash64("doc_id", "text", F.spark_partition_id())
    texts = docs.select(
        F.pmod(spread, F.lit(groups)).alias("group"),
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"),
        F.col("doc_id").isNotNull().alias("named"),
        "text",
    )
    by_group = texts.groupBy("group")
    asked = by_group.applyInPandas(_ask_for_anchors(groups), "group long, bucket long, asked binary")
    hits = asked.groupBy("bucket").applyInPandas(_find_anchors, "group long, hits binary")
    windows = by_group.cogroup(hits.groupBy("group")).applyInPandas(
        _ask_for_windows(groups), "group long, bucket long, asked binary, rest binary, ids binary"
    )
    notes = windows.groupBy("bucket").applyInPandas(
        _find_windows, "group long, bucket long, answer binary"
    )
    kept = by_group.cogroup(notes.groupBy("group")).applyInPandas(
        _remove(groups), "doc long, named boolean, n_words long, n_removed long, kept string"
    )
    return kept.select(F.when(F.col("named"), F.col("doc")).alias("doc_id"), "n_words", "n_removed", "kept")


def kept_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed`` and the SHA-256 of the words kept."""
    return remove_repeated_words(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
