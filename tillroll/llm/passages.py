"""Removal of passages that an earlier document already holds, to the byte.

Every 50-byte string is filed under its smallest hash of 24 bytes, so equal strings meet in one
place wherever they stand. Neighbouring strings with the same smallest hash travel as one
run. Documents are dealt into groups of a bounded size, which first exchange only the hashes
of their runs, each once; the bytes of a run are sent only if another document has its hash
too, and once a group.

Where all bytes under a hash are the same, their smallest document keeps them. Other runs are
sorted as suffixes: only those smaller than their successor are compared, a scan over the
buckets puts the rest in place, and neighbours with a common prefix of 50 bytes are repeats.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import ship_by_value

LENGTH = 50
GROUP_BYTES = 8_000_000
_GRAM = 24
_BATCH_BYTES = 50_000
_LAST = 2**63 - 1
_SEVERAL = np.uint64(1)


def runs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of 50-byte strings with one smallest hash begin (and the last one ends),
    and the hash of each."""
    if len(data) < LENGTH:
        return np.zeros(1, np.int64), np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    a, b = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    h = ((eight[:-16] * a ^ eight[8:-8]) * b ^ eight[16:]) * a
    h = (h ^ (h >> np.uint64(31))) * b
    for step in (1, 2, 4, 8, LENGTH - _GRAM + 1 - 16):
        h = np.minimum(h[:-step], h[step:])
    cuts = np.concatenate([[0], np.flatnonzero(h[1:] != h[:-1]) + 1, [len(h)]])
    # The smallest of many hashes is small; spread them evenly, leaving the last bit free.
    return cuts, h[cuts[:-1]] * a & ~_SEVERAL


def sort_suffixes(text: bytes) -> list[int]:
    """Suffix starts in the order of at least their first 50 bytes."""
    n = len(text)
    if not n:
        return []
    letters = np.frombuffer(text, np.uint8)
    # A suffix compares with its successor as the next two bytes that differ do.
    rises = np.zeros(n, bool)
    rises[:-1] = letters[:-1] < letters[1:]
    differs = np.full(n, n - 1)
    differs[:-1] = np.where(letters[:-1] != letters[1:], np.arange(n - 1), n - 1)
    smaller = rises[np.minimum.accumulate(differs[::-1])[::-1]]
    ends = np.cumsum(np.bincount(letters, minlength=256))
    heads = np.concatenate([[0], ends[:-1]]).tolist()
    direct = sorted(np.flatnonzero(smaller).tolist(), key=lambda i: text[i : i + LENGTH])
    # They fill the ends of their first byte's bucket.
    counts = np.bincount(letters[direct], minlength=256) if direct else np.zeros(256, int)
    shift = np.repeat(ends - np.cumsum(counts), counts)
    places = np.full(n, -1)
    places[np.arange(len(direct)) + shift] = direct
    order, induced = places.tolist(), (~smaller).tolist()
    # The end of the text is smaller than any suffix and puts the last one in place.
    order[heads[text[-1]]] = n - 1
    heads[text[-1]] += 1
    for at in range(n):
        i = order[at] - 1
        if i >= 0 and induced[i]:
            letter = text[i]
            order[heads[letter]] = i
            heads[letter] += 1
    return order


def first_holders(parts: list[tuple[bytes, int]]) -> list[np.ndarray]:
    """For every 50-byte string of each ``(bytes, document)``, the smallest document with it."""
    text = b"".join(p for p, _ in parts)
    holder = np.full(len(text), _LAST)
    begins = np.cumsum([0, *(len(p) for p, _ in parts)])
    whole = np.zeros(len(text), bool)
    for (part, doc), at in zip(parts, begins):
        holder[at : at + len(part)] = doc
        whole[at : at + len(part) - LENGTH + 1] = True
    order = np.array(sort_suffixes(text), dtype=np.int64)
    order = order[whole[order]]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), LENGTH)[order]
    same = strings[1:] == strings[:-1]
    common_prefix = np.where(same.all(axis=1), LENGTH, same.argmin(axis=1))
    starts = np.concatenate([[0], np.flatnonzero(common_prefix < LENGTH) + 1])
    least = np.minimum.reduceat(holder[order], starts)
    holder[order] = np.repeat(least, np.diff([*starts, len(order)]))
    return [holder[a : b - LENGTH + 1] for a, b in zip(begins, begins[1:])]


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _bytes(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode() for t in texts]


def _ask_for_hashes(buckets: int):
    def run(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        found = [np.unique(runs(data)[1]) for data in _bytes(texts["text"])]
        distinct, count = np.unique(np.concatenate(found), return_counts=True)
        marked, bucket = distinct | (count > 1) * _SEVERAL, _bucket(distinct, buckets)
        rows = [(key[0], b, marked[bucket == b].tobytes()) for b in np.unique(bucket).tolist()]
        return pd.DataFrame(rows, columns=["group", "bucket", "hashes"])

    return run


def _shared_hashes(asked: pd.DataFrame) -> pd.DataFrame:
    """For every group, its hashes that stand in two texts or more."""
    parts = [np.frombuffer(h, np.uint64) for h in asked["hashes"]]
    marked = np.concatenate(parts)
    distinct, place, count = np.unique(marked & ~_SEVERAL, return_inverse=True, return_counts=True)
    shared = count > 1
    shared[place[marked & _SEVERAL > 0]] = True
    found = np.split(shared[place], np.cumsum([len(p) for p in parts])[:-1])
    answers = [(p[f] & ~_SEVERAL).tobytes() for p, f in zip(parts, found)]
    return pd.DataFrame({"group": asked["group"], "hashes": answers})


def _shared_runs(data: list[bytes], docs: list[int], shared: np.ndarray):
    """Where runs with a shared hash stand, as ``(text, start, bytes)``, and for the bytes of
    each one the smallest document here and the hash."""
    places, first = [], {}
    for row, (text, doc) in enumerate(zip(data, docs)):
        cuts, hashes = runs(text)
        if not len(shared) or not len(hashes):
            continue
        at = np.minimum(np.searchsorted(shared, hashes), len(shared) - 1)
        for k in np.flatnonzero(shared[at] == hashes).tolist():
            part = text[cuts[k] : cuts[k + 1] + LENGTH - 1]
            places.append((row, int(cuts[k]), part))
            if part not in first or doc < first[part][0]:
                first[part] = doc, int(hashes[k])
    return places, first


def _by_bucket(first: dict[bytes, tuple[int, int]], buckets: int) -> Iterator[tuple[int, list[bytes]]]:
    """The runs of each range of hashes, always in the same order."""
    parts = sorted(first)
    bucket = _bucket(np.array([first[p][1] for p in parts], np.uint64), buckets)
    order = np.argsort(bucket, kind="stable")
    found, begins = np.unique(bucket[order], return_index=True)
    for b, at in zip(found.tolist(), np.split(order, begins[1:])):
        yield b, [parts[i] for i in at.tolist()]


def _hashes(parts: pd.Series) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(parts), np.uint64))


def _ask_for_runs(buckets: int):
    def run(key: tuple, texts: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        shared = _hashes(notes["hashes"])
        _, first = _shared_runs(_bytes(texts["text"]), texts["doc"].tolist(), shared)
        # The group's shared hashes travel with its questions, for the last step to use again.
        rows = [(key[0], -1 - key[0], shared.tobytes(), b"", b"", b"")]
        for b, parts in _by_bucket(first, buckets):
            docs, hashes = (np.array([first[p][i] for p in parts], t) for i, t in ((0, np.int64), (1, np.uint64)))
            # Runs that share only half of their hash are compared too, which changes nothing.
            halves = hashes.astype(np.uint32)
            sizes = np.array([len(p) for p in parts], np.int32)
            rows.append((key[0], b, zlib.compress(b"".join(parts), 1), sizes.tobytes(), docs.tobytes(), halves.tobytes()))
        return pd.DataFrame(rows, columns=["group", "bucket", "parts", "sizes", "docs", "hashes"])

    return run


def _earlier(holders: dict[bytes, int], by_hash: dict[int, set[bytes]]) -> dict[bytes, list[tuple[int, int, int]]]:
    """For the bytes of each run, ``(from, to, smallest document)`` of their stretches."""
    spans, batch, size = {}, [], 0

    def compare():
        for (part, _), first in zip(batch, first_holders(batch)):
            cuts = [0, *(np.flatnonzero(np.diff(first)) + 1).tolist(), len(first)]
            spans[part] = [(a, b + LENGTH - 1, int(first[a])) for a, b in zip(cuts, cuts[1:])]

    for parts in by_hash.values():
        if len(parts) == 1:
            (part,) = parts
            spans[part] = [(0, len(part), holders[part])]
            continue
        batch += [(p, holders[p]) for p in parts]
        size += sum(map(len, parts))
        if size > _BATCH_BYTES:
            compare()
            batch, size = [], 0
    if batch:
        compare()
    return spans


def _find_runs(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
    """For every run a group asks for, the stretches that a smaller document elsewhere holds."""
    if key[0] < 0:
        return asked.rename(columns={"parts": "answer"})[["group", "bucket", "answer"]]
    lists, holders, by_hash = [], {}, {}
    for parts, sizes, docs, hashes in zip(asked["parts"], asked["sizes"], asked["docs"], asked["hashes"]):
        sizes, parts = np.frombuffer(sizes, np.int32), zlib.decompress(parts)
        ends = np.cumsum(sizes)
        cut = [parts[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
        own = np.frombuffer(docs, np.int64).tolist()
        lists.append((cut, own))
        for part, doc, h in zip(cut, own, np.frombuffer(hashes, np.uint32).tolist()):
            if doc < holders.get(part, _LAST + 1):
                holders[part] = doc
            by_hash.setdefault(h, set()).add(part)
    spans = _earlier(holders, by_hash)
    answers = [
        np.array([(i, a, b) for i, (part, doc) in enumerate(zip(cut, own)) for a, b, first in spans[part] if first < doc],
                 np.int32).tobytes()
        for cut, own in lists
    ]
    return pd.DataFrame({"group": asked["group"], "bucket": asked["bucket"], "answer": answers})


def _remove(buckets: int):
    def run(key: tuple, texts: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        data, docs = _bytes(texts["text"]), texts["doc"].tolist()
        places, first = _shared_runs(data, docs, _hashes(notes["answer"][notes["bucket"] < 0]))
        answers, spans = dict(zip(notes["bucket"], notes["answer"])), {}
        for b, parts in _by_bucket(first, buckets):
            for i, low, high in np.frombuffer(answers[b], np.int32).reshape(-1, 3).tolist():
                spans.setdefault(parts[i], []).append((low, high))
        gone = [np.zeros(len(d) + 1, bool) for d in data]
        for row, start, part in places:
            if first[part][0] < docs[row]:
                gone[row][start : start + len(part)] = True
            for low, high in spans.get(part, ()):
                gone[row][start + low : start + high] = True
        rows = []
        for text, doc, named, cut in zip(data, docs, texts["named"], gone):
            kept = np.frombuffer(text, np.uint8)[~cut[:-1]].tobytes()
            n_spans = int(cut[0]) + int((cut[1:] & ~cut[:-1]).sum())
            rows.append((doc, named, len(text), len(text) - len(kept), n_spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["doc", "named", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return run


def remove_repeated_passages(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs``.

    A null text is empty; a null id counts as larger than any other. Rows with one id do
    not take bytes from each other. An empty table gives an empty result, and columns other
    than ``doc_id`` and ``text`` are ignored.

    A task holds about ``group_bytes`` of text (or one longer text) at a time, and all
    different surroundings of one common 24-byte string.
    """
    ship_by_value()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // group_bytes + 1
    # Copies of one row are dealt over the groups too, by where they were read.
    spread = F.xxhash64("doc_id", "text", F.spark_partition_id())
    texts = docs.select(
        F.pmod(spread, F.lit(groups)).alias("group"), F.coalesce("doc_id", F.lit(_LAST)).alias("doc"),
        F.col("doc_id").isNotNull().alias("named"), "text",
    )
    by_group = texts.groupBy("group")
    asked = by_group.applyInPandas(_ask_for_hashes(groups), "group long, bucket long, hashes binary")
    shared = asked.groupBy("bucket").applyInPandas(_shared_hashes, "group long, hashes binary")
    questions = by_group.cogroup(shared.groupBy("group")).applyInPandas(
        _ask_for_runs(groups), "group long, bucket long, parts binary, sizes binary, docs binary, hashes binary"
    )
    notes = questions.groupBy("bucket").applyInPandas(_find_runs, "group long, bucket long, answer binary")
    kept = by_group.cogroup(notes.groupBy("group")).applyInPandas(
        _remove(groups), "doc long, named boolean, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
    return kept.select(
        F.when(F.col("named"), F.col("doc")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )
