"""Byte-pair encoding of whole texts with a public vocabulary file, and decoding.

Reads the JSON layout of the ``tokenizers`` library for vocabularies that lower-case the
text, drop white space and mark word ends. A word's symbols form a doubly linked list;
a priority queue of merge ranks says which neighbours join next. Entries that went stale
because a neighbour has merged meanwhile are skipped when they come up.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import share, shared

WORD_VOCABULARY = "word_bpe_49k.json"
_CACHED = 250_000

# The library knows the letters and digits of Unicode 16. These ranges came later.
_LATER = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE"
    r"\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F"
    r"\U00012550-\U00012686\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6"
    r"\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2"
    r"\U00018E00-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DFFF\U0001E6C0-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
# Capitals that Python's tables may lack, with their small letters. Capital sigma is lowered
# alike wherever it stands in a word.
_LOWER = {
    0x03A3: 0x03C3, 0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3,
    0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x019B,
    **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)},
}


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class _Known(dict):
    """Results of ``make`` by string, worked out when first asked for; long strings are not kept."""

    def __init__(self, make: Callable[[str], tuple[int, ...]]):
        self.make = make

    def __missing__(self, key: str) -> tuple[int, ...]:
        value = self.make(key)
        if len(key) < 64:
            if len(self) >= _CACHED:
                self.clear()
            self[key] = value
        return value


class WordCodec:
    """Encodes texts to token ids and turns ids into text."""

    def __init__(self, spec: dict):
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        symbols, end = _byte_symbols(), model["end_of_word_suffix"] or ""
        self.inner = [ids.get(s) for s in symbols]
        self.last = [ids.get(s + end) for s in symbols]
        # Rank by both neighbours, and the joined symbol by rank.
        self.ranks = {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(model["merges"])}
        self.joined = [ids[left + right] for left, right in model["merges"]]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_split = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(_pinned(split["pattern"]["Regex"]), regex.V1)
        self.spaces = regex.compile(r"\p{White_Space}+")
        self.controls = regex.compile(r"[\x1c-\x1f]")
        names = {i: t for t, i in {**ids, **self.added}.items()}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]
        self.known_words = _Known(self.encode_word)
        self.known_runs = _Known(self.encode_run)

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of one word, its neighbours joined in the order of their ranks."""
        data = word.encode()
        ids = [*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]]
        if None in ids:
            ids = [i for i in ids if i is not None]
        n, find = len(ids), self.ranks.get
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        # The rank at which each symbol joins its right neighbour; queue entries that name another are stale.
        ranks = [*map(find, zip(ids, ids[1:])), None]
        queue = [rank * n + i for i, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), n)
            if ranks[i] != rank:
                continue
            gone, joined = right[i], self.joined[rank]
            ids[i], ids[gone] = joined, None
            ranks[i] = ranks[gone] = None
            right[i] = after = right[gone]
            if after < n:
                left[after] = i
                if (rank := find((joined, ids[after]))) is not None:
                    ranks[i] = rank
                    heappush(queue, rank * n + i)
            if (before := left[i]) >= 0:
                ranks[before] = rank = find((ids[before], joined))
                if rank is not None:
                    heappush(queue, rank * n + before)
        return tuple([i for i in ids if i is not None])

    def encode_run(self, run: str) -> tuple[int, ...]:
        """Token ids of a run of characters without white space."""
        out: list[int] = []
        for part in self.added_split.split(run) if self.added_split else [run]:
            if part in self.added:
                out.append(self.added[part])
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).translate(_LOWER)
            words = self.words.findall(part.lower())
            if len(words) == 1 and part == run:
                # The run is kept already; most rare words stand alone, so they are not kept twice.
                return self.known_words.get(words[0]) or self.encode_word(words[0])
            for word in words:
                out += self.known_words[word]
        return tuple(out)

    def encode(self, text: str) -> Iterator[int]:
        # Nothing joins across white space, so each run between it is worked out once.
        # str.split() also splits at four control characters that are no white space.
        runs = self.spaces.split(text) if self.controls.search(text) else text.split()
        return chain.from_iterable(map(self.known_runs.__getitem__, runs))


def _pinned(pattern: str) -> str:
    """The vocabulary's word pattern, with the library's letters, digits and white space."""
    for kind in ("L", "N"):
        own = rf"[\p{{{kind}}}--[{_LATER}]]"
        pattern = pattern.replace(rf"[\p{{{kind}}}]", own)
    return pattern.replace(r"[^\s\p{L}\p{N}]", rf"[^\p{{White_Space}}[[\p{{L}}\p{{N}}]--[{_LATER}]]]")


def load_codec(path: str) -> WordCodec:
    with open(path, encoding="utf-8") as file:
        return WordCodec(json.load(file))


def encode_documents(
    docs: DataFrame, vocabulary: str, text_col: str = "text", into: str = "token_ids"
) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``into``; null text has none.

    ``vocabulary`` is a file the driver can open; its content is sent to the executors.
    """
    codec = share(docs.sparkSession, load_codec(vocabulary))

    def encode(texts: pa.Array) -> pa.Array:
        encode_text = shared(codec).encode
        ids, ends = array("i"), array("i", [0])
        for text in texts:
            ids.extend(encode_text(text.as_py() or ""))
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(np.asarray(ends)), pa.array(np.asarray(ids)))

    # Spark copies a deterministic function into every use of its column and would encode twice.
    once = F.arrow_udf(encode, "array<int>").asNondeterministic()
    return docs.withColumn(into, once(F.col(text_col)))


def decode_ids(
    docs: DataFrame, vocabulary: str, ids_col: str = "token_ids", into: str = "decoded"
) -> DataFrame:
    """``docs`` with the vocabulary strings of ``ids_col`` in ``into``, space-joined."""
    # A constant that Spark looks up itself, so that decoding takes no Python process beside the encoder's.
    names = F.from_json(F.lit(json.dumps(load_codec(vocabulary).tokens)), "array<string>")
    ids = F.coalesce(F.col(ids_col), F.array().cast("array<int>"))
    return docs.withColumn(into, F.array_join(F.transform(ids, lambda i: F.get(names, i)), " "))


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, of every document."""
    encoded = encode_documents(documents.select("doc_id", "text"), vocabulary)
    return decode_ids(encoded.drop("text"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
