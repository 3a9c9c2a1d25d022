"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; near copies differ in a few. To find all pairs within three
bits, the fingerprint is cut into two halves: of any such pair, one half differs by at most
one bit. Every half is indexed once for each of its bits with that bit masked out, so two
halves that differ by at most one bit share an index entry. An equality join on the entries
finds the candidates and the full distance confirms them.

Only distinct fingerprints are joined: exact copies never meet each other in a join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import ship_by_value
from tillroll.operators.components import connected_components
from tillroll.session import shared_dir

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
_CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    # On bytes, lower() and split() know ASCII letters and ASCII white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    hashes = np.fromiter(
        (
            xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED)
            for s in zip(*(words[i:] for i in range(size)))
        ),
        dtype="<u8",
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        octets = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(texts: pd.Series, shingle_words: int) -> pd.Series:
    return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of :func:`text_fingerprint`."""
    ship_by_value()

    def run(texts: pd.Series) -> pd.Series:
        return _fingerprints(texts, shingle_words)

    return F.pandas_udf(run, "long")(text)


def _variants(fp: Column) -> Column:
    """Index entries: each half with each of its bits masked out, tagged with both."""

    def entry(i: Column) -> Column:
        half = F.when(i < 32, fp.bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(
            F.shiftrightunsigned(fp, 32)
        )
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (i % 32).cast("int"))
        masked = half.bitwiseAND(F.bitwise_not(bit))
        return (i.cast("long") * F.lit(1 << 32)).bitwiseOR(masked)

    return F.transform(F.sequence(F.lit(0), F.lit(63)), entry)


def links(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``(u, v)``, u < v, of distinct fingerprints at most three bits apart.

    ``fingerprints`` has one distinct non-null long column ``fp``. A pair may be found
    through several entries; the caller removes repeats.
    """
    index = fingerprints.select("fp", F.explode(_variants(F.col("fp"))).alias("entry"))
    a, b = index.select(F.col("fp").alias("u"), "entry"), index.select(
        F.col("fp").alias("v"), "entry"
    )
    near = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= MAX_BITS
    return a.join(b, (a["entry"] == b["entry"]) & (F.col("u") < F.col("v")) & near).select(
        "u", "v"
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row per document: ``id, text_key, fp, group, component_id``.

    ``group`` names the connected component of linked fingerprints and ``component_id`` is
    the smallest id in it. ``text_key`` (a hash of the text) tells rows with a repeated id
    apart. Texts that are null, empty or without words have fingerprint 0 and are linked
    like any others. A null id is kept and never becomes a component id unless the whole
    group has none. An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    marked = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_key"),
        fingerprint(F.col(text_col), shingle_words).alias("fp"),
    ).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first_id")).checkpoint()
    edges = links(distinct.select("fp")).distinct().checkpoint()
    labels = connected_components(
        edges.select(F.col("u").cast("string").alias("u"), F.col("v").cast("string").alias("v"))
    ).select(F.col("node").cast("long").alias("fp"), F.col("component").cast("long").alias("c"))
    named = distinct.join(labels, "fp", "left").select(
        "fp", "first_id", F.coalesce("c", "fp").alias("group")
    )
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest, "group").select("fp", "group", "component_id")
    return marked.join(classes, "fp")


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of every near-duplicate group: the one with the smallest id.

    Rows with the same id and text count as one. All columns are kept, whatever their names.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    first = groups.groupBy("group").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("_first")
    )
    # One key for both steps, so that the texts are moved once.
    key = max(docs.columns, key=len) + "_key"
    row_key = lambda id_, text_key: F.concat_ws(":", F.coalesce(id_.cast("string"), F.lit("")), text_key.cast("string"))
    chosen = first.select(row_key(F.col("_first.id"), F.col("_first.text_key")).alias(key))
    keyed = docs.withColumn(key, row_key(F.col(id_col), F.xxhash64(text_col)))
    return keyed.join(chosen, key, "left_semi").dropDuplicates([key]).select(*[F.col(f"`{c}`") for c in docs.columns])


def simhash_components(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint (16 hex digits), component_id`` for every document."""
    return near_duplicate_groups(documents).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
