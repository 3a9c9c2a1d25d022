"""Text quality rules as a cascade of SQL expressions.

A sample shows how long each rule takes and how many texts it rejects; rules then run in
the order of rejections per second, and a text that one rule rejects skips the rest. The
order changes the cost only, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, _SPACES, "") != "")
    return _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash; sorting brings equal ones side by side.
    """

    def windows(h: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(
            at, lambda i: F.struct(F.xxhash64(*(h[i + k] for k in range(WINDOW))).alias("h"), i.alias("i"))
        )

    def repeats(s: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(s, i)["h"] == F.get(s, j)["h"], F.lit(False))
        return F.filter(F.transform(s, lambda x, i: F.when(same(i, i - 1) | same(i, i + 1), x["i"])),
                        lambda x: x.isNotNull())

    def covered(starts: Column) -> Column:
        gap = lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW)))
        return F.aggregate(F.transform(starts, gap), F.lit(0), lambda a, b: a + b)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    found = _with(hashes, lambda h: _with(F.sort_array(windows(h)), lambda s: _with(
        F.sort_array(repeats(s)), covered)))
    return F.when(F.size(words) > WINDOW, found).otherwise(0)


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts the rules use; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.withColumn("_words", words_of(text)).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(text, _SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long"),
        "n_dup_lines": duplicate_lines(text).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
    })
    return counted.drop("_words")


def base_failed() -> Column:
    """Too short, or over a fifth of the words repeat."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def default_rules() -> dict[str, Column]:
    """Conditions that reject a text, by name; each is cheap next to reading the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return {
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "word_length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
        "duplicate_lines": 10 * F.col("n_dup_lines") > 3 * F.size(F.split(text, "\n")),
        "no_letters": 2 * F.length(F.regexp_replace(text, r"[^\p{L}]", "")) < F.col("word_chars"),
    }


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejections per second on ``sample``, best first."""
    gain = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=gain.get, reverse=True)


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects a text, or null."""
    return reduce(lambda rest, n: F.when(rules[n], F.lit(n)).otherwise(rest), reversed(order), F.lit(None).cast("string"))


def quality_verdicts(documents: DataFrame, sample_rows: int = 1000) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every document.

    At most ``sample_rows`` rows decide the order of the rules, not what they reject.
    """
    rules = default_rules()
    sample = measures(documents.select("doc_id", "text").limit(sample_rows)).persist()
    sample.count()
    order = order_rules(sample, rules)
    sample.unpersist()
    judged = measures(documents.select("doc_id", "text")).withColumn("base_failed", base_failed())
    rejected = F.when(F.col("base_failed"), "base").otherwise(cascade(rules, order))
    return judged.withColumn("kept", rejected.isNull()).drop("text")
