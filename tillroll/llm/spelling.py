"""Groups rare spellings under the frequent word that is one edit away.

To find all words one edit apart without comparing every pair, the shorter word of a pair
(or the smaller of two equally long ones) is cut into two disjoint chunks of half its
length. One edit cannot damage both, so the other word still holds one of them whole, at the
same place or one place further on. That word contributes its positional grams of the same
length; an equality join on length, place and gram finds the candidates, and the edit
distance confirms them. Grams more than one place away from any chunk can never match and
are not written.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir

MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE = 5
# Letters A to Z and the accented range from U+00C0 to U+00FF, once A to Z are lower-cased.
_NOT_A_WORD = "[^a-zÀ-ÿ]+"


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` for every word of at least 6 letters and 5 occurrences in all texts."""
    lowered = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.split(lowered, _NOT_A_WORD)).alias("word"))
    counts = words.filter(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= MIN_COUNT)


def _grams(length: Column, places: list[Column], shifts: list[int]) -> list[Column]:
    """Parts of ``word`` half as long as ``length``, labelled with the place they match."""
    return [
        F.struct(
            length.alias("length"), place.alias("place"),
            F.substring(F.col("word"), place + shift + 1, F.floor(length / 2).cast("int")).alias("gram"),
        )
        for place in places
        for shift in shifts
    ]


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs ``(word, n, other, other_n)`` exactly one edit apart, in both directions.

    ``counts`` has one row for each ``word`` of two letters or more, with its count ``n``.
    """
    length = F.length("word")
    first, half = F.lit(0), F.floor(length / 2).cast("int")
    one_less = length - 1
    half_less = F.floor(one_less / 2).cast("int")
    chunks = counts.select("word", "n", F.explode(F.array(*_grams(length, [first, half], [0]))).alias("key"))
    grams = counts.select(
        F.col("word").alias("other"), F.col("n").alias("other_n"),
        F.explode(F.array(
            *_grams(length, [first, half], [0]), *_grams(one_less, [first, half_less], [0, 1])
        )).alias("key"),
    )
    shorter = F.length("word") < F.length("other")
    found = chunks.join(grams, "key").filter(
        (shorter | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1)
    )
    pairs = found.select("word", "n", "other", "other_n").distinct()
    turned = pairs.select(
        F.col("other").alias("word"), F.col("other_n").alias("n"),
        F.col("word").alias("other"), F.col("n").alias("other_n"),
    )
    return pairs.unionByName(turned)


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word with a form, following forms to the last.

    A form is at least five times as frequent as its word, so chains are short; every pass
    doubles the distance covered.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")
        ).checkpoint()


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent enough word.

    ``form`` is the most frequent word one edit away (the smallest in code-point order among
    equals) if it is at least five times as frequent; ``root`` is where following forms
    ends, the word itself if it has none.

    Null and empty texts have no words; repeated rows count again. An empty table gives an
    empty result, and columns other than the text are ignored.
    """
    shared_dir(docs.sparkSession)
    counts = word_counts(docs, text_col).checkpoint()
    near = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"))).alias("best"),
    )
    form_n = -F.col("best.rank")
    frequent = form_n >= DOMINANCE * F.col("n")
    named = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, form_n).alias("form_n"),
    ).checkpoint()
    roots = _roots(named.filter(F.col("form").isNotNull()))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
