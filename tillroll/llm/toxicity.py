"""Toxicity scores from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning (Kiryo et al., 2017): the unlabelled texts hold
toxic ones too, so the risk of calling them clean is corrected by the share of toxic texts
(the class prior), and a correction that would turn the clean part's risk negative is
undone. The model is linear over the words a text contains, trained in numpy on a bounded
sample; every whole text is scored in parallel.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import ship_by_value

FOLDS = 5
_WORDS = re.compile(r"[^\W\d_]+")


def text_words(text: str | None) -> set[str]:
    """The distinct lower-case words (letters only) of a text."""
    return set(_WORDS.findall((text or "").lower()))


def held_out(doc_id: Column) -> Column:
    """True for the fold that takes no part in training (also for a null id)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def _steps(x_pos, x_unl, n_words: int, prior: float, epochs: int, rate: float, decay: float):
    """Weights and bias minimising the non-negative risk with the logistic loss (Adam)."""
    w = np.zeros(n_words + 1)
    w[-1] = -1.0
    mean, spread = np.zeros_like(w), np.zeros_like(w)

    def scored(rows):
        flat, owner, n = rows
        return np.bincount(owner, w[flat], n) + w[-1]

    def gradient(rows, slope):
        flat, owner, n = rows
        g = np.bincount(flat, slope[owner], n_words + 1)
        g[-1] = slope.sum()
        return g / n

    for step in range(1, epochs + 1):
        g_pos, g_unl = scored(x_pos), scored(x_unl)
        p, u = (1 / (1 + np.exp(-np.clip(g, -30, 30))) for g in (g_pos, g_unl))
        clean_risk = np.logaddexp(0, g_unl).mean() - prior * np.logaddexp(0, g_pos).mean()
        clean = gradient(x_unl, u) - prior * gradient(x_pos, p)
        g = -clean if clean_risk < 0 else clean + prior * gradient(x_pos, p - 1)
        g[:-1] += decay * w[:-1]
        mean = 0.9 * mean + 0.1 * g
        spread = 0.999 * spread + 0.001 * g * g
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return w


def fit(
    positive: list[Collection[str]], unlabelled: list[Collection[str]], prior: float,
    min_texts: int = 3, min_errors: float = 3.0, epochs: int = 400, rate: float = 0.05, decay: float = 1e-4,
) -> dict[str, float]:
    """Word weights from the distinct words of texts; the bias is under ``""``.

    Words enter the model if at least ``min_texts`` toxic texts hold them and their share
    of toxic and of unlabelled texts differs by ``min_errors`` standard errors.
    Without positive examples every text scores as clean.
    """
    if not positive or not unlabelled:
        return {"": -5.0}
    toxic, other = (Counter(w for t in texts for w in t) for texts in (positive, unlabelled))

    def telling(word: str) -> bool:
        a, b = toxic[word] / len(positive), other[word] / len(unlabelled)
        mean = (toxic[word] + other[word]) / (len(positive) + len(unlabelled))
        error = mean * (1 - mean) * (1 / len(positive) + 1 / len(unlabelled))
        return toxic[word] >= min_texts and abs(a - b) >= min_errors * error**0.5

    names = sorted(filter(telling, toxic))
    place = {w: i for i, w in enumerate(names)}

    def rows(texts):
        at = [[place[w] for w in t if w in place] for t in texts]
        owner = np.repeat(np.arange(len(at)), [len(a) for a in at])
        return np.array([i for a in at for i in a], dtype=np.int64), owner, len(at)

    w = _steps(rows(positive), rows(unlabelled), len(names), prior, epochs, rate, decay)
    return {**{n: float(x) for n, x in zip(names, w)}, "": float(w[-1])}


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 6000) -> dict[str, float]:
    """Fit on the labelled rows outside the held-out fold.

    At most ``max_texts`` toxic texts and as many of all labelled ones are used; a hash of
    the id decides which. They are chosen from the labels alone, so this bounded list of ids
    goes to the documents and no text is shuffled. Of each whole text its distinct words
    reach the driver. Which of the texts that stand for unlabelled ones are toxic is not
    used; all training labels together give the class prior.
    """
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy(
        "doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0]
    if not share:
        return fit([], [], 0.0)

    def some(rows: DataFrame, use: str) -> DataFrame:
        chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
        return chosen.select("doc_id", F.lit(use).alias("use"))

    chosen = some(known.filter("toxic = 1"), "toxic").unionByName(some(known, "any"))
    ship_by_value()

    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([" ".join(text_words(t)) for t in texts], dtype=object)

    words = F.pandas_udf(distinct_words, "string")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    samples, same = {"toxic": [], "any": []}, {}
    for use, found in texts.select("use", words("text")).collect():
        samples[use].append([same.setdefault(w, w) for w in found.split()])
    return fit(samples["toxic"], samples["any"], min(share, 0.95))


def toxicity(text: Column, weights: dict[str, float]) -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts get the bias alone."""
    ship_by_value()

    def run(texts: pd.Series) -> pd.Series:
        sums = [weights[""] + sum(weights.get(w, 0.0) for w in text_words(t)) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30))))

    return F.pandas_udf(run, "double")(text)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    scored = documents.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        toxicity(F.col("text"), train(documents, labels)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
