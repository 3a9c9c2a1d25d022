"""A token-vote text classifier trained and applied as DataFrame jobs.

Each word token of the training texts votes for the label it co-occurs with most often,
weighted by how pure that association is (share of the token's texts carrying that
label) and by log support. A text's prediction is the label with the largest summed vote
of its tokens; confidence is that vote's share of all votes. Training and scoring are
aggregates and equi-joins on the token, so they scale with the data; no label set or
vocabulary is held in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Distinct lower-case word tokens of a text (letters and digits, any script)."""
    return F.array_distinct(
        F.filter(F.split(F.lower(text), TOKEN_SPLIT), lambda t: F.length(t) > 0)
    )


def train(examples: DataFrame, text: str, label: str) -> DataFrame:
    """Token model: ``token, label, weight`` with one row per token."""
    pairs = examples.select(F.explode(tokens(F.col(text))).alias("token"), F.col(label).alias("label"))
    counts = pairs.groupBy("token", "label").agg(F.count(F.lit(1)).alias("n"))
    per_token = counts.groupBy("token").agg(
        F.sum("n").alias("total"),
        # Most frequent label; ties go to the smallest label.
        F.min_by(F.struct(F.col("label"), F.col("n")), F.struct(-F.col("n"), F.col("label"))).alias("best"),
    )
    return per_token.select(
        "token",
        F.col("best.label").alias("label"),
        (
            F.col("best.n") / F.col("total") * F.log1p(F.col("best.n").cast("double"))
        ).alias("weight"),
    )


def majority_label(examples: DataFrame, label: str) -> Column:
    """The most frequent training label, as a scalar subquery (fallback prediction)."""
    return (
        examples.groupBy(F.col(label).alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.min_by("label", F.struct(-F.col("n"), F.col("label"))))
        .scalar()
    )


def predict(
    model: DataFrame, rows: DataFrame, keys: Sequence[str], text: str, fallback: Column
) -> DataFrame:
    """``keys..., predicted, confidence`` for every row; rows without a known token get
    ``fallback`` with confidence 0."""
    keys = list(keys)
    toks = rows.select(*keys, F.explode(tokens(F.col(text))).alias("token"))
    votes = toks.join(model, "token").groupBy(*keys, "label").agg(F.sum("weight").alias("score"))
    best = votes.groupBy(*keys).agg(
        F.min_by(F.struct("label", "score"), F.struct(-F.col("score"), F.col("label"))).alias("best"),
        F.sum("score").alias("all"),
    )
    scored = best.select(
        *keys,
        F.col("best.label").alias("predicted"),
        (F.col("best.score") / F.col("all")).alias("confidence"),
    )
    return rows.select(*keys).join(scored, keys, "left").select(
        *keys,
        F.coalesce("predicted", fallback).alias("predicted"),
        F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
    )
