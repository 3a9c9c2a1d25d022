"""Ranking within groups without sorting each whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def rank_desc(
    df: DataFrame,
    partition: Sequence[str],
    value: str,
    out: str = "rk",
    materialize: bool = True,
) -> DataFrame:
    """Add ``out`` = SQL ``rank()`` within ``partition`` ordered by ``value`` descending.

    Ties share a rank and the next rank skips. A rank is 1 + the number of rows in the
    same group with a larger value, so it only needs the histogram of values per group:
    ``(group, value) -> rows``. A window over a month of brands would put every brand of
    the month in one task; the histogram holds at most sqrt(2 * lines) distinct values per
    group, and its running sum is the rank. The histogram is joined back on
    ``(group, value)``; AQE broadcasts it or splits the hot ``value = 1`` key.
    ``value`` must not be NULL.

    The input is read twice (histogram and join back). Inputs here are aggregates, far
    smaller than the data they summarise, so the input is checkpointed once to the shared
    folder rather than recomputed from the raw scans; set ``materialize=False`` for an
    input that is cheap to recompute.
    """
    if materialize:
        shared_dir(df.sparkSession)
        df = df.checkpoint()
    keys = [*partition, value]
    hist = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    higher = Window.partitionBy(*partition).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.select(
        *[F.col(c).alias(f"_rank_{c}") for c in keys],
        (F.coalesce(F.sum("_rows").over(higher), F.lit(0)) + F.lit(1))
        .cast("int")
        .alias(out),
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_rank_{c}")) for c in keys]
    return df.join(ranks, cond).drop(*[f"_rank_{c}" for c in keys])


def top_one(df: DataFrame, *order) -> DataFrame:
    """The first row under ``order`` (Spark plans this as a distributed take-ordered)."""
    return df.orderBy(*order).limit(1)


def rank_all_desc(df: DataFrame, value: str, out: str = "rk", values_per_range: int = 1_000_000) -> DataFrame:
    """Add ``out`` = SQL ``rank()`` over all rows ordered by ``value`` descending.

    The distinct values are cut into ranges of about equal size at their quantiles. Each
    range is ordered by a task of its own, and the rows in higher ranges are added to its
    ranks. ``value`` must be a number without NULLs.
    """
    shared_dir(df.sparkSession)
    df = df.checkpoint()
    values = df.groupBy(F.col(value).alias("_value")).agg(F.count("*").alias("_rows"))
    n_ranges = values.count() // values_per_range + 1
    shares = [i / n_ranges for i in range(1, n_ranges)]
    cuts = values.agg(F.percentile_approx("_value", shares, 100 * n_ranges)).first()[0] if shares else []
    higher_cuts = [(F.lit(cut) > F.col("_value")).cast("int") for cut in cuts or []]
    placed = values.withColumn("_range", sum(higher_cuts, F.lit(0)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_range").agg(F.sum("_rows").alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(before.orderBy("_range")), F.lit(0)).alias("_higher")
    )
    within = before.partitionBy("_range").orderBy(F.desc("_value"))
    ranks = placed.join(totals, "_range").select(
        "_value", (F.col("_higher") + F.coalesce(F.sum("_rows").over(within), F.lit(0)) + 1).cast("int").alias(out)
    )
    return df.join(ranks, df[value] == ranks["_value"]).drop("_value")
