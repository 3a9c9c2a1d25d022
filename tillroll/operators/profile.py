"""Generic table profiles used by the audits: completeness, repeated keys, ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def completeness(
    df: DataFrame,
    columns: Sequence[str],
    total_name: str = "total_records",
    suffix: str = "_count",
) -> DataFrame:
    """One row: the row count and, per column, its number of non-NULL values."""
    return df.agg(
        F.count(F.lit(1)).alias(total_name),
        *[F.count(F.col(c)).alias(f"{c}{suffix}") for c in columns],
    )


def repeated_keys(df: DataFrame, keys: Sequence[str], count_name: str = "count") -> DataFrame:
    """Keys occurring in more than one row, with their row counts.

    Partial aggregation combines rows map-side, so a hot key costs one row per task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def value_ranges(df: DataFrame, columns: Sequence[str], names=None) -> DataFrame:
    """One row with the minimum and maximum of each column, ignoring NULLs.

    ``names`` maps a column to a ``(min_name, max_name)`` pair; the default is
    ``<col>_min`` and ``<col>_max``.
    """
    names = names or {}
    aggs: list[Column] = []
    for c in columns:
        lo, hi = names.get(c, (f"{c}_min", f"{c}_max"))
        aggs += [F.min(c).alias(lo), F.max(c).alias(hi)]
    return df.agg(*aggs)
