"""Keep the first record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order``.

    Written as an aggregate (``min_by`` over a struct of the other columns) rather than a
    ``row_number`` window, so Spark combines rows map-side before the shuffle: a key that
    holds a third of all rows costs one partial row per task, not a third of the data in
    one sort. ``order`` must be unique within a key for the result to be deterministic.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_first")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col("_first").getField(c).alias(c) for c in rest]
    ).select(*df.columns)
