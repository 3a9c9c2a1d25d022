"""Exact order statistics per group without holding a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(
    df: DataFrame, partition: Sequence[str], value: str, out: str
) -> DataFrame:
    """Per group: the smallest value whose share of rows at or below it is at least 1/2.

    ``percentile_disc`` would buffer every value of a group in one aggregation buffer; a
    month of latencies at full scale does not fit. Instead the values are first reduced
    to a histogram ``(group, value) -> rows`` by a partial aggregate (seconds of latency
    take far fewer distinct values than there are receipts), and a running count over
    that histogram finds the median. NULL values are ignored.
    """
    hist = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*partition, value)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    upto = Window.partitionBy(*partition).orderBy(value).rowsBetween(
        Window.unboundedPreceding, 0
    )
    total = Window.partitionBy(*partition)
    marked = hist.select(
        *partition,
        value,
        F.sum("_rows").over(upto).alias("_upto"),
        F.sum("_rows").over(total).alias("_total"),
    )
    return (
        marked.filter(F.col("_upto") * 2 >= F.col("_total"))
        .groupBy(*partition)
        .agg(F.min(value).alias(out))
    )
