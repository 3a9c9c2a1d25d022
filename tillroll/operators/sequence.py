"""Dense running numbers without a single-task global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir

# Rows per bucket of the order column. Bucket count grows with the data, each bucket is
# sorted by one task, and the per-bucket totals table stays small enough to broadcast.
DEFAULT_ROWS_PER_BUCKET = 50_000


def exclusive_prefix_sum(
    df: DataFrame,
    order: str,
    weight: str,
    out: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows with a smaller ``order``.

    ``order`` is a non-null integer column, normally unique; rows that share a number follow
    each other in any order. A ``row_number`` over the whole table would run in one task;
    instead rows are cut into equal-width ranges of ``order`` (about ``rows_per_bucket`` rows
    each when the column is dense), each range's total is computed by a partial aggregate,
    the small table of range totals gets its running sum, and each range numbers its own
    rows in parallel. Only ``order`` and ``weight`` are sorted for that. The sums then join
    the rows in a hash join, which streams the rows however wide they are.
    """
    o = F.col(order)
    # Read three times below, so it is stored once instead of being computed from ``df`` again.
    shared_dir(df.sparkSession)
    weights = df.select(order, weight).checkpoint()
    # One small aggregate; its values enter the plan as literals.
    lo, hi, n, distinct = weights.agg(F.min(o), F.max(o), F.count(F.lit(1)), F.count_distinct(o)).first()
    if n == 0:
        return df.withColumn(out, F.lit(None).cast("long"))
    # Enough ranges for rows_per_bucket each, and at least one per core of the cluster.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(-(-n // rows_per_bucket), min(parallelism, n))
    span = hi - lo + 1
    bucket = ((o - F.lit(lo)).cast("decimal(38,0)") * F.lit(n_buckets) / F.lit(span)).cast("long")

    if distinct < n:
        weights = weights.groupBy(order).agg(F.sum(weight).alias(weight))
    keyed = weights.withColumn("_bucket", bucket)
    totals = keyed.groupBy("_bucket").agg(F.sum(weight).alias("_bucket_total"))
    # One row per bucket: a window without partitioning is fine on this small table.
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_total").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_bucket_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy(o).rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = keyed.join(offsets, "_bucket").select(
        order,
        (F.col("_bucket_offset") + F.coalesce(F.sum(weight).over(within), F.lit(0))).cast("long").alias(out),
    )
    placed = df.join(sums.hint("shuffle_hash"), order)
    if distinct < n:
        same_number = Window.partitionBy(order).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        placed = placed.withColumn(out, F.col(out) + F.coalesce(F.sum(weight).over(same_number), F.lit(0)))
    return placed.select(*df.columns, out)


def sums_before(df: DataFrame, key: str, order: str, sums: dict[str, str], step: int = 10_000) -> DataFrame:
    """Add, for each ``name: weight`` of ``sums``, the total weight of the key's earlier rows.

    ``order`` is a non-negative integer that numbers the rows of a key without large gaps,
    such as a line number. Every ``step`` numbers form a part of their own, so a key that
    holds most rows is still summed by many tasks; only one row per part is ever brought
    together, to add up the parts before it.
    """
    part = F.floor(F.col(order) / step)
    keyed = df.withColumn("_part", part)
    totals = keyed.groupBy(key, "_part").agg(*[F.sum(w).alias(f"_{name}") for name, w in sums.items()])
    parts_before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_part", *[F.sum(f"_{name}").over(parts_before).alias(f"_{name}") for name in sums])
    rows_before = Window.partitionBy(key, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return keyed.join(offsets, [key, "_part"]).select(
        *[F.col(c) for c in df.columns],
        *[
            (F.coalesce(f"_{name}", zero) + F.coalesce(F.sum(w).over(rows_before), zero)).alias(name)
            for name, w in sums.items()
        ],
    )
