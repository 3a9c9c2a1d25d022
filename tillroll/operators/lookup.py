"""Lookups against a table whose key is NULL, or the same, on many rows of the fact side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    fact_key: str,
    dim_key: str,
    spread: Sequence[str | Column],
    how: str = "left",
) -> DataFrame:
    """Join ``dimension`` onto ``facts`` where ``fact_key`` equals ``dim_key``.

    A NULL key never matches, but in a shuffled join all NULL keys hash to one reducer;
    item barcodes are NULL on almost half the lines. NULL keys are therefore replaced by a
    value that cannot match (a control character followed by a hash of ``spread``), which
    scatters them evenly. When the dimension is small, AQE turns the join into a
    broadcast at runtime and the scattering costs nothing.
    """
    scatter = F.concat(
        F.lit("\u0000"), F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in spread]).cast("string")
    )
    key = F.coalesce(F.col(fact_key), scatter)
    left = facts.withColumn("_lookup_key", key)
    right = dimension.withColumn("_lookup_key", F.col(dim_key))
    if dim_key in facts.columns:
        right = right.drop(dim_key)
    return left.join(right, "_lookup_key", how).drop("_lookup_key")


def keep_known(
    facts: DataFrame, known: DataFrame, key: str, spread: Sequence[str | Column], parts: int = 16
) -> DataFrame:
    """The rows of ``facts`` whose ``key`` is in ``known``.

    In a shuffled join one task gets all rows of a key, and a single user may hold a tenth of
    all receipts. The rows of each key are therefore dealt over ``parts`` tasks by the hash of
    ``spread``, and each key of ``known`` is sent to all of them.
    """
    part = F.pmod(F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in spread]), F.lit(parts))
    everywhere = known.select(key, F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")).alias("_part"))
    return facts.withColumn("_part", part).join(everywhere, [key, "_part"], "left_semi").drop("_part")
