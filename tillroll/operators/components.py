"""Connected components of a large undirected graph, as DataFrame jobs.

Alternates the *large-star* and *small-star* steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n) rounds
whatever the graph's diameter. Each round is a few partial aggregates and joins; the
edge table is checkpointed every round so lineage stays short and a lost executor only
repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir

MAX_ROUNDS = 64


def _sym(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _clean(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("u") != F.col("v")).distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the node's smallest neighbour."""
    sym = _sym(edges)
    m = sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return _clean(
        sym.join(m, "u").filter(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.col("m").alias("v")
        )
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    sym = _sym(edges)
    smaller = sym.filter(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    spokes = smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    hubs = m.select("u", F.col("m").alias("v"))
    return _clean(spokes.unionByName(hubs))


def _is_star_forest(edges: DataFrame) -> bool:
    """Every edge points from a leaf to a root, and every leaf has one root (one job)."""
    srcs = edges.select("u").distinct()
    parent_is_child = edges.select(F.col("v").alias("u")).join(srcs, "u", "left_semi")
    two_parents = edges.groupBy("u").count().filter(F.col("count") > 1)
    return parent_is_child.select(F.lit(1).alias("x")).unionByName(
        two_parents.select(F.lit(1).alias("x"))
    ).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; component = smallest node.

    ``edges`` has string columns ``u`` and ``v``. Node order is Spark's string order
    (code points).
    """
    e = _clean(
        edges.select(
            F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
        )
    )
    nodes = _sym(e).select("u").distinct()
    shared_dir(edges.sparkSession)
    current = e.checkpoint()
    for _ in range(MAX_ROUNDS):
        current = small_star(large_star(current)).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.select(F.col("u").alias("node")).join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
