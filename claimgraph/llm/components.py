"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node in ``edges`` (columns ``a`` and ``b``).

    Returns ``node`` and ``root``, without nodes that are their own root. Each
    round hangs every node's larger neighbours, then its smaller ones, on the
    smallest node it knows; components of any shape become stars in a number of
    rounds that grows with the logarithm of their size. Neighbours are never
    gathered: only minima are, which combine before the shuffle.
    """
    hung = materialize(_hung(edges.where("a != b")))
    state = _fingerprint(hung)
    while True:
        both = hung.unionByName(hung.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        hung = materialize(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct())
        before, state = state, _fingerprint(hung)
        if state == before:
            return hung


def _hung(edges: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller node, each once."""
    return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """A count and an order-free checksum, equal when the edges are."""
    mixed = F.xxhash64("node", "root")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 24))).first())
