"""How deep providers sit in dense webs of referrals: the core numbers of the referral graph.

A provider's core is the largest k for which it belongs to a group whose members
are each tied to at least k others of the group. Every provider starts from its
number of ties. Then each takes the largest h for which h of its neighbours hold at
least h, over and over, until nothing changes; what is left is the exact core number
(Lü, Zhou, Zhang and Stanley, 2016). Neighbours that hold the same number are counted
before the shuffle, so a busy provider arrives as a few counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from claimgraph.workspace import materialize

#: Rounds planned together between two checkpoints.
ROUNDS_PER_CHECKPOINT = 3


def distinct_ties(pairs: DataFrame) -> DataFrame:
    """Each tie once in both directions, as ``npi`` and ``neighbour``."""
    there, back = (F.struct(F.col(a).alias("npi"), F.col(b).alias("neighbour")) for a, b in (("from_npi", "to_npi"), ("to_npi", "from_npi")))
    return pairs.select(F.inline(F.array(there, back))).distinct()


def _lower(cores: DataFrame, ties: DataFrame) -> DataFrame:
    """One round: ``npi``, ``ties``, its new ``core`` and the ``previous`` one."""
    held = ties.join(cores.select(F.col("npi").alias("neighbour"), F.col("core").alias("held")), "neighbour")
    counts = held.groupBy("npi", "held").agg(F.count("*").alias("n"))
    at_least = F.sum("n").over(Window.partitionBy("npi").orderBy(F.desc("held")))
    reached = counts.select("npi", F.least("held", at_least).alias("core")).groupBy("npi").agg(F.max("core").alias("core"))
    return reached.join(cores.select("npi", "ties", F.col("core").alias("previous")), "npi")


def referral_cores(pairs: DataFrame) -> DataFrame:
    """Per provider in any pair: ``npi``, its distinct ``ties`` in either direction, and its ``core``."""
    ties = materialize(distinct_ties(pairs))
    cores = materialize(ties.groupBy("npi").agg(F.count("*").alias("ties")).withColumn("core", F.col("ties")))
    changed = 1
    while changed:
        for _ in range(ROUNDS_PER_CHECKPOINT):
            cores = _lower(cores, ties)
        last = Observation()
        cores = materialize(cores.observe(last, F.count_if(F.col("core") != F.col("previous")).alias("changed"))).drop("previous")
        changed = last.get["changed"]
    return cores.select("npi", "ties", F.col("core").cast("int").alias("core"))
