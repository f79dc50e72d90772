"""Risk that referrals carry from watchlisted providers to others.

A walker starts at a random watchlisted provider and follows referrals, stronger
ones more often. In each round it starts anew with probability 0.15, and also where
no referral leads on. A provider's score is the chance to meet the walker there
after 20 rounds.

Starting anew always leads to the same places, so it needs no join: the walk is
followed once without it, and the distributions after 0, 1, 2 ... steps are added
up with the chance that the last start lies so many rounds back. These chances
follow from the share of walkers that have come to a dead end after each step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimgraph.operators.traversal import follow, in_blocks
from claimgraph.workspace import materialize

ROUNDS, RESTART = 20, 0.15


def last_start_chances(dead_ends: list[float], rounds: int = ROUNDS, restart: float = RESTART) -> list[float]:
    """For 0 to ``rounds`` steps, the chance that the walker made them since its last start.

    ``dead_ends[k]`` is the share of walkers at a dead end ``k`` steps after a start.
    """
    going_on = 1 - restart
    started = [1.0]
    for t in range(rounds):
        stranded = sum(started[t - k] * going_on**k * dead_ends[k] for k in range(t + 1))
        started.append(restart + going_on * stranded)
    return [started[rounds - k] * going_on**k for k in range(rounds + 1)]


def risk_spread(pairs: DataFrame, sources: DataFrame, rounds: int = ROUNDS, restart: float = RESTART) -> DataFrame:
    """The score of every provider in a pair; scores add up to 1, or are all 0 without sources.

    Pairs with claims above 0 are followed in proportion to their claims.
    """
    nodes = materialize(pairs.select(F.explode(F.array("from_npi", "to_npi")).alias("npi")).distinct())
    links = pairs.where(F.col("claims") > 0).select("from_npi", "to_npi", "claims")
    totals = links.groupBy("from_npi").agg(F.sum("claims").cast("double").alias("total"))
    shares = links.join(totals, "from_npi").select("from_npi", "to_npi", (F.col("claims") / F.col("total")).alias("share"))
    edges, blocks = in_blocks(shares)

    present = materialize(nodes.join(sources, nodes["npi"] == sources["source"]).select("source"))
    n_sources = present.count()
    first = present.withColumn("weight", F.lit(1.0 / max(n_sources, 1))).select(F.col("source").alias("npi"), "weight")
    walkers = first.join(blocks, F.col("npi") == F.col("from_npi"), "left").select("npi", "blocks", "weight")
    steps, dead_ends = [], []
    for step in range(rounds + 1):
        stranded = Observation(f"risk_step_{step}")
        lost = F.sum(F.when(F.col("blocks").isNull(), F.col("weight")))
        walkers = materialize(walkers.observe(stranded, lost.alias("share")))
        steps.append(walkers.select("npi", "weight"))
        dead_ends.append(stranded.get["share"] or 0.0)
        passed = follow(walkers, edges).groupBy(F.col("to_npi").alias("npi"))
        walkers = passed.agg(F.max("to_blocks").alias("blocks"), F.sum(F.col("weight") * F.col("share")).alias("weight"))
    edges.unpersist()
    chances = last_start_chances(dead_ends, rounds, restart)
    parts = [walked.select("npi", (F.col("weight") * chance).alias("score")) for walked, chance in zip(steps, chances)]
    every = reduce(DataFrame.unionByName, parts, nodes.withColumn("score", F.lit(0.0)))
    return every.groupBy("npi").agg(F.sum("score").alias("score"))
