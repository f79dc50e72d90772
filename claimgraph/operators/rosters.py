"""Servicing providers that left one billing provider and later began under another.

When many of one provider's people turn up under a new number, the business may have
been continued there. A move is a pair of stays of the same servicing provider, the
first over before the second begins. Stays are compared within their servicing
provider, in blocks where it has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.operators.profile import MONTH_PATTERN
from claimgraph.workspace import materialize

#: Stays of a servicing provider that an earlier one of its stays meets in one task.
BLOCK_STAYS = 1000


def stays(referred_to: DataFrame) -> DataFrame:
    """The ``first`` and ``last`` month of each servicing provider with each billing provider; malformed months are left out."""
    dated = referred_to.where(F.col("month").rlike(MONTH_PATTERN))
    return dated.groupBy("to_npi", "from_npi").agg(F.min("month").alias("first"), F.max("month").alias("last"))


def roster_moves(referred_to: DataFrame) -> DataFrame:
    """Per ordered pair of billing providers with a move: how many ``moved``, their share of the old ``roster``, and the ``first_move``."""
    every = materialize(stays(referred_to))
    blocks = every.groupBy("to_npi").agg(F.count("*").alias("stays")).where("stays > 1")
    blocks = blocks.select("to_npi", F.ceil(F.col("stays") / BLOCK_STAYS).cast("int").alias("blocks"))
    several = materialize(every.join(blocks, "to_npi"))
    began = several.select("to_npi", F.pmod(F.xxhash64("from_npi"), "blocks").cast("int").alias("block"), F.col("from_npi").alias("new_npi"), "first")
    left = several.select("to_npi", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("from_npi").alias("old_npi"), "last")
    moves = left.join(began, ["to_npi", "block"]).where(F.col("last") < F.col("first"))
    pairs = moves.groupBy("old_npi", "new_npi").agg(F.count("*").alias("moved"), F.min("first").alias("first_move"))
    rosters = every.groupBy(F.col("from_npi").alias("old_npi")).agg(F.count("*").alias("roster"))
    share = (F.col("moved") / F.col("roster")).alias("moved_share")
    return pairs.join(rosters, "old_npi").select("old_npi", "new_npi", "moved", "roster", share, "first_move")
