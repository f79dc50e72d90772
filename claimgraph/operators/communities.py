"""Provider communities by weighted label propagation (Raghavan, Albert and Kumara, 2007).

Ties are undirected: neighbours a and b weigh the claims of (a, b) plus those of
(b, a), NULL as 0. Every label starts as the provider's own number. In each
round all providers update at once from the previous labels: label L scores
the summed weight of neighbours labelled L, and the provider's current label
also gains its heaviest tie, a self-vote that damps the oscillation plain
synchronous propagation shows. The highest score wins, ties going to the
smallest label in text order. Rounds stop when no label changes, or after
``max_rounds``.

Per round this is one join of the tie list with the labels, a grouped sum per
(provider, label) that is combined map-side, and a grouped arg-max per provider.
Scores are integer sums and the tie-break is total, so the result does not
depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimgraph.operators.graph import PAIRS_CTES
from claimgraph.workspace import materialize


def undirected_ties(pairs: DataFrame) -> DataFrame:
    """Each unordered tie in both directions as (npi, neighbour, w)."""
    claims = F.coalesce(F.col("claims"), F.lit(0)).cast("bigint")
    directed = pairs.select("from_npi", "to_npi", claims.alias("c"))
    both = directed.select(F.col("from_npi").alias("npi"), F.col("to_npi").alias("neighbour"), "c").unionByName(
        directed.select(F.col("to_npi").alias("npi"), F.col("from_npi").alias("neighbour"), "c")
    )
    return both.groupBy("npi", "neighbour").agg(F.sum("c").cast("bigint").alias("w"))


def _propagate(labels: DataFrame, ties: DataFrame, heaviest: DataFrame) -> DataFrame:
    """One synchronous round: every provider takes its best-scoring label.

    Returns (npi, label, changed), ``changed`` marking labels this round moved.
    """
    neighbour_votes = ties.join(labels.select(F.col("npi").alias("neighbour"), F.col("label")), "neighbour").select(
        "npi", "label", "w"
    )
    self_votes = labels.join(heaviest, "npi").select("npi", "label", F.col("self_w").alias("w"))
    scores = neighbour_votes.unionByName(self_votes).groupBy("npi", "label").agg(F.sum("w").alias("score"))
    # Highest score first, then the smallest label.
    best = scores.groupBy("npi").agg(
        F.min_by("label", F.struct((-F.col("score")).alias("neg"), F.col("label"))).alias("label")
    )
    # Every provider votes for itself, so each has a previous label.
    return best.join(labels.select("npi", F.col("label").alias("previous")), "npi").select(
        "npi", "label", (F.col("label") != F.col("previous")).alias("changed")
    )


#: Label-propagation rounds planned together between two checkpoints.
ROUNDS_PER_CHECKPOINT = 2


def provider_communities(pairs: DataFrame, max_rounds: int = 10) -> DataFrame:
    """Final label (community) of every provider that occurs in a pair.

    Rounds are planned two at a time and checkpointed together; the number of
    labels the last round changed is observed while they are written. A round
    after a quiet one changes nothing either, so stopping after a quiet second
    round gives the same labels as stopping at the first quiet round.
    """
    ties = materialize(undirected_ties(pairs))
    heaviest = materialize(ties.groupBy("npi").agg(F.max("w").alias("self_w")))
    labels = materialize(heaviest.select("npi", F.col("npi").alias("label")))
    done = 0
    while done < max_rounds:
        steps = min(ROUNDS_PER_CHECKPOINT, max_rounds - done)
        current = labels
        for _ in range(steps):
            moved = _propagate(current, ties, heaviest)
            current = moved.select("npi", "label")
        done += steps
        obs = Observation(f"label_rounds_{done}")
        labels = materialize(moved.observe(obs, F.count_if("changed").alias("changed"))).select("npi", "label")
        if obs.get["changed"] == 0:
            break
    return labels.select("npi", F.col("label").alias("community"))


def community_sizes(communities: DataFrame) -> DataFrame:
    """Number of providers carrying each community label."""
    return communities.groupBy("community").agg(F.count(F.lit(1)).alias("members"))


# Reference SQL over the raw claims, for testing: the rounds unrolled. A round
# applied to labels that no longer change leaves them unchanged, so unrolling
# all rounds gives the same labels as stopping at the first quiet round.


def _label_rounds_sql(rounds: int) -> str:
    parts = [
        """ties AS (
  SELECT npi, neighbour, CAST(sum(c) AS BIGINT) AS w FROM (
    SELECT from_npi AS npi, to_npi AS neighbour, coalesce(claims, 0) AS c FROM pairs
    UNION ALL
    SELECT to_npi, from_npi, coalesce(claims, 0) FROM pairs) t
  GROUP BY npi, neighbour)""",
        "heaviest AS (SELECT npi, max(w) AS self_w FROM ties GROUP BY npi)",
        "labels_0 AS (SELECT npi, npi AS label FROM heaviest)",
    ]
    for k in range(1, rounds + 1):
        prev = f"labels_{k - 1}"
        parts.append(
            f"""labels_{k} AS (
  SELECT npi, label FROM (
    SELECT npi, label, row_number() OVER (PARTITION BY npi ORDER BY score DESC, label ASC) AS rk FROM (
      SELECT npi, label, sum(w) AS score FROM (
        SELECT t.npi, l.label, t.w FROM ties t JOIN {prev} l ON l.npi = t.neighbour
        UNION ALL
        SELECT l.npi, l.label, h.self_w FROM {prev} l JOIN heaviest h ON h.npi = l.npi) votes
      GROUP BY npi, label) scores) ranked
  WHERE rk = 1)"""
        )
    return f"WITH {PAIRS_CTES},\n" + ",\n".join(parts) + f"\nSELECT npi, label AS community FROM labels_{rounds}"


PROVIDER_COMMUNITIES_SQL = _label_rounds_sql(10)

COMMUNITY_SIZES_SQL = f"""WITH communities AS ({PROVIDER_COMMUNITIES_SQL})
SELECT community, CAST(count(*) AS BIGINT) AS members FROM communities GROUP BY community"""
