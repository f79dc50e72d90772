"""Billing rings: short directed referral cycles between providers.

A cycle of 2 to ``max_len`` distinct providers is found once, from its busiest
member: the one with the most pairs, the greater number (text order) of equals.
Paths from a start grow only through providers less busy than it. A provider in the
middle of a path thus meets busier ones only, of which there are few when it is busy
itself, so no provider multiplies all its pairs in one task. Each growth step is an
equi-join on the path's last provider, each closing step one on (last, start); paths
are checkpointed after each step. Rings are reported from their smallest provider
number, following the pairs' direction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.numeric import MONEY_SUM_TYPE
from claimgraph.operators.graph import PAIRS_CTES
from claimgraph.workspace import materialize

RING_SEPARATOR = ">"


def billing_rings(pairs: DataFrame, max_len: int = 4) -> DataFrame:
    """Simple directed cycles of 2..``max_len`` providers with the weakest link's payment.

    ``min_paid`` is the least pair payment along the cycle, ignoring NULL, and
    NULL when every pair's payment is NULL.

    Cycles of up to four providers are found from paths of at most two hops:
    a 2-cycle closes a 1-hop path, a 3-cycle closes a 2-hop path, and a 4-cycle
    joins a 2-hop path out of the start with a 2-hop path back into it, meeting
    at the opposite provider. Longer cycles extend the out-paths hop by hop.
    """
    edges = materialize(_by_business(pairs))
    # One hop from the start to a less busy provider.
    out1 = edges.where(F.col("target") < F.col("origin")).select(
        F.col("origin").alias("start"),
        F.col("target").alias("last"),
        F.array("origin", "target").alias("nodes"),
        F.col("paid").alias("min_paid"),
    )
    out1 = materialize(out1)
    rings = [_close(out1, edges, 2)]
    if max_len >= 3:
        out2 = materialize(_extend(out1, edges))
        rings.append(_close(out2, edges, 3))
        if max_len >= 4:
            rings.append(_four_cycles(out2, edges))
        paths = out2
        for length in range(5, max_len + 1):
            # Cycles of four come from _four_cycles, so the first step here passes over 3-hop paths.
            paths = materialize(_extend(paths, edges)) if length > 5 else materialize(_extend(_extend(paths, edges), edges))
            rings.append(_close(paths, edges, length))
    return reduce(DataFrame.unionByName, rings)


def _by_business(pairs: DataFrame) -> DataFrame:
    """The pairs as ``origin``, ``target`` and ``paid``; the ends are (pairs, npi), so they compare by how busy they are."""
    pairs = materialize(pairs.select("from_npi", "to_npi", F.col("paid").cast(MONEY_SUM_TYPE).alias("paid")))
    ends = pairs.select(F.explode(F.array("from_npi", "to_npi")).alias("npi")).groupBy("npi").agg(F.count("*").alias("pairs"))
    ends = materialize(ends.select("npi", F.struct("pairs", "npi").alias("end")))
    origins, targets = (ends.select(F.col("npi").alias(key), F.col("end").alias(name)) for key, name in (("from_npi", "origin"), ("to_npi", "target")))
    return pairs.join(origins, "from_npi").join(targets, "to_npi").select("origin", "target", "paid")


def _extend(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Paths one hop longer, through providers less busy than the start and not yet on the path."""
    grown = paths.join(edges, paths["last"] == edges["origin"]).where(
        (F.col("target") < F.col("start")) & ~F.array_contains("nodes", F.col("target"))
    )
    return grown.select(
        "start",
        F.col("target").alias("last"),
        F.concat("nodes", F.array("target")).alias("nodes"),
        F.least("min_paid", "paid").alias("min_paid"),
    )


def _ring(nodes: Column, length: int, min_paid: Column) -> list[Column]:
    """The output columns of a cycle, its ring turned to start at the smallest provider number."""
    npis = F.transform(nodes, lambda node: node["npi"])
    first = F.array_position(npis, F.array_min(npis)).cast("int")
    turned = F.concat(F.slice(npis, first, length), F.slice(npis, 1, first - 1))
    return [
        F.concat_ws(RING_SEPARATOR, turned).alias("ring"),
        F.lit(length).cast("int").alias("length"),
        min_paid.cast(MONEY_SUM_TYPE).alias("min_paid"),
    ]


def _close(paths: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Cycles formed by a pair from a path's last provider back to its start."""
    back = edges.where(F.col("origin") < F.col("target")).withColumnRenamed("paid", "back_paid")
    closed = paths.join(back, (paths["last"] == back["origin"]) & (paths["start"] == back["target"]))
    return closed.select(*_ring(F.col("nodes"), length, F.least("min_paid", "back_paid")))


def _four_cycles(out2: DataFrame, edges: DataFrame) -> DataFrame:
    """Start > a > b > c > start from a 2-hop path out of the start and a 2-hop path from b back to it."""
    home = edges.where(F.col("origin") < F.col("target")).select(
        F.col("origin").alias("c"), F.col("target").alias("start"), F.col("paid").alias("home_paid")
    )
    back2 = edges.join(home, F.col("target") == F.col("c")).where(F.col("origin") < F.col("start"))
    back2 = materialize(back2.select("start", F.col("origin").alias("last"), "c", F.least("paid", "home_paid").alias("back_paid")))
    met = out2.join(back2, ["start", "last"]).where(~F.array_contains("nodes", F.col("c")))
    return met.select(*_ring(F.concat("nodes", F.array("c")), 4, F.least("min_paid", "back_paid")))


def ring_members(rings: DataFrame) -> DataFrame:
    """Per provider in at least one ring: how many rings, and the shortest length."""
    members = rings.select(F.explode(F.split("ring", RING_SEPARATOR, -1)).alias("npi"), "length")
    return members.groupBy("npi").agg(
        F.count(F.lit(1)).alias("rings"), F.min("length").cast("int").alias("shortest")
    )


# Reference SQL (a recursive CTE) over the raw claims, for testing.

BILLING_RINGS_SQL = f"""WITH RECURSIVE {PAIRS_CTES},
walk(start, last, nodes, min_paid, len) AS (
  SELECT from_npi, to_npi, [from_npi, to_npi], paid, 2 FROM pairs WHERE to_npi > from_npi
  UNION ALL
  SELECT w.start, p.to_npi, list_append(w.nodes, p.to_npi), least(w.min_paid, p.paid), w.len + 1
  FROM walk w JOIN pairs p ON p.from_npi = w.last
  WHERE w.len < 4 AND p.to_npi > w.start AND NOT list_contains(w.nodes, p.to_npi))
SELECT array_to_string(w.nodes, '>') AS ring, CAST(w.len AS INTEGER) AS length,
       CAST(least(w.min_paid, p.paid) AS DECIMAL(38,2)) AS min_paid
FROM walk w JOIN pairs p ON p.from_npi = w.last AND p.to_npi = w.start"""

RING_MEMBERS_SQL = f"""WITH rings AS ({BILLING_RINGS_SQL}),
members AS (SELECT unnest(string_split(ring, '>')) AS npi, length FROM rings)
SELECT npi, CAST(count(*) AS BIGINT) AS rings, CAST(min(length) AS INTEGER) AS shortest
FROM members GROUP BY npi"""
