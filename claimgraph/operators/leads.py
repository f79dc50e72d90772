"""Every sign of fraud in the claims and their graph, one row per provider."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.joins import broadcast_if_bounded
from claimgraph.functions.numeric import MONEY_SUM_TYPE
from claimgraph.operators import communities, pricing, risk, rings, traversal
from claimgraph.operators.graph import billed_for_edges, provider_nodes, referral_pairs, referred_to_edges
from claimgraph.workspace import materialize


def billing_months(billed_for: DataFrame) -> DataFrame:
    """Billing edges summed by provider, code and month, in a form that the price and growth signs read like edges.

    ``claims`` and ``known_paid`` sum the edges that have both; ``paid`` sums all.
    """
    known = F.col("claims").isNotNull() & F.col("paid").isNotNull()
    return billed_for.groupBy("provider_npi", "hcpcs_code", "month").agg(
        F.sum(F.when(known, F.col("claims"))).alias("claims"), F.sum(F.when(known, F.col("paid"))).alias("known_paid"), F.sum("paid").alias("paid")
    )


def investigation_leads(claims: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The signs of every provider node, for reviewers who choose whom to investigate.

    Referral pairs and monthly billing sums are computed once and feed all signs.
    Each sign gives rows by provider; one grouping brings them together, so there is
    a single shuffle instead of a join for each.
    """
    pairs = materialize(referral_pairs(referred_to_edges(claims)))
    months = materialize(billing_months(billed_for_edges(claims)))
    sources = materialize(traversal.traversal_sources(watchlist))
    listed = sources.select(F.col("source").alias("npi"), F.lit(True).alias("watchlisted"))

    groups = materialize(communities.provider_communities(pairs))
    per_group = groups.join(broadcast_if_bounded(listed), "npi").groupBy("community").agg(F.count("*").alias("community_watchlisted"))
    prices = pricing.provider_price_ratios(months.drop("paid").withColumnRenamed("known_paid", "paid"))
    surges = pricing.provider_payment_surges(months)
    by_provider = [F.col("provider_npi").alias("npi")]
    signs = [
        provider_nodes(claims).withColumn("is_node", F.lit(True)),
        listed.withColumn("hops", F.lit(0)),
        traversal.hops_from_any(pairs, sources).withColumnRenamed("distance", "hops"),
        rings.ring_members(rings.billing_rings(pairs)).select("npi", "rings"),
        groups.join(broadcast_if_bounded(per_group), "community", "left"),
        months.groupBy(*by_provider).agg(F.sum("paid").cast(MONEY_SUM_TYPE).alias("paid")),
        prices.groupBy(*by_provider).agg(F.max("price_ratio").alias("top_price_ratio")),
        surges.groupBy(*by_provider).agg(F.max("growth").alias("top_growth")),
        risk.risk_spread(pairs, sources).withColumnRenamed("score", "risk"),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), signs)
    joined = every.groupBy("npi").agg(*(F.max(c).alias(c) for c in every.columns if c != "npi")).where("is_node")
    return joined.select(
        "npi",
        F.coalesce("watchlisted", F.lit(False)).alias("watchlisted"),
        F.col("hops").cast("int").alias("hops"),
        F.coalesce("rings", F.lit(0)).cast("bigint").alias("rings"),
        "community",
        F.coalesce("community_watchlisted", F.lit(0)).cast("bigint").alias("community_watchlisted"),
        "paid",
        "top_price_ratio",
        "top_growth",
        F.coalesce("risk", F.lit(0.0)).alias("risk"),
    )
