"""Referral-graph queries over a delivery folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimgraph.operators import communities, cores, leads, rings, risk, rosters, similarity, traversal
from claimgraph.operators.graph import billed_for_edges
from claimgraph.operators.graph import referral_pairs as collapse_pairs
from claimgraph.operators.graph import referred_to_edges
from claimgraph.plans import inputs


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return collapse_pairs(referred_to_edges(inputs.claims(spark, data_dir)))


def _sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return traversal.traversal_sources(inputs.watchlist(spark, data_dir))


def referral_chains(spark: SparkSession, data_dir: str, max_depth: int = 3) -> DataFrame:
    """Every simple referral path of 1 to 3 hops from a watchlisted provider."""
    return traversal.referral_chains(_pairs(spark, data_dir), _sources(spark, data_dir), max_depth)


def shortest_referral_hops(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    """Fewest referral hops from each watchlisted provider, within 3."""
    return traversal.shortest_hops(_pairs(spark, data_dir), _sources(spark, data_dir), max_hops)


def watchlist_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers first reached at each hop count from each watchlisted provider."""
    return traversal.reach_counts(shortest_referral_hops(spark, data_dir))


def cheapest_referral_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least total cost from each watchlisted provider, strong ties costing little."""
    return traversal.cheapest_paths(_pairs(spark, data_dir), _sources(spark, data_dir))


def watchlist_referral_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral pairs into or out of each watchlisted provider."""
    watchlist = inputs.watchlist(spark, data_dir)
    edges = traversal.edges_of(referred_to_edges(inputs.claims(spark, data_dir)), watchlist)
    return traversal.watchlist_referral_edges(collapse_pairs(edges), watchlist)


def billing_rings(spark: SparkSession, data_dir: str, max_len: int = 4) -> DataFrame:
    """Directed referral cycles of 2 to 4 providers, each once."""
    return rings.billing_rings(_pairs(spark, data_dir), max_len)


def ring_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ring member, the number of rings and the shortest ring length."""
    return rings.ring_members(billing_rings(spark, data_dir))


def provider_communities(spark: SparkSession, data_dir: str, max_rounds: int = 10) -> DataFrame:
    """Communities of providers by weighted label propagation."""
    return communities.provider_communities(_pairs(spark, data_dir), max_rounds)


def community_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers per community."""
    return communities.community_sizes(provider_communities(spark, data_dir))


def watchlist_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly referrals lead from watchlisted providers to every other."""
    return risk.risk_spread(_pairs(spark, data_dir), _sources(spark, data_dir))


def similar_billers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten providers whose billed procedures are most like those of each watchlisted one."""
    return similarity.similar_billers(billed_for_edges(inputs.claims(spark, data_dir)), _sources(spark, data_dir))


def investigation_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sign of fraud, one row per provider."""
    return leads.investigation_leads(inputs.claims(spark, data_dir), inputs.watchlist(spark, data_dir))


def referral_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each provider sits in a dense web of referrals."""
    return cores.referral_cores(_pairs(spark, data_dir))


def roster_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servicing providers that left one billing provider and later began under another."""
    return rosters.roster_moves(referred_to_edges(inputs.claims(spark, data_dir)))
