"""Graph queries over a claims delivery folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimgraph.operators import graph as g
from claimgraph.plans import inputs


def provider_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid provider number, billing or servicing."""
    return g.provider_nodes(inputs.claims(spark, data_dir))


def procedure_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid procedure code."""
    return g.procedure_nodes(inputs.claims(spark, data_dir))


def billed_for_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One provider -> procedure edge per qualifying claim row."""
    return g.billed_for_edges(inputs.claims(spark, data_dir))


def referred_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One billing -> servicing edge per qualifying claim row."""
    return g.referred_to_edges(inputs.claims(spark, data_dir))


def referral_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral edges collapsed to one row per ordered provider pair."""
    return g.referral_pairs(g.referred_to_edges(inputs.claims(spark, data_dir)))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node and edge counts of the graph the claims give."""
    return g.graph_summary(inputs.claims(spark, data_dir))


def check_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint violations of the graph built and stored from the claims.

    The build checks the tables it wrote before switching readers to them;
    those counts, one row per rule, are the result.
    """
    from claimgraph.plans.build import GraphCheckFailed, build_claims_graph_tables

    try:
        built = build_claims_graph_tables(spark, data_dir)
    except GraphCheckFailed as failed:
        built = failed.build
    return spark.createDataFrame(built.violations, "rule string, violations bigint")


def provider_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing and referral figures of every provider, for ranking leads."""
    from claimgraph.operators.activity import provider_activity as activity

    return activity(g.graph_from_claims(inputs.claims(spark, data_dir)))
