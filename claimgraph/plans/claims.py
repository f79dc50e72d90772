"""Claims queries over a delivery folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimgraph.operators import claims as ops
from claimgraph.plans import inputs
from claimgraph.sources.claims import conform_claims, normalize_columns as lower_names

#: Service months the month slice returns, both included.
SLICE_FIRST_MONTH = "2023-01"
SLICE_LAST_MONTH = "2023-06"


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw claims with lower-case column names and untouched values."""
    return lower_names(inputs.raw_claims(spark, data_dir))


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw claims bound by position to the claims names and types."""
    return inputs.conformed_claims(spark, data_dir)


def valid_key_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed claims whose three keys are all valid."""
    return conform_claims(ops.valid_key_claims(inputs.raw_claims(spark, data_dir)))


def cross_provider_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed claims whose two providers are valid and differ."""
    return conform_claims(ops.cross_provider_claims(inputs.raw_claims(spark, data_dir)))


def month_claims_slice(
    spark: SparkSession,
    data_dir: str,
    first_month: str = SLICE_FIRST_MONTH,
    last_month: str = SLICE_LAST_MONTH,
) -> DataFrame:
    """Conformed claims of a range of service months."""
    return conform_claims(ops.month_slice(inputs.raw_claims(spark, data_dir), first_month, last_month))


def watchlist_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed claims in which a watchlisted provider bills or services."""
    raw = inputs.raw_claims(spark, data_dir)
    return conform_claims(ops.watchlist_claims(raw, inputs.watchlist(spark, data_dir)))


def preview_claims(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first rows of the raw claims file in stored order."""
    from claimgraph.operators.profile import preview

    return preview(inputs.raw_claims(spark, data_dir), n)



def late_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed claims that lie more than three months behind the month order of their file."""
    from claimgraph.operators.lateness import late_claim_rows as late

    return late(inputs.raw_claims(spark, data_dir))
