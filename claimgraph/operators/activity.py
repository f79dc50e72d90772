"""Provider activity: one profile row per provider node, for ranking leads.

For every provider in the graph: how many billing edges it has, their summed
claims and payments, how many distinct procedures it billed, and how many
distinct providers it refers to and is referred by. Every figure is a grouped
aggregate that combines map-side before its shuffle, and the per-provider
results are joined on the provider number, so no step holds more than one
provider's row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.numeric import MONEY_SUM_TYPE
from claimgraph.operators.graph import PAIRS_CTES, Graph, referral_pairs


def provider_activity(graph: Graph) -> DataFrame:
    """Billing and referral figures of every provider node; 0 where it has none."""
    billed = graph.billed_for.groupBy(F.col("provider_npi").alias("npi")).agg(
        F.count(F.lit(1)).alias("billed_rows"),
        F.sum("claims").cast("bigint").alias("billed_claims"),
        F.sum("paid").cast(MONEY_SUM_TYPE).alias("billed_paid"),
        F.count_distinct("hcpcs_code").alias("procedures"),
    )
    pairs = referral_pairs(graph.referred_to)
    out_degree = pairs.groupBy(F.col("from_npi").alias("npi")).agg(F.count(F.lit(1)).alias("referrals_out"))
    in_degree = pairs.groupBy(F.col("to_npi").alias("npi")).agg(F.count(F.lit(1)).alias("referrals_in"))
    joined = graph.providers.join(billed, "npi", "left").join(out_degree, "npi", "left").join(in_degree, "npi", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "npi",
        F.coalesce("billed_rows", zero).alias("billed_rows"),
        "billed_claims",
        "billed_paid",
        F.coalesce("procedures", zero).alias("procedures"),
        F.coalesce("referrals_out", zero).alias("referrals_out"),
        F.coalesce("referrals_in", zero).alias("referrals_in"),
    )


# Reference SQL over the raw claims, for testing.

PROVIDER_ACTIVITY_SQL = f"""WITH {PAIRS_CTES},
providers AS (
  SELECT DISTINCT npi FROM (
    SELECT billing_provider_npi_num AS npi FROM claims
    UNION ALL
    SELECT servicing_provider_npi_num AS npi FROM claims) r
  WHERE npi IS NOT NULL AND npi <> ''),
billed AS (
  SELECT billing_provider_npi_num AS npi, count(*) AS billed_rows,
         CAST(sum(CAST(total_claims AS INTEGER)) AS BIGINT) AS billed_claims,
         CAST(sum(CAST(total_paid AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS billed_paid,
         count(DISTINCT hcpcs_code) AS procedures
  FROM claims
  WHERE billing_provider_npi_num IS NOT NULL AND billing_provider_npi_num <> ''
    AND hcpcs_code IS NOT NULL AND hcpcs_code <> ''
  GROUP BY billing_provider_npi_num),
outs AS (SELECT from_npi AS npi, count(*) AS referrals_out FROM pairs GROUP BY from_npi),
ins AS (SELECT to_npi AS npi, count(*) AS referrals_in FROM pairs GROUP BY to_npi)
SELECT p.npi,
       CAST(coalesce(b.billed_rows, 0) AS BIGINT) AS billed_rows,
       b.billed_claims, b.billed_paid,
       CAST(coalesce(b.procedures, 0) AS BIGINT) AS procedures,
       CAST(coalesce(o.referrals_out, 0) AS BIGINT) AS referrals_out,
       CAST(coalesce(i.referrals_in, 0) AS BIGINT) AS referrals_in
FROM providers p
LEFT JOIN billed b ON b.npi = p.npi
LEFT JOIN outs o ON o.npi = p.npi
LEFT JOIN ins i ON i.npi = p.npi"""
