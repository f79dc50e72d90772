"""Row filters and lookups over claims.

Each filter is written on the positional columns of a claims-shaped frame, so
it can be applied to the raw file before it is conformed: the key and month
tests then reach the Parquet scan as pushed filters. Conforming afterwards
does not change any text value, so the rows are those the conformed claims
would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.joins import broadcast_if_bounded
from claimgraph.functions.keys import distinct_valid_pair, is_valid_key
from claimgraph.operators.graph import CLAIMS_CTE
from claimgraph.sources.claims import positional

BILLING, SERVICING, CODE, MONTH = 0, 1, 2, 3


def valid_key_claims(claims: DataFrame) -> DataFrame:
    """Rows whose billing NPI, servicing NPI and code are all valid keys."""
    b, s, c = (positional(claims, i) for i in (BILLING, SERVICING, CODE))
    return claims.where(is_valid_key(b) & is_valid_key(s) & is_valid_key(c))


def cross_provider_claims(claims: DataFrame) -> DataFrame:
    """Rows whose two providers are valid and differ: the rows that imply a referral."""
    return claims.where(distinct_valid_pair(positional(claims, BILLING), positional(claims, SERVICING)))


def month_slice(claims: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Rows whose month text lies in [first_month, last_month] by text order.

    NULL months drop out, and so do labels in other formats that sort outside
    the range. On a table laid out by month the filter prunes row groups.
    """
    m = positional(claims, MONTH)
    return claims.where((m >= F.lit(first_month)) & (m <= F.lit(last_month)))


def watchlist_keys(watchlist: DataFrame, col: str = "npi") -> DataFrame:
    """Distinct watchlist numbers as exact text (padded entries stay padded)."""
    return watchlist.where(F.col(col).isNotNull()).select(F.col(col).alias("_watch_npi")).distinct()


def watchlist_claims(claims: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Claim rows in which a watchlisted provider bills or services, each once.

    Two left joins against the distinct watchlist numbers flag each role; as the
    numbers are distinct, no claim row is multiplied. The list is broadcast when
    its size is proven small, so the claims are then never shuffled.
    """
    keys = broadcast_if_bounded(watchlist_keys(watchlist))
    b, s = positional(claims, BILLING), positional(claims, SERVICING)
    billing = keys.select(F.col("_watch_npi").alias("_wb"))
    servicing = keys.select(F.col("_watch_npi").alias("_ws"))
    flagged = claims.join(billing, b == billing["_wb"], "left").join(servicing, s == servicing["_ws"], "left")
    return flagged.where(F.col("_wb").isNotNull() | F.col("_ws").isNotNull()).select(*claims.columns)


# Reference SQL over the raw claims table, for testing the filters above.

#: The raw claims with lower-case names and untouched values.
NORMALIZED_CLAIMS_SQL = """SELECT BILLING_PROVIDER_NPI_NUM AS billing_provider_npi_num,
       SERVICING_PROVIDER_NPI_NUM AS servicing_provider_npi_num,
       HCPCS_CODE AS hcpcs_code,
       CLAIM_FROM_MONTH AS claim_from_month,
       TOTAL_UNIQUE_BENEFICIARIES AS total_unique_beneficiaries,
       TOTAL_CLAIMS AS total_claims,
       TOTAL_PAID AS total_paid
FROM provider_claims"""

#: The conformed claims: claims names and types, NaN payments as NULL.
CONFORMED_CLAIMS_SQL = f"WITH {CLAIMS_CTE}\nSELECT * FROM claims"

VALID_KEY_CLAIMS_SQL = f"""WITH {CLAIMS_CTE}
SELECT * FROM claims
WHERE billing_provider_npi_num IS NOT NULL AND billing_provider_npi_num <> ''
  AND servicing_provider_npi_num IS NOT NULL AND servicing_provider_npi_num <> ''
  AND hcpcs_code IS NOT NULL AND hcpcs_code <> ''"""

CROSS_PROVIDER_CLAIMS_SQL = f"""WITH {CLAIMS_CTE}
SELECT * FROM claims
WHERE billing_provider_npi_num IS NOT NULL AND billing_provider_npi_num <> ''
  AND servicing_provider_npi_num IS NOT NULL AND servicing_provider_npi_num <> ''
  AND billing_provider_npi_num <> servicing_provider_npi_num"""

MONTH_CLAIMS_SLICE_SQL = f"""WITH {CLAIMS_CTE}
SELECT * FROM claims WHERE claim_from_month >= '2023-01' AND claim_from_month <= '2023-06'"""

WATCHLIST_CLAIMS_SQL = f"""WITH {CLAIMS_CTE},
keys AS (SELECT DISTINCT npi FROM watchlist WHERE npi IS NOT NULL)
SELECT c.* FROM claims c
WHERE EXISTS (SELECT 1 FROM keys k WHERE k.npi = c.billing_provider_npi_num)
   OR EXISTS (SELECT 1 FROM keys k WHERE k.npi = c.servicing_provider_npi_num)"""

PREVIEW_CLAIMS_SQL = """SELECT CAST(row_number() OVER () AS INTEGER) AS row_number, *
FROM (SELECT * FROM provider_claims LIMIT 10) first_rows"""
