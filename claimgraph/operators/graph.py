"""Claims to property graph: two node tables and two edge tables.

The graph is a directed multigraph:

* ``providers(npi)``: every valid provider number, in either role;
* ``procedures(hcpcs_code)``: every valid procedure code;
* ``billed_for``: one provider -> procedure edge per claim row with a valid
  billing provider and code (the servicing provider plays no part);
* ``referred_to``: one billing -> servicing edge per claim row whose two
  providers are valid and differ. The code is kept even when NULL or ''.

Edges are never deduplicated or aggregated and measures pass unfiltered.
Edges are narrow ``where().select()`` stages with no shuffle; the two node
tables are one partial + final hash aggregate each, so a hot key is collapsed
map-side before it is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import distinct_valid_pair, is_valid_key, valid_key
from claimgraph.functions.numeric import MONEY_SUM_TYPE, to_int32, to_money

BILLING = "billing_provider_npi_num"
SERVICING = "servicing_provider_npi_num"
CODE = "hcpcs_code"
MONTH = "claim_from_month"
BENEFICIARIES = "total_unique_beneficiaries"
CLAIMS = "total_claims"
PAID = "total_paid"


@dataclass(frozen=True)
class Graph:
    """The four graph tables as DataFrames."""

    providers: DataFrame
    procedures: DataFrame
    billed_for: DataFrame
    referred_to: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "providers": self.providers,
            "procedures": self.procedures,
            "billed_for": self.billed_for,
            "referred_to": self.referred_to,
        }


def provider_nodes(claims: DataFrame) -> DataFrame:
    """Distinct valid provider numbers from the billing or servicing role.

    Both roles come from a single scan: each row is exploded into its two
    numbers, so the union and the distinct are one aggregate.
    """
    both = claims.select(F.explode(F.array(valid_key(BILLING), valid_key(SERVICING))).alias("npi"))
    return both.where(F.col("npi").isNotNull()).distinct()


def procedure_nodes(claims: DataFrame) -> DataFrame:
    """Distinct valid procedure codes."""
    return claims.where(is_valid_key(CODE)).select(F.col(CODE).alias("hcpcs_code")).distinct()


def edge_attributes(claims: DataFrame) -> DataFrame:
    """Claim rows with the edge measures: month as text, 32-bit counts, decimal payment.

    The narrowing fails the job when a count does not fit 32 bits; NULL, zero
    and negative measures pass unchanged.
    """
    return claims.select(
        "*",
        F.col(MONTH).cast("string").alias("month"),
        to_int32(CLAIMS, "claims").alias("claims"),
        to_money(PAID).alias("paid"),
        to_int32(BENEFICIARIES, "beneficiaries").alias("beneficiaries"),
    )


def billed_for_edges(claims: DataFrame) -> DataFrame:
    """One provider -> procedure edge per row with a valid billing NPI and code."""
    rows = edge_attributes(claims.where(is_valid_key(BILLING) & is_valid_key(CODE)))
    return rows.select(
        F.col(BILLING).alias("provider_npi"),
        F.col(CODE).alias("hcpcs_code"),
        "month",
        "claims",
        "paid",
        "beneficiaries",
    )


def referred_to_edges(claims: DataFrame) -> DataFrame:
    """One billing -> servicing edge per row with two valid, different NPIs."""
    rows = edge_attributes(claims.where(distinct_valid_pair(BILLING, SERVICING)))
    return rows.select(
        F.col(BILLING).alias("from_npi"),
        F.col(SERVICING).alias("to_npi"),
        "month",
        F.col(CODE).alias("hcpcs_code"),
        "claims",
        "paid",
    )


def graph_from_claims(claims: DataFrame) -> Graph:
    """The four graph tables, as lazy plans over the claims."""
    return Graph(
        providers=provider_nodes(claims),
        procedures=procedure_nodes(claims),
        billed_for=billed_for_edges(claims),
        referred_to=referred_to_edges(claims),
    )


def referral_pairs(referred_to: DataFrame) -> DataFrame:
    """One row per ordered (from_npi, to_npi) with edge count and summed measures.

    The partial aggregate runs before the shuffle, so parallel edges of a busy
    pair are combined on the map side.
    """
    return referred_to.groupBy("from_npi", "to_npi").agg(
        F.count(F.lit(1)).alias("edges"),
        F.sum("claims").cast("bigint").alias("claims"),
        F.sum("paid").cast(MONEY_SUM_TYPE).alias("paid"),
    )


GRAPH_SUMMARY_COLUMNS = [
    "provider_nodes",
    "procedure_nodes",
    "billed_for_relationships",
    "referred_to_relationships",
    "total_nodes",
    "total_relationships",
    "row_count",
]


def summary_row(spark, counts: dict[str, int]) -> DataFrame:
    """A one-row summary frame from the four table counts."""
    nodes = counts["provider_nodes"] + counts["procedure_nodes"]
    rels = counts["billed_for_relationships"] + counts["referred_to_relationships"]
    values = {**counts, "total_nodes": nodes, "total_relationships": rels, "row_count": nodes + rels}
    schema = ", ".join(f"{c} bigint" for c in GRAPH_SUMMARY_COLUMNS)
    return spark.createDataFrame([tuple(int(values[c]) for c in GRAPH_SUMMARY_COLUMNS)], schema)


def graph_summary(claims: DataFrame) -> DataFrame:
    """Node and edge counts of the graph the claims give, in one scan and one shuffle.

    Each claim row becomes up to three (kind, key) rows: its billing and
    servicing numbers as providers and its code as a procedure, valid keys
    only. The billing row also carries the row's two edge flags (both edge
    kinds need a valid billing number). Grouping by (kind, key) combines
    map-side, so only distinct keys are shuffled; the second aggregate counts
    the groups per kind and sums the flags.
    """
    billed = is_valid_key(BILLING) & is_valid_key(CODE)
    referred = distinct_valid_pair(BILLING, SERVICING)
    def key_row(kind: str, key: F.Column, billed_flag: F.Column, referred_flag: F.Column) -> F.Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            key.alias("key"),
            billed_flag.cast("bigint").alias("billed"),
            referred_flag.cast("bigint").alias("referred"),
        )

    none = F.lit(0)
    tagged = F.array(
        key_row("provider", valid_key(BILLING), billed, referred),
        key_row("provider", valid_key(SERVICING), none, none),
        key_row("procedure", valid_key(CODE), none, none),
    )
    keys = claims.select(F.explode(tagged).alias("t")).select("t.*").where(F.col("key").isNotNull())
    per_key = keys.groupBy("kind", "key").agg(F.sum("billed").alias("billed"), F.sum("referred").alias("referred"))
    counts = per_key.agg(
        F.count_if(F.col("kind") == "provider").alias("provider_nodes"),
        F.count_if(F.col("kind") == "procedure").alias("procedure_nodes"),
        F.sum("billed").alias("billed_for_relationships"),
        F.sum("referred").alias("referred_to_relationships"),
    )
    p, c, b, r = (F.coalesce(F.col(n), F.lit(0)).cast("bigint") for n in GRAPH_SUMMARY_COLUMNS[:4])
    return counts.select(
        p.alias("provider_nodes"),
        c.alias("procedure_nodes"),
        b.alias("billed_for_relationships"),
        r.alias("referred_to_relationships"),
        (p + c).alias("total_nodes"),
        (b + r).alias("total_relationships"),
        (p + c + b + r).alias("row_count"),
    )


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set union: ``union`` alone keeps duplicates."""
    return a.unionByName(b).distinct()


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column (a partial and a final aggregate)."""
    return df.select(col).distinct()


def row_count(df: DataFrame) -> DataFrame:
    """All rows, as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


CHECK_RULES = [
    "provider_key_null",
    "provider_key_repeated",
    "procedure_key_null",
    "procedure_key_repeated",
    "billed_for_endpoint_null",
    "referred_to_endpoint_null",
    "key_too_long",
    "billed_for_dangling",
    "referred_to_dangling",
    "self_referral",
]


def _too_long(*cols: str, limit: int = 10) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.length(c) > limit, F.lit(False))
    return cond


def _key_rules(nodes: DataFrame, key: str, prefix: str) -> DataFrame:
    per_key = nodes.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum(F.when(F.col(key).isNull(), F.col("n"))).alias(f"{prefix}_key_null"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))).alias(f"{prefix}_key_repeated"),
        F.sum(F.when(_too_long(key), F.col("n"))).alias("too_long"),
    )


def _edge_rules(edges: DataFrame, a: str, b: str, a_nodes: DataFrame, b_nodes: DataFrame, *long_cols: str) -> DataFrame:
    """One row of edge counts: NULL endpoints, over-long keys, self loops and dangling endpoints.

    An edge dangles when its ``a`` endpoint is not a key of ``a_nodes`` or its
    ``b`` endpoint not a key of ``b_nodes``; a NULL endpoint matches no key.

    The edge table is read once. Edges collapse to one row per endpoint pair
    (partial aggregation combines a hot pair's edges map-side), each pair looks
    up its endpoints in the node keys by left outer joins, and one global
    aggregation counts every rule. Outer joins keep every pair, so no join
    filter is pushed into the scan and the pair aggregate is not recomputed
    for each rule.
    """
    per_pair = edges.groupBy(a, b).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_too_long(a, b, *long_cols)).alias("too_long"),
    )
    ak = a_nodes.select(F.col(a_nodes.columns[0]).alias("_a")).distinct()
    bk = b_nodes.select(F.col(b_nodes.columns[0]).alias("_b")).distinct()
    matched = per_pair.join(ak, per_pair[a] == ak["_a"], "left").join(bk, F.col(b) == bk["_b"], "left")
    n = F.col("n")
    return matched.agg(
        F.sum(F.when(F.col(a).isNull() | F.col(b).isNull(), n)).alias("endpoint_null"),
        F.sum("too_long").alias("too_long"),
        F.sum(F.when(F.col(a) == F.col(b), n)).alias("self_loop"),
        F.sum(F.when(F.col("_a").isNull() | F.col("_b").isNull(), n)).alias("dangling"),
    )


def check_graph(graph: Graph) -> DataFrame:
    """Violations of the graph's declared constraints, one row per rule."""
    prov = _key_rules(graph.providers, "npi", "provider")
    proc = _key_rules(graph.procedures, "hcpcs_code", "procedure")
    bf = _edge_rules(graph.billed_for, "provider_npi", "hcpcs_code", graph.providers, graph.procedures)
    rt = _edge_rules(graph.referred_to, "from_npi", "to_npi", graph.providers, graph.providers, "hcpcs_code")

    def rows(df: DataFrame, pairs: dict[str, str]) -> DataFrame:
        stack = ", ".join(f"'{rule}', CAST(coalesce(`{col}`, 0) AS BIGINT)" for rule, col in pairs.items())
        return df.selectExpr(f"stack({len(pairs)}, {stack}) AS (rule, violations)")

    # Each table's aggregate is read once; its over-long keys are one more
    # stacked row, summed over the tables by the final grouping.
    parts = [
        rows(
            prov,
            {
                "provider_key_null": "provider_key_null",
                "provider_key_repeated": "provider_key_repeated",
                "key_too_long": "too_long",
            },
        ),
        rows(
            proc,
            {
                "procedure_key_null": "procedure_key_null",
                "procedure_key_repeated": "procedure_key_repeated",
                "key_too_long": "too_long",
            },
        ),
        rows(
            bf,
            {"billed_for_endpoint_null": "endpoint_null", "billed_for_dangling": "dangling", "key_too_long": "too_long"},
        ),
        rows(
            rt,
            {
                "referred_to_endpoint_null": "endpoint_null",
                "self_referral": "self_loop",
                "referred_to_dangling": "dangling",
                "key_too_long": "too_long",
            },
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("rule").agg(F.sum("violations").cast("bigint").alias("violations"))


# Reference SQL over the raw claims table, for testing the plans above.

#: The raw claims renamed to the claims names, NaN payments read as NULL.
CLAIMS_CTE = """claims AS (
  SELECT BILLING_PROVIDER_NPI_NUM AS billing_provider_npi_num,
         SERVICING_PROVIDER_NPI_NUM AS servicing_provider_npi_num,
         HCPCS_CODE AS hcpcs_code,
         CLAIM_FROM_MONTH AS claim_from_month,
         TOTAL_UNIQUE_BENEFICIARIES AS total_unique_beneficiaries,
         TOTAL_CLAIMS AS total_claims,
         CASE WHEN isnan(TOTAL_PAID) THEN NULL ELSE TOTAL_PAID END AS total_paid
  FROM provider_claims)"""

PROVIDERS_CTE = """providers AS (
  SELECT DISTINCT npi FROM (
    SELECT billing_provider_npi_num AS npi FROM claims
    UNION ALL
    SELECT servicing_provider_npi_num AS npi FROM claims) r
  WHERE npi IS NOT NULL AND npi <> '')"""

PROCEDURES_CTE = """procedures AS (
  SELECT DISTINCT hcpcs_code FROM claims WHERE hcpcs_code IS NOT NULL AND hcpcs_code <> '')"""

BILLED_FOR_CTE = """billed_for AS (
  SELECT billing_provider_npi_num AS provider_npi,
         hcpcs_code,
         claim_from_month AS month,
         CAST(total_claims AS INTEGER) AS claims,
         CAST(total_paid AS DECIMAL(18,2)) AS paid,
         CAST(total_unique_beneficiaries AS INTEGER) AS beneficiaries
  FROM claims
  WHERE billing_provider_npi_num IS NOT NULL AND billing_provider_npi_num <> ''
    AND hcpcs_code IS NOT NULL AND hcpcs_code <> '')"""

REFERRED_TO_CTE = """referred_to AS (
  SELECT billing_provider_npi_num AS from_npi,
         servicing_provider_npi_num AS to_npi,
         claim_from_month AS month,
         hcpcs_code,
         CAST(total_claims AS INTEGER) AS claims,
         CAST(total_paid AS DECIMAL(18,2)) AS paid
  FROM claims
  WHERE billing_provider_npi_num IS NOT NULL AND billing_provider_npi_num <> ''
    AND servicing_provider_npi_num IS NOT NULL AND servicing_provider_npi_num <> ''
    AND billing_provider_npi_num <> servicing_provider_npi_num)"""

PAIRS_CTE = """pairs AS (
  SELECT from_npi, to_npi,
         CAST(count(*) AS BIGINT) AS edges,
         CAST(sum(claims) AS BIGINT) AS claims,
         CAST(sum(paid) AS DECIMAL(38,2)) AS paid
  FROM referred_to GROUP BY from_npi, to_npi)"""

GRAPH_CTES = ",\n".join([CLAIMS_CTE, PROVIDERS_CTE, PROCEDURES_CTE, BILLED_FOR_CTE, REFERRED_TO_CTE])
PAIRS_CTES = ",\n".join([CLAIMS_CTE, REFERRED_TO_CTE, PAIRS_CTE])

PROVIDER_NODES_SQL = f"WITH {CLAIMS_CTE},\n{PROVIDERS_CTE}\nSELECT npi FROM providers"
PROCEDURE_NODES_SQL = f"WITH {CLAIMS_CTE},\n{PROCEDURES_CTE}\nSELECT hcpcs_code FROM procedures"
BILLED_FOR_EDGES_SQL = f"WITH {CLAIMS_CTE},\n{BILLED_FOR_CTE}\nSELECT * FROM billed_for"
REFERRED_TO_EDGES_SQL = f"WITH {CLAIMS_CTE},\n{REFERRED_TO_CTE}\nSELECT * FROM referred_to"
REFERRAL_PAIRS_SQL = f"WITH {PAIRS_CTES}\nSELECT * FROM pairs"

GRAPH_SUMMARY_SQL = f"""WITH {GRAPH_CTES},
counts AS (
  SELECT (SELECT count(*) FROM providers) AS p, (SELECT count(*) FROM procedures) AS c,
         (SELECT count(*) FROM billed_for) AS b, (SELECT count(*) FROM referred_to) AS r)
SELECT CAST(p AS BIGINT) AS provider_nodes, CAST(c AS BIGINT) AS procedure_nodes,
       CAST(b AS BIGINT) AS billed_for_relationships, CAST(r AS BIGINT) AS referred_to_relationships,
       CAST(p + c AS BIGINT) AS total_nodes, CAST(b + r AS BIGINT) AS total_relationships,
       CAST(p + c + b + r AS BIGINT) AS row_count
FROM counts"""

CHECK_GRAPH_SQL = f"""WITH {GRAPH_CTES},
provider_counts AS (SELECT npi, count(*) AS n FROM providers GROUP BY npi),
procedure_counts AS (SELECT hcpcs_code, count(*) AS n FROM procedures GROUP BY hcpcs_code)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'provider_key_null' AS rule, (SELECT count(*) FROM providers WHERE npi IS NULL) AS violations
  UNION ALL SELECT 'provider_key_repeated', (SELECT coalesce(sum(n), 0) FROM provider_counts WHERE npi IS NOT NULL AND n > 1)
  UNION ALL SELECT 'procedure_key_null', (SELECT count(*) FROM procedures WHERE hcpcs_code IS NULL)
  UNION ALL SELECT 'procedure_key_repeated', (SELECT coalesce(sum(n), 0) FROM procedure_counts WHERE hcpcs_code IS NOT NULL AND n > 1)
  UNION ALL SELECT 'billed_for_endpoint_null', (SELECT count(*) FROM billed_for WHERE provider_npi IS NULL OR hcpcs_code IS NULL)
  UNION ALL SELECT 'referred_to_endpoint_null', (SELECT count(*) FROM referred_to WHERE from_npi IS NULL OR to_npi IS NULL)
  UNION ALL SELECT 'key_too_long',
    (SELECT count(*) FROM providers WHERE length(npi) > 10)
    + (SELECT count(*) FROM procedures WHERE length(hcpcs_code) > 10)
    + (SELECT count(*) FROM billed_for WHERE length(provider_npi) > 10 OR length(hcpcs_code) > 10)
    + (SELECT count(*) FROM referred_to WHERE length(from_npi) > 10 OR length(to_npi) > 10 OR length(hcpcs_code) > 10)
  UNION ALL SELECT 'billed_for_dangling', (SELECT count(*) FROM billed_for b
    WHERE NOT EXISTS (SELECT 1 FROM providers p WHERE p.npi = b.provider_npi)
       OR NOT EXISTS (SELECT 1 FROM procedures c WHERE c.hcpcs_code = b.hcpcs_code))
  UNION ALL SELECT 'referred_to_dangling', (SELECT count(*) FROM referred_to r
    WHERE NOT EXISTS (SELECT 1 FROM providers p WHERE p.npi = r.from_npi)
       OR NOT EXISTS (SELECT 1 FROM providers p WHERE p.npi = r.to_npi))
  UNION ALL SELECT 'self_referral', (SELECT count(*) FROM referred_to WHERE from_npi = to_npi)
) rules"""
