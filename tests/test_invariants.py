"""Graph invariants, and results that must not depend on row order or partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimgraph.operators.communities import provider_communities
from claimgraph.operators.graph import (
    Graph,
    check_graph,
    graph_from_claims,
    graph_summary,
    referral_pairs,
    referred_to_edges,
)
from claimgraph.operators.rings import billing_rings
from claimgraph.plans import inputs
from tests.helpers import as_bag, spark_rows


@pytest.fixture(scope="module")
def claims(spark, sf_small):
    return inputs.claims(spark, sf_small)


def test_graph_invariants(claims):
    graph = graph_from_claims(claims)
    violations = {r["rule"]: r["violations"] for r in check_graph(graph).collect()}
    assert len(violations) == 10
    assert all(v == 0 for v in violations.values())
    assert graph.providers.count() == graph.providers.distinct().count()
    edge_filter = F.col("billing_provider_npi_num") != F.col("servicing_provider_npi_num")
    assert graph.referred_to.count() == claims.where(
        F.col("billing_provider_npi_num").isNotNull()
        & (F.col("billing_provider_npi_num") != "")
        & F.col("servicing_provider_npi_num").isNotNull()
        & (F.col("servicing_provider_npi_num") != "")
        & edge_filter
    ).count()


def test_check_graph_finds_planted_violations(spark, claims):
    graph = graph_from_claims(claims)
    # A made-up dangling edge and a repeated node, planted for the test.
    extra_edge = spark.createDataFrame(
        [("9999999999", "1000000000", "2024-01", "J0000", 1, None)], graph.referred_to.schema
    )
    broken = type(graph)(
        providers=graph.providers.unionByName(graph.providers.limit(1)),
        procedures=graph.procedures,
        billed_for=graph.billed_for,
        referred_to=graph.referred_to.unionByName(extra_edge),
    )
    got = {r["rule"]: r["violations"] for r in check_graph(broken).collect()}
    assert got["provider_key_repeated"] == 2
    assert got["referred_to_dangling"] == 1
    assert got["self_referral"] == 0


def test_rebuilding_is_idempotent(claims):
    first = as_bag(spark_rows(graph_from_claims(claims).billed_for))
    second = as_bag(spark_rows(graph_from_claims(claims).billed_for))
    assert first == second


def test_rings_on_a_planted_cycle(spark):
    # Made-up pairs: a 3-cycle a>b>c>a with a chord, and a 2-cycle d<->e.
    pairs = spark.createDataFrame(
        [
            ("a", "b", 1, 1, "5.00"),
            ("b", "c", 1, 1, "3.00"),
            ("c", "a", 1, 1, None),
            ("a", "c", 1, 1, "1.00"),
            ("d", "e", 1, 1, None),
            ("e", "d", 1, 1, None),
        ],
        "from_npi string, to_npi string, edges bigint, claims bigint, paid string",
    ).withColumn("paid", F.col("paid").cast("decimal(38,2)"))
    got = {r["ring"]: (r["length"], r["min_paid"]) for r in billing_rings(pairs).collect()}
    assert set(got) == {"a>b>c", "a>c", "d>e"}
    assert got["a>b>c"][0] == 3 and str(got["a>b>c"][1]) == "3.00"
    assert str(got["a>c"][1]) == "1.00"
    assert got["d>e"] == (2, None)


def test_check_graph_counts_every_rule_like_a_plain_loop(spark):
    # Made-up graph tables for the test: NULL and repeated node keys, NULL and
    # unknown endpoints, a self loop, a repeated pair and over-long keys.
    providers = [("1000000001",), ("1000000002",), ("1000000002",), (None,), ("12345678901",)]
    procedures = [("A0001",), ("B0002",), (None,), (None,), ("C0003",), ("C0003",), ("C0003",)]
    billed_for = [
        ("1000000001", "A0001"),
        ("1000000001", "A0001"),
        ("1000000002", "ZZZZZ"),
        ("9999999999", "B0002"),
        (None, "A0001"),
        ("1000000001", None),
        (None, None),
        ("12345678901", "C0003"),
    ]
    referred_to = [
        ("1000000001", "1000000002", "A0001"),
        ("1000000001", "1000000002", "A0001"),
        ("1000000002", "1000000002", "A0001"),
        ("1000000001", "9999999999", "A0001"),
        ("8888888888", "1000000001", "A0001"),
        (None, "1000000001", "A0001"),
        ("1000000001", None, "A0001"),
        ("1000000001", "1000000002", "TOO-LONG-CODE"),
        ("12345678901", "1000000001", "A0001"),
    ]
    graph = Graph(
        providers=spark.createDataFrame(providers, "npi string"),
        procedures=spark.createDataFrame(procedures, "hcpcs_code string"),
        billed_for=spark.createDataFrame(billed_for, "provider_npi string, hcpcs_code string"),
        referred_to=spark.createDataFrame(referred_to, "from_npi string, to_npi string, hcpcs_code string"),
    )

    def long(*vals):
        return any(v is not None and len(v) > 10 for v in vals)

    def repeated(keys):
        counts = {}
        for k in keys:
            if k is not None:
                counts[k] = counts.get(k, 0) + 1
        return sum(n for n in counts.values() if n > 1)

    npis = {k for (k,) in providers if k is not None}
    codes = {k for (k,) in procedures if k is not None}
    expected = {
        "provider_key_null": sum(k is None for (k,) in providers),
        "provider_key_repeated": repeated(k for (k,) in providers),
        "procedure_key_null": sum(k is None for (k,) in procedures),
        "procedure_key_repeated": repeated(k for (k,) in procedures),
        "billed_for_endpoint_null": sum(a is None or b is None for a, b in billed_for),
        "referred_to_endpoint_null": sum(a is None or b is None for a, b, _ in referred_to),
        "key_too_long": sum(long(k) for (k,) in providers)
        + sum(long(k) for (k,) in procedures)
        + sum(long(a, b) for a, b in billed_for)
        + sum(long(a, b, c) for a, b, c in referred_to),
        "billed_for_dangling": sum(a not in npis or b not in codes for a, b in billed_for),
        "referred_to_dangling": sum(a not in npis or b not in npis for a, b, _ in referred_to),
        "self_referral": sum(a is not None and a == b for a, b, _ in referred_to),
    }
    got = {r["rule"]: r["violations"] for r in check_graph(graph).collect()}
    assert got == expected
    assert all(v > 0 for v in expected.values())
