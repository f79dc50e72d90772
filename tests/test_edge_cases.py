"""The ten-row edge-case table: NULL and empty keys, self-billing, repeats, spaces."""

from __future__ import annotations

import pytest

from claimgraph.plans import claims as claim_plans
from claimgraph.plans import graph, profile
from tests.helpers import spark_rows, write_claims

# Made-up claim rows for the test; the comments say what each row exercises.
EDGE_ROWS = [
    ("0000000001", "1000000002", "99213", "2024-01", 12, 20, 100.50),  # ordinary referral
    ("0000000001", "1000000002", "99213", "2024-01", 12, 20, 100.50),  # duplicate: a second edge
    ("0000000001", "0000000001", "99213", "2024-02", 15, 30, 200.00),  # self-billing: no referral
    ("1000000002", "1000000003", "J0001", "2024-02", 13, 14, -25.25),  # negative payment is kept
    ("1000000003", "0000000001", None, "2024-03", 12, 12, 0.00),  # referral only; closes a ring
    ("1000000003", None, "00100", "2024-03", 20, 25, 75.00),  # billing edge only
    (None, "1000000004", "T1019", "2024-04", 12, 12, 10.00),  # two isolated nodes
    ("", "", "", "2024-04", 12, 12, 10.00),  # no nodes, no edges
    ("1000000002", " ", "99213", None, None, None, None),  # a space is a valid key
    ("0000000001", "1000000005", "", "2023-12", 12, 18, 40.00),  # referral with an empty code
]


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory) -> str:
    return write_claims(str(tmp_path_factory.mktemp("edge")), EDGE_ROWS)


def test_graph_counts(spark, edge_dir):
    row = graph.graph_summary(spark, edge_dir).first().asDict()
    assert row == {
        "provider_nodes": 6,
        "procedure_nodes": 4,
        "billed_for_relationships": 6,
        "referred_to_relationships": 6,
        "total_nodes": 10,
        "total_relationships": 12,
        "row_count": 22,
    }


def test_provider_nodes_keep_space_and_leading_zeros(spark, edge_dir):
    got = sorted(r[0] for r in spark_rows(graph.provider_nodes(spark, edge_dir)))
    assert got == [" ", "0000000001", "1000000002", "1000000003", "1000000004", "1000000005"]


def test_billed_for_rows(spark, edge_dir):
    got = spark_rows(graph.billed_for_edges(spark, edge_dir))
    assert len(got) == 6
    assert sorted(str(r["paid"]) for r in graph.billed_for_edges(spark, edge_dir).collect() if r["paid"] is not None) == [
        "-25.25",
        "100.50",
        "100.50",
        "200.00",
        "75.00",
    ]


def test_referred_to_keeps_null_and_empty_codes(spark, edge_dir):
    rows = graph.referred_to_edges(spark, edge_dir).collect()
    assert len(rows) == 6
    codes = [r["hcpcs_code"] for r in rows]
    assert None in codes and "" in codes
    assert all(r["from_npi"] != r["to_npi"] for r in rows)


def test_key_cardinality_and_month_range(spark, edge_dir):
    card = profile.key_cardinality(spark, edge_dir).first()
    assert tuple(card) == (4, 7, 5)
    months = profile.month_range(spark, edge_dir).first()
    assert tuple(months) == ("2023-12", "2024-04")


def test_filters(spark, edge_dir):
    # Rows 1-4 and the row whose servicing provider is a space.
    assert claim_plans.valid_key_claims(spark, edge_dir).count() == 5
    assert claim_plans.cross_provider_claims(spark, edge_dir).count() == 6


def test_no_rows_give_zero_counts(spark, tmp_path):
    empty = write_claims(str(tmp_path), [])
    row = graph.graph_summary(spark, empty).first()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, 0)
    assert graph.provider_nodes(spark, empty).count() == 0
    assert graph.billed_for_edges(spark, empty).count() == 0
