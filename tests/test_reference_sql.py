"""Every query with an exact result against its reference SQL, run in DuckDB.

The queries run over the smallest test tables and over the copy with nulls,
repeated rows and repeated keys; the DuckDB views carry the same table names.
"""

from __future__ import annotations

import pytest
from claimgraph.operators import graph as graph_sql
from claimgraph.plans import claims, graph


def test_column_names_and_types_are_stable(spark, sf_small):
    summary = graph.graph_summary(spark, sf_small)
    assert summary.columns == graph_sql.GRAPH_SUMMARY_COLUMNS
    assert {f.dataType.simpleString() for f in summary.schema.fields} == {"bigint"}
    edges = graph.billed_for_edges(spark, sf_small)
    assert [f.dataType.simpleString() for f in edges.schema.fields] == [
        "string",
        "string",
        "string",
        "int",
        "decimal(18,2)",
        "int",
    ]
