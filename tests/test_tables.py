"""Catalog tables, set operations and the bulk-text round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimgraph.functions.keys import valid_keys
from claimgraph.operators.graph import distinct_values, row_count, union_distinct
from claimgraph.plans import inputs
from claimgraph.sources.claims import CLAIMS_SCHEMA
from claimgraph.sources.copytext import export_copy_text, parse_copy_lines, read_copy_lines
from tests.helpers import as_bag, spark_rows

# Made-up claim rows for the tests.
ROWS = [
    ("1000000001", "1000000002", "99213", "2024-01", 1, 2, 3.5),
    ("1000000001", "", "99213", None, None, 2, None),
    (" ", "1000000002", "J1234 ", "2024-02", 5, 6, -0.25),
]


def test_set_union_and_distinct(spark):
    a = spark.createDataFrame([("x",), ("y",), ("y",)], "k string")
    b = spark.createDataFrame([("y",), ("z",), (None,)], "k string")
    assert sorted(r[0] or "" for r in union_distinct(a, b).collect()) == ["", "x", "y", "z"]
    assert distinct_values(a, "k").count() == 2
    assert row_count(a).first()[0] == 3
    keyed = valid_keys(spark.createDataFrame(ROWS, CLAIMS_SCHEMA), "billing_provider_npi_num", "servicing_provider_npi_num")
    assert keyed.count() == 2


def test_bulk_text_parses_back_to_the_conformed_rows(spark, sf_small):
    conformed = inputs.conformed_claims(spark, sf_small)
    path = os.path.join(str(spark.conf.get("spark.checkpoint.dir")), "copy-text-case")
    export_copy_text(conformed, path)
    lines = read_copy_lines(spark, path)
    assert lines.count() == conformed.count()
    assert lines.where(F.col("line").contains('"')).count() == 0
    back = parse_copy_lines(lines, CLAIMS_SCHEMA)
    assert as_bag(spark_rows(back)) == as_bag(spark_rows(conformed))


@pytest.mark.parametrize("value", ['say "hi"', "back\\slash", "new\nline", "cr\rhere"])
def test_values_needing_escapes_are_refused(spark, value, tmp_path):
    # Made-up text values holding characters the format cannot carry unescaped.
    df = spark.createDataFrame([(value,)], "t string")
    with pytest.raises(Exception, match="escaping"):
        export_copy_text(df, str(tmp_path / "out"))
