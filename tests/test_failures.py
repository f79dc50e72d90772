"""Failure paths: over-long keys, wrong column counts, overflow, NaN, bad checksums."""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
import pytest

from claimgraph.operators.graph import billed_for_edges, referred_to_edges
from claimgraph.plans import inputs
from claimgraph.sources.claims import ClaimsFormatError, claims_view, conform_claims
from claimgraph.sources.copytext import copy_lines
from tests.helpers import RAW_CLAIMS_SCHEMA, write_claims

# Made-up claim rows for the tests.
GOOD = ("1000000001", "1000000002", "99213", "2024-01", 12, 20, 100.5)


def _raw(spark, folder):
    return inputs.raw_claims(spark, folder)


def test_eleven_character_npi_fails_conform(spark, tmp_path):
    folder = write_claims(str(tmp_path), [GOOD, ("10000000011", "1000000002", "99213", "2024-01", 1, 1, 1.0)])
    with pytest.raises(Exception, match="longer than 10"):
        conform_claims(_raw(spark, folder)).collect()


@pytest.mark.parametrize("width", [6, 8])
def test_wrong_column_count_fails_before_reading(spark, tmp_path, width):
    fields = [pa.field(f"c{i}", pa.string()) for i in range(width)]
    folder = write_claims(str(tmp_path), [tuple("x" for _ in range(width))], schema=pa.schema(fields))
    with pytest.raises(ClaimsFormatError):
        conform_claims(_raw(spark, folder))


def test_claims_over_32_bits_load_but_edges_fail(spark, tmp_path):
    folder = write_claims(str(tmp_path), [GOOD, ("1000000001", "1000000003", "99213", "2024-01", 1, 3_000_000_000, 1.0)])
    conformed = conform_claims(_raw(spark, folder))
    assert conformed.count() == 2
    claims = claims_view(_raw(spark, folder))
    with pytest.raises(Exception, match="32-bit"):
        billed_for_edges(claims).collect()
    with pytest.raises(Exception, match="32-bit"):
        referred_to_edges(claims).collect()


def test_nan_payment_becomes_null(spark, tmp_path):
    folder = write_claims(str(tmp_path), [("1000000001", "1000000002", "99213", "2024-01", 1, 1, math.nan)])
    assert conform_claims(_raw(spark, folder)).first()["total_paid"] is None
    # The raw read keeps it.
    assert math.isnan(_raw(spark, folder).first()["TOTAL_PAID"])


def test_uncastable_text_fails_instead_of_becoming_null(spark, tmp_path):
    schema = pa.schema([pa.field(n, pa.string()) for n in ["a", "b", "c", "d", "e", "f", "g"]])
    folder = write_claims(str(tmp_path), [("1", "2", "3", "2024-01", "12", "twelve", "1.5")], schema=schema)
    with pytest.raises(Exception, match="does not fit"):
        conform_claims(_raw(spark, folder)).collect()


def test_copy_text_rejects_values_needing_escapes(spark):
    # Made-up value holding a tab, for the test.
    df = spark.createDataFrame([("a\tb", 1)], "t string, n bigint")
    with pytest.raises(Exception, match="escaping"):
        copy_lines(df).collect()


def test_binding_by_name_reorders_columns(spark, tmp_path):
    reordered = pa.schema(list(reversed(list(RAW_CLAIMS_SCHEMA))))
    folder = write_claims(str(tmp_path), [tuple(reversed(GOOD))], schema=reordered)
    by_name = conform_claims(_raw(spark, folder), by="name").first()
    assert tuple(by_name) == GOOD
    by_position = conform_claims(_raw(spark, folder).select(*RAW_CLAIMS_SCHEMA.names))
    assert tuple(by_position.first()) == GOOD


def test_fractional_counts_fail(spark):
    row = ("1", "2", "A", "2024-01", 1.9, 3.0, 1.0)
    raw = spark.createDataFrame([row], "a string, b string, c string, d string, e double, f double, g double")
    with pytest.raises(Exception, match="does not fit"):
        conform_claims(raw).collect()
