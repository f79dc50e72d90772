"""File and table profiles against PyArrow, exact counts and file sizes."""

from __future__ import annotations

import hashlib
import os

import pyarrow.parquet as pq
from claimgraph.plans import  profile


def test_dataset_profile_matches_footers(spark, sf_small):
    row = profile.dataset_profile(spark, sf_small).first()
    meta = pq.ParquetFile(os.path.join(sf_small, "provider_claims.parquet")).metadata
    assert row["file_name"] == "provider_claims.parquet"
    assert row["rows"] == meta.num_rows
    assert row["row_groups"] == meta.num_row_groups
    assert row["columns"] == 7
    assert row["bytes"] == os.path.getsize(os.path.join(sf_small, "provider_claims.parquet"))
    assert "BILLING_PROVIDER_NPI_NUM" in row["schema"]


def test_approx_cardinality_is_close(spark, sf_mid):
    exact = profile.key_cardinality(spark, sf_mid).first()
    approx = profile.approx_key_cardinality(spark, sf_mid).first()
    for a, e in zip(approx, exact):
        assert abs(a - e) <= 0.1 * e
        if e < 100:
            assert a == e
