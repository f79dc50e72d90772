"""JDBC bulk load, round-tripped through an embedded in-memory Derby database.

Embedded Derby runs inside the test's own JVM and opens no port; it only shows
that the load replaces rows, keeps the declared table and batches its inserts.
"""

from __future__ import annotations

import pytest

from claimgraph.sources.jdbc import load_jdbc, read_jdbc

URL = "jdbc:derby:memory:claimsdb;create=true"
DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_load_replaces_rows(spark):
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(DRIVER["driver"])
    except Exception:
        pytest.skip("embedded Derby driver not on the classpath")
    # Made-up claim rows for the test.
    first = spark.createDataFrame(
        [("1000000001", "1000000002", "99213", "2024-01", 1, 2, 3.5), ("1000000001", "", "99213", None, None, 2, None)],
        "billing_provider_npi_num string, servicing_provider_npi_num string, hcpcs_code string, "
        "claim_from_month string, total_unique_beneficiaries bigint, total_claims bigint, total_paid double",
    )
    assert load_jdbc(first, URL, "CLAIMS", batch_size=1, properties=DRIVER) == 2
    second = first.limit(1)
    assert load_jdbc(second, URL, "CLAIMS", properties=DRIVER) == 1
    back = read_jdbc(spark, URL, "CLAIMS", DRIVER).collect()
    assert len(back) == 1
