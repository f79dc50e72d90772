"""Loads of delivered files: rejected copies, corrections, repeats and any order."""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import datetime

import pytest
from claimgraph.sources.copytext import copy_lines
from claimgraph.sources.deliveries import delivered_changes, delivered_claims, load_deliveries, rejected_copies
from tests.helpers import as_bag, spark_rows

SCHEMA = "file_id bigint, arrived_at timestamp, expected_sha256 string, content binary"

# Made-up claim lines for the tests.
LINE = "1000000001\t1000000002\t99213\t2024-01\t12\t20\t100.5\n"
NULLS = "\\N\t\t \t2024-01\t\\N\t-3\t\\N\n"


def _copy(file_id: int, day: int, text: str | bytes, checksum: str | None = "right") -> tuple:
    content = text.encode() if isinstance(text, str) else text
    return file_id, datetime(2024, 1, day), hashlib.sha256(content).hexdigest() if checksum == "right" else checksum, bytearray(content)


COPIES = [
    _copy(1, 1, LINE + LINE),
    _copy(1, 1, LINE + LINE),
    _copy(2, 1, LINE),
    _copy(2, 3, NULLS),
    _copy(2, 4, LINE, checksum="0" * 64),
    _copy(3, 1, LINE),
    _copy(3, 2, ""),
    _copy(4, 1, LINE, checksum=None),
]
ROW = ("1000000001", "1000000002", "99213", "2024-01", 12, 20, 100.5)
EXPECTED = [(1, *ROW), (1, *ROW), (2, None, "", " ", "2024-01", None, -3, None)]


@pytest.mark.parametrize("runs", [[COPIES], [COPIES, COPIES], [COPIES[::-1][:4], COPIES[:4]], [COPIES[:3], COPIES[3:]]])
def test_any_order_gives_the_latest_sound_copies(spark, tmp_path, runs):
    for copies in runs:
        load_deliveries(spark.createDataFrame(copies, SCHEMA), str(tmp_path))
    assert as_bag(spark_rows(delivered_claims(spark, str(tmp_path)))) == as_bag(EXPECTED)
    reasons = {(r["file_id"], r["reason"]) for r in rejected_copies(spark, str(tmp_path)).collect()}
    assert reasons == {(2, "checksum differs"), (4, "no checksum to compare")}
    assert rejected_copies(spark, str(tmp_path)).count() == 2


@pytest.mark.parametrize(
    "text",
    [
        LINE.rstrip("\n"),
        LINE + "\n",
        LINE.replace("99213", "99213-99213"),
        LINE.replace("\t20\t", "\t2.0\t"),
        LINE.replace("\t20\t", "\t9223372036854775808\t"),
        LINE.replace("100.5", "1e3"),
        LINE.replace("100.5", "100.5\t"),
        b"\xff" + LINE.encode(),
    ],
)
def test_malformed_copies_write_no_rows(spark, tmp_path, text):
    load_deliveries(spark.createDataFrame([_copy(1, 2, text), _copy(1, 1, LINE)], SCHEMA), str(tmp_path))
    assert spark_rows(delivered_claims(spark, str(tmp_path))) == [(1, *ROW)]
    assert rejected_copies(spark, str(tmp_path)).count() == 1


def test_changes_of_each_copy(spark):
    other = LINE.replace("100.5", "7")
    copies = COPIES + [_copy(5, 1, LINE + LINE + NULLS), _copy(5, 2, NULLS + LINE + LINE), _copy(5, 3, other + LINE), _copy(5, 4, LINE.replace("100.5", "100.50") + other)]
    found = delivered_changes(spark.createDataFrame(copies[::-1], SCHEMA)).collect()
    nulls, new = (None, "", " ", "2024-01", None, -3, None), (*ROW[:6], 7.0)
    expected = {(1, 1, ROW): 2, (2, 1, ROW): 1, (2, 3, ROW): -1, (2, 3, nulls): 1, (3, 1, ROW): 1, (3, 2, ROW): -1}
    expected |= {(5, 1, ROW): 2, (5, 1, nulls): 1, (5, 3, ROW): -1, (5, 3, nulls): -1, (5, 3, new): 1}
    assert {(r["file_id"], r["arrived_at"].day, tuple(r)[2:9]): r["change"] for r in found} == expected and len(found) == len(expected)


def test_changes_add_up_to_the_loaded_claims(spark, sf_small, tmp_path):
    deliveries = spark.read.parquet(f"{sf_small}/claim_deliveries.parquet")
    load_deliveries(deliveries, str(tmp_path))
    total = Counter()
    for r in delivered_changes(deliveries).collect():
        total[(r["file_id"], *tuple(r)[2:9])] += r["change"]
    assert +total == Counter(spark_rows(delivered_claims(spark, str(tmp_path)))) and min(total.values()) >= 0


def test_exported_payments_are_plain_and_exact(spark):
    paid = [1e7, 12345678.9, -2.5e-4, 0.0, 100.5, 1e30, None]
    text = [r["line"] for r in copy_lines(spark.createDataFrame([(p,) for p in paid], "paid double")).collect()]
    assert text[:5] == ["10000000.0", "12345678.9", "-0.00025", "0.0", "100.5"] and float(text[5]) == 1e30 and text[6] == r"\N"
