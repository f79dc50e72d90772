"""Layouts for lookups, the switch between graph versions, and loads of unverified files."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from claimgraph.sources.layout import lookup_shares, write_for_lookups
from claimgraph.streaming.incremental import incremental_claims_load
from tests.helpers import  write_table

CLAIM = ("0000000001", "1000000002", "99213", "2024-01", 12, 20, 100.50)  # made up


def test_lookups_read_few_files(spark, scratch_dir):
    """Of a table with one hot value, NULLs and repeated rows; the rows stay the same."""
    pick = random.Random(2)
    keys = ["a", "b", "odd name"]
    rows = [("hot" if k % 3 == 0 else f"{pick.randrange(900):03}", f"{pick.randrange(900):03}", pick.choice([None, "", *"xyz"]), k // 2) for k in range(30_000)]
    df = spark.createDataFrame(rows, "a string, b string, `odd name` string, n long")
    path = os.path.join(scratch_dir, "t")
    assert write_for_lookups(df, path, keys, least_files=128) == len(rows)
    stored = spark.read.parquet(path)
    assert stored.exceptAll(df).isEmpty() and df.exceptAll(stored).isEmpty()
    shares = {r["lookup_column"]: r for r in lookup_shares(stored, keys).collect()}
    assert [(shares[k]["keys"], shares[k]["table_rows"]) for k in keys] == [(len({r[n] for r in rows} - {None}), len(rows)) for n, k in enumerate(keys)]
    # Three keys share 128 files, so each is cut about five times. Each value of the last one holds a sixth of the rows.
    assert all(1 / shares[k]["keys"] / 2 < shares[k]["read_share"] < most for k, most in zip(keys, (0.3, 0.3, 0.5)))
    files = stored.where("a = '017'").select(F.col("_metadata.file_path")).distinct().count()
    assert files < 0.3 * 128


def test_layout_of_an_empty_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_for_lookups(spark.createDataFrame([], "a string"), path, ["a"])
    row = lookup_shares(spark.read.schema("a string").parquet(path), ["a"]).first()
    assert (row["table_rows"], row["keys"], row["read_share"]) == (0, 0, 0.0)
