"""The shared folder helpers: raw byte writes and shipping the package to executors."""

from __future__ import annotations

import io
import zipfile

from claimgraph import workspace
from claimgraph.workspace import fresh_dir, join, write_bytes


def test_write_bytes_round_trip(spark):
    data = bytes(range(256)) * 4096 + b"\x00tail"
    path = join(fresh_dir(spark, "bytes"), "blob.bin")
    write_bytes(spark, path, data)
    back = spark.read.format("binaryFile").load(path).select("length", "content").first()
    assert back["length"] == len(data)
    assert bytes(back["content"]) == data


def test_shipped_package_holds_every_module(spark, monkeypatch, tmp_path):
    monkeypatch.chdir(tmp_path)
    monkeypatch.setattr(workspace, "_SHIPPED", set())
    workspace.ship_package(spark)
    assert spark.sparkContext.applicationId in workspace._SHIPPED
    zips = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zip")
        .load(workspace.work_dir(spark, "py-files"))
        .select("path", "content")
        .collect()
    )
    assert zips
    for row in zips:
        names = set(zipfile.ZipFile(io.BytesIO(bytes(row["content"]))).namelist())
        assert "claimgraph/workspace.py" in names
        assert "claimgraph/operators/traversal.py" in names
        assert all(n.endswith((".py", ".sql")) for n in names)
