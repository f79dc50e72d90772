"""Streams over multi-file input: batches, restarts after a stop, late and replayed events."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimgraph.operators.graph import billed_for_edges, provider_nodes, referred_to_edges
from claimgraph.sources.claims import claims_view, conform_claims
from claimgraph.streaming.graph import run_edge_stream, run_node_stream, streamed_edges, streamed_nodes
from claimgraph.streaming.incremental import IncrementalLoad, loaded_table, run_incremental_load
from claimgraph.streaming.progress import current_progress, run_progress_stream
from tests.helpers import as_bag, spark_rows


class Stop(RuntimeError):
    """Stands for a load that is stopped part-way."""


def _split(src: str, folder: str, parts: int, sort_by: str | None = None) -> str:
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


@pytest.fixture(scope="module")
def claim_files(sf_small, tmp_path_factory) -> str:
    return _split(os.path.join(sf_small, "provider_claims.parquet"), str(tmp_path_factory.mktemp("claims")), 4)


def test_incremental_load_resumes_after_stop(spark, claim_files, tmp_path):
    load = IncrementalLoad(table_path=str(tmp_path / "table"), checkpoint_path=str(tmp_path / "ckpt"))

    def stop_at_third(batch_no: int, rows: int) -> None:
        if batch_no == 3:
            raise Stop("stopped")

    with pytest.raises(Exception):
        run_incremental_load(spark, claim_files, load, max_files_per_trigger=1, after_commit=stop_at_third)
    partial = loaded_table(spark, load).count()
    assert 0 < partial < spark.read.parquet(claim_files).count()
    result = run_incremental_load(spark, claim_files, load, max_files_per_trigger=1)
    assert result["status"] == "complete"
    # A batch made up for the test, written without its event as by a load cut off half way.
    loaded_table(spark, load).limit(5).write.parquet(str(tmp_path / "table" / "load_batch=9"))
    expected = as_bag(spark_rows(conform_claims(spark.read.parquet(claim_files))))
    assert as_bag(spark_rows(loaded_table(spark, load))) == expected
    progress = spark.read.json(load.progress_path)
    assert progress.select("batch_no").distinct().count() == 4
    assert progress.where(F.col("batch_no") == 4).first()["rows_loaded"] == len(expected)


def test_small_files_share_a_batch(spark, claim_files, tmp_path):
    load = IncrementalLoad(table_path=str(tmp_path / "table"), checkpoint_path=str(tmp_path / "ckpt"))
    assert run_incremental_load(spark, claim_files, load)["status"] == "complete"
    assert spark.read.json(load.progress_path).count() == 1


def _stop_at(batch_id: int):
    def hook(done: int) -> None:
        if done == batch_id:
            raise Stop("stopped")

    return hook


def test_edge_stream_gives_each_edge_once_across_restart(spark, claim_files, tmp_path):
    out, ckpt = str(tmp_path / "edges"), str(tmp_path / "ckpt")
    with pytest.raises(Exception):
        run_edge_stream(spark, claim_files, out, ckpt, max_files_per_trigger=1, after_commit=_stop_at(1))
    run_edge_stream(spark, claim_files, out, ckpt, max_files_per_trigger=1)
    run_edge_stream(spark, claim_files, out, ckpt, max_files_per_trigger=1)
    claims = claims_view(spark.read.parquet(claim_files))
    edges = streamed_edges(spark, out)
    assert edges.where("edge_type = 'billed_for'").count() == billed_for_edges(claims).count()
    assert edges.where("edge_type = 'referred_to'").count() == referred_to_edges(claims).count()


def test_node_stream_writes_each_key_once(spark, claim_files, tmp_path):
    out, ckpt = str(tmp_path / "nodes"), str(tmp_path / "ckpt")
    with pytest.raises(Exception):
        run_node_stream(spark, claim_files, out, ckpt, max_files_per_trigger=1, after_commit=_stop_at(2))
    run_node_stream(spark, claim_files, out, ckpt, max_files_per_trigger=1)
    run_node_stream(spark, claim_files, out, ckpt, max_files_per_trigger=1)
    nodes = streamed_nodes(spark, out)
    assert nodes.count() == nodes.distinct().count()
    providers = sorted(r[0] for r in nodes.where("node_type = 'provider'").select("node_key").collect())
    assert providers == sorted(r[0] for r in provider_nodes(claims_view(spark.read.parquet(claim_files))).collect())


def test_progress_counts_batches_from_before_a_pause(spark, tmp_path):
    """A load that resumes after eight days keeps its earlier rows (events made up for the test)."""
    events, out, ckpt = (str(tmp_path / n) for n in ("events", "out", "ckpt"))
    schema = "load_id bigint, batch_no int, batch_rows bigint, total_rows bigint, elapsed_seconds double, committed_at timestamp"
    for batch, other, day in ((1, 90, 1), (None, 91, 6), (2, 92, 9)):
        rows = [(2, other, 10, 100, 1.0, datetime(2025, 1, day))]
        if batch:
            rows.append((1, batch, 10_000, 20_000, float(batch), datetime(2025, 1, day)))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(events)
        run_progress_stream(spark, events, out, ckpt)
    last = current_progress(spark, out).where("load_id = 1 AND batch_no = 2").first()
    assert last["rows_loaded"] == 20_000
