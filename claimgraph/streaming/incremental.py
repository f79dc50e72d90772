"""Incremental claims load: separately committed batches that survive a stop.

The raw claims are read as a file stream; each micro-batch is conformed and
written into a folder of its own in the claims table, then one event names this
folder. The stream's checkpoint records which source files make up each batch,
and a batch is only marked done after both writes, so a load stopped at any
point and restarted from the same checkpoint replays the unfinished batch with
the same files. Every attempt has a new folder, and readers take only the one
that a batch's first event names: a batch is seen as a whole or not at all, and a
replay never touches rows that readers see.
When the stream is exhausted the table is recounted against the source.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimgraph.operators.loads import BATCH_SCHEMA, progress_columns
from claimgraph.sources.claims import CLAIMS_COLUMNS, CLAIMS_SCHEMA, conform_claims
from claimgraph.streaming.sources import parquet_stream
from claimgraph.sources.runlog import new_id
from claimgraph.workspace import join

BATCH_COLUMN = "load_batch"


@dataclass
class IncrementalLoad:
    """Where one incremental load keeps its table, progress and checkpoint."""

    table_path: str
    checkpoint_path: str

    @property
    def progress_path(self) -> str:
        return join(self.checkpoint_path, "progress")

    @property
    def events_path(self) -> str:
        return join(self.checkpoint_path, "batches")

    @property
    def stream_checkpoint(self) -> str:
        return join(self.checkpoint_path, "stream")


def _load_identity(spark: SparkSession, load: IncrementalLoad) -> dict:
    """The load's id and start time, kept beside its checkpoint across restarts.

    The first start writes them; a restart's write is ignored because the
    marker exists, so every start reads back the first start's values.
    """
    marker = join(load.checkpoint_path, "load")
    schema = "load_id bigint, started double"
    candidate = spark.createDataFrame([(new_id(), time.time())], schema)
    candidate.coalesce(1).write.mode("ignore").json(marker)
    row = spark.read.schema(schema).json(marker).first()
    return {"load_id": row["load_id"], "started": row["started"]}


def run_incremental_load(
    spark: SparkSession,
    source_path: str,
    load: IncrementalLoad,
    max_files_per_trigger: int | None = None,
    after_commit: Callable[[int, int], None] | None = None,
) -> dict:
    """Load ``source_path`` into ``load.table_path`` batch by batch until it is exhausted.

    ``after_commit(batch_no, rows)`` runs after each batch is written, before
    the stream marks it done. Returns the reconciliation of the finished load.
    """
    identity = _load_identity(spark, load)
    source = spark.read.parquet(source_path)
    total_rows = source.count()
    stream = conform_claims(parquet_stream(spark, source_path, max_files_per_trigger))

    # Rows committed before the batch being written. Batches run one after
    # another, so the total is carried from batch to batch; after a restart it
    # is read once from the committed batch events.
    running: dict[str, int] = {}

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch_no = batch_id + 1
        attempt = f"{batch_no}-{uuid.uuid4().hex}"
        if _is_committed(spark, load, batch_no):
            return
        if running.get("next_batch") != batch_no:
            running["rows_before"] = _rows_before(spark, load, batch_no)
        obs = Observation(f"incremental_batch_{batch_id}")
        counted = batch.observe(obs, F.count(F.lit(1)).alias("rows"))
        counted.write.parquet(join(load.table_path, f"{BATCH_COLUMN}={attempt}"))
        rows = int(obs.get["rows"])
        now = datetime.now(timezone.utc)
        event = spark.createDataFrame(
            [(identity["load_id"], batch_no, rows, total_rows, time.time() - identity["started"], now)], BATCH_SCHEMA
        )
        _write_progress(load, event, batch_no, running["rows_before"])
        event.withColumn(BATCH_COLUMN, F.lit(attempt)).coalesce(1).write.mode("append").parquet(load.events_path)
        running["rows_before"] += rows
        running["next_batch"] = batch_no + 1
        if after_commit:
            after_commit(batch_no, rows)

    query = (
        stream.writeStream.foreachBatch(commit)
        .option("checkpointLocation", load.stream_checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return reconcile_incremental(spark, load, total_rows)


def _is_committed(spark: SparkSession, load: IncrementalLoad, batch_no: int) -> bool:
    """Whether the batch has an event, so that only its mark in the stream's checkpoint was lost."""
    return not _events(spark, load).where(F.col("batch_no") == batch_no).isEmpty()


def _events(spark: SparkSession, load: IncrementalLoad) -> DataFrame:
    """The events of committed batches, each with the folder that was committed."""
    schema = StructType([*BATCH_SCHEMA.fields, StructField(BATCH_COLUMN, StringType())])
    spark.createDataFrame([], schema).write.mode("ignore").parquet(load.events_path)
    return spark.read.schema(schema).parquet(load.events_path)


def _rows_before(spark: SparkSession, load: IncrementalLoad, batch_no: int) -> int:
    """Rows of the batches committed before ``batch_no``, from their events."""
    if batch_no <= 1:
        return 0
    # Batches commit in order, so every earlier batch's event is written.
    earlier = _events(spark, load).where(F.col("batch_no") < batch_no)
    return int(earlier.agg(F.coalesce(F.sum("batch_rows"), F.lit(0))).first()[0])


def _write_progress(load: IncrementalLoad, event: DataFrame, batch_no: int, before: int) -> None:
    """The progress record after ``batch_no``: rows so far over the committed batches."""
    record = event.select(
        F.col("load_id"),
        F.col("batch_no"),
        (F.col("batch_rows") + F.lit(before)).alias("rows_loaded"),
        F.col("total_rows"),
        F.col("elapsed_seconds"),
    )
    record = record.select(
        "load_id",
        "batch_no",
        "rows_loaded",
        "total_rows",
        *progress_columns(F.col("rows_loaded"), F.col("total_rows"), F.col("elapsed_seconds")),
        F.lit("running").alias("status"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
    )
    record.write.mode("overwrite").json(join(load.progress_path, f"batch_no={batch_no}"))


def reconcile_incremental(spark: SparkSession, load: IncrementalLoad, total_rows: int) -> dict:
    """Recount the committed rows against the source: complete or error."""
    committed = loaded_table(spark, load).count()
    return {
        "rows_loaded": committed,
        "total_rows": total_rows,
        "status": "complete" if committed == total_rows else "error",
    }


def loaded_table(spark: SparkSession, load: IncrementalLoad) -> DataFrame:
    """The claims of the batches committed so far; a batch counts once its event is written."""
    committed = _events(spark, load).select(BATCH_COLUMN)
    if committed.isEmpty():
        return spark.createDataFrame([], CLAIMS_SCHEMA)
    schema = StructType([*CLAIMS_SCHEMA.fields, StructField(BATCH_COLUMN, StringType())])
    stored = spark.read.schema(schema).parquet(load.table_path)
    return stored.join(committed, BATCH_COLUMN, "left_semi").select(*CLAIMS_COLUMNS)


def incremental_claims_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw claims in committed batches and return the finished table."""
    from claimgraph.plans import inputs
    from claimgraph.workspace import fresh_dir

    inputs.require_verified_claims(spark, data_dir)
    root = fresh_dir(spark, "incremental")
    load = IncrementalLoad(table_path=join(root, "claims"), checkpoint_path=join(root, "checkpoint"))
    result = run_incremental_load(spark, inputs.table_path(data_dir, inputs.CLAIMS_TABLE), load)
    if result["status"] != "complete":
        raise RuntimeError(f"incremental load incomplete: {result}")
    return loaded_table(spark, load)
