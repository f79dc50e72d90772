"""Progress records of running loads, kept current from a stream of batch events.

The stream only stores events, in files that its commit log accounts for. The
records are computed from all stored events when they are read, by the same code
as for a finished table. So an event counts however late it comes, a load may
pause for any time and go on, and no task keeps the state of a whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimgraph.operators.loads import load_progress
from claimgraph.streaming.sources import parquet_stream
from claimgraph.workspace import join


def run_progress_stream(
    spark: SparkSession, source_path: str, output_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None
) -> None:
    """Store the batch events that are new at ``source_path`` below ``output_path``."""
    events = parquet_stream(spark, source_path, max_files_per_trigger)
    writer = events.writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
    writer.trigger(availableNow=True).start(output_path).awaitTermination()


def current_progress(spark: SparkSession, output_path: str) -> DataFrame:
    """The progress record after every batch stored so far."""
    return load_progress(spark.read.parquet(output_path))


def stream_load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batch events and return the maintained progress records."""
    from claimgraph.plans import inputs
    from claimgraph.workspace import fresh_dir

    root = fresh_dir(spark, "progress_stream")
    out = join(root, "events")
    run_progress_stream(spark, inputs.table_path(data_dir, "load_batches"), out, join(root, "checkpoint"))
    return current_progress(spark, out)
