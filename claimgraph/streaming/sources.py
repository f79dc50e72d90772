"""File stream sources over delivery folders.

The streaming file source reads a folder and treats each new file as input;
a micro-batch takes enough bytes to keep all cores busy, or up to
``max_files_per_trigger`` files where that is given. A table stored as a
single file is streamed from its folder with a glob that matches only it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimgraph.workspace import local_path

#: Input bytes of a micro-batch for each core of the cluster.
BYTES_PER_CORE = 1 << 30


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one file rather than a folder.

    Local paths are asked directly; others are listed by Spark, where a file
    lists as exactly itself.
    """
    if "://" not in path or path.startswith("file:"):
        return os.path.isfile(local_path(path))
    listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return len(listed) == 1 and listed[0]["path"].rstrip("/").endswith(path.rstrip("/").split("://", 1)[-1])


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, glob) to stream ``path``: the folder itself, or a file's folder and name."""
    if _is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return folder, name
    return path, None


def parquet_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path``, schema from the files."""
    folder, glob = stream_location(spark, path)
    glob = pattern or glob
    batch_reader = spark.read
    reader = spark.readStream
    if glob:
        batch_reader = batch_reader.option("pathGlobFilter", glob)
        reader = reader.option("pathGlobFilter", glob)
    schema = batch_reader.parquet(folder).schema
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BYTES_PER_CORE * spark.sparkContext.defaultParallelism))
    return reader.parquet(folder)
