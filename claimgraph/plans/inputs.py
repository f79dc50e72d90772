"""The input tables of a claims delivery, read from one folder.

A delivery folder holds one Parquet table (a file or a folder of files) per
name: ``provider_claims`` (the raw claims file), ``run_records``,
``load_batches``, ``source_files``, ``file_manifest`` and ``watchlist``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgraph.sources.claims import claims_view, conform_claims, scan_claims
from claimgraph.sources.files import file_checksums_on_disk, require_verified, verify_files
from claimgraph.workspace import join

CLAIMS_TABLE = "provider_claims"


def table_path(data_dir: str, name: str) -> str:
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw claims file with its own upper-case names and types."""
    return scan_claims(spark, table_path(data_dir, CLAIMS_TABLE))


def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims renamed by position, NaN payments read as NULL."""
    return claims_view(raw_claims(spark, data_dir))


def conformed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims bound by position with their types and text lengths checked."""
    return conform_claims(raw_claims(spark, data_dir))


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_records")


def load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_batches")


def source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_files")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_manifest")


def require_verified_claims(spark: SparkSession, data_dir: str) -> None:
    """Stop a load before it writes anything if the manifest lists the claims file with another checksum.

    Manifest paths are relative to the delivery folder. A claims file that it does not
    list, or a delivery without a manifest, is loaded as it is.
    """
    try:
        manifest = file_manifest(spark, data_dir)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    name = f"{CLAIMS_TABLE}.parquet"
    listed = manifest.where((F.col("path") == name) | F.col("path").startswith(f"{name}/"))
    if listed.isEmpty():
        return
    found = file_checksums_on_disk(spark, table_path(data_dir, CLAIMS_TABLE))
    relative = F.substring_index("path", name, -1)
    require_verified(verify_files(listed, found.withColumn("path", F.concat(F.lit(name), relative))))
