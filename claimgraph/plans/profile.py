"""Profiling, run-log, load-event and file queries, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimgraph.operators import loads, profile, runs
from claimgraph.plans import inputs
from claimgraph.sources import files, runlog
from claimgraph.workspace import fresh_dir


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct billing NPIs, servicing NPIs and codes of the whole file."""
    return profile.key_cardinality(inputs.raw_claims(spark, data_dir))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-count estimates of the three keys, within 10%."""
    return profile.approx_key_cardinality(inputs.raw_claims(spark, data_dir))


def month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest service-month label of the whole file."""
    return profile.month_range(inputs.raw_claims(spark, data_dir))


def claims_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw file breaking each quality rule."""
    return profile.claims_validation_report(inputs.raw_claims(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, rows, columns, row groups and schema of each claims file."""
    return profile.dataset_profile(spark, inputs.table_path(data_dir, inputs.CLAIMS_TABLE))


def read_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log with defaults applied, stored as JSON and read back with its schema."""
    log = runlog.read_run_records(inputs.run_records(spark, data_dir))
    path = fresh_dir(spark, "run_records")
    runlog.write_runs(log, path, mode="errorifexists")
    return runlog.read_run_records(runlog.read_runs(spark, path))


def _run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.read_run_records(inputs.run_records(spark, data_dir))


def successful_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of the run log that ended without an error."""
    return runs.successful_runs(_run_log(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded side-by-side figures of each successful run."""
    return runs.compare_runs(_run_log(spark, data_dir))


def stack_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, total wall time and disk of its successful runs."""
    return runs.stack_totals(_run_log(spark, data_dir))


def stack_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-to-back start and end offsets of each session's successful runs."""
    return runs.stack_offsets(_run_log(spark, data_dir))


def phase_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase timings and graph counts of each graph run, overhead recomputed."""
    return runs.phase_breakdown(_run_log(spark, data_dir))


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed rows of each incremental load against its source total."""
    return loads.reconcile_load(inputs.load_batches(spark, data_dir))


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The progress record after every committed batch of every load."""
    return loads.load_progress(inputs.load_batches(spark, data_dir))


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 and byte length of every delivered file."""
    return files.file_checksums(inputs.source_files(spark, data_dir))


def verify_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest path as ok, mismatch or missing."""
    checksums = files.file_checksums(inputs.source_files(spark, data_dir))
    return files.verify_files(inputs.file_manifest(spark, data_dir), checksums)
