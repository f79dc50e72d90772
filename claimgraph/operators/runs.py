"""Reports over the run log: successful runs, side-by-side figures, totals,
back-to-back offsets and the graph build's phase timings.

Input is the run log as ``read_run_records`` gives it: one row per run_id with
defaults for absent measures. ``session_id`` groups the runs of one benchmark
session. Every rounding is to nearest, ties to even, on the exact binary value
of the double; totals are summed exactly so they do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.numeric import exact_double_sum, round_half_even, thousands
from claimgraph.functions.numeric import round_half_even_sql as _rsql
from claimgraph.functions.windows import blocked_running_sum

MIB = 1024 * 1024
#: Width of the time blocks of the back-to-back running sum.
OFFSET_BLOCK_SECONDS = 3600


def successful_runs(runs: DataFrame) -> DataFrame:
    """Runs whose error is NULL or exactly ''; any other text marks a failure."""
    return runs.where(F.coalesce(F.col("error"), F.lit("")) == "")


def compare_runs(runs: DataFrame) -> DataFrame:
    """Each successful run's times, memory, disk, rows and throughput, rounded."""
    ok = successful_runs(runs)
    wall, rows = F.col("wall_time_seconds"), F.col("row_count")
    rate = F.when((wall > 0) & (rows > 0), rows.cast("double") / wall).otherwise(F.lit(0.0))
    return ok.select(
        "run_id",
        "session_id",
        "name",
        round_half_even(wall, 1).alias("wall_time_seconds"),
        round_half_even("cpu_user_seconds", 1).alias("cpu_user_seconds"),
        round_half_even("cpu_system_seconds", 1).alias("cpu_system_seconds"),
        round_half_even("peak_memory_mb", 0).alias("peak_memory_mb"),
        round_half_even(F.col("disk_bytes").cast("double") / F.lit(float(MIB)), 1).alias("disk_mib"),
        thousands(rows).alias("rows"),
        thousands(round_half_even(rate, 0)).alias("rows_per_second"),
    )


def stack_totals(runs: DataFrame) -> DataFrame:
    """Per session: number of successful runs, their total wall time and disk MiB."""
    ok = successful_runs(runs)
    return ok.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("systems"),
        exact_double_sum("wall_time_seconds").alias("total_wall_seconds"),
        round_half_even(F.sum("disk_bytes").cast("double") / F.lit(float(MIB)), 0).alias("total_disk_mib"),
    )


def stack_offsets(runs: DataFrame) -> DataFrame:
    """Start and end offset of each successful run when a session's runs go back to back.

    Runs are ordered by their timestamp read as an instant, ties by run_id; the
    running sum is over exact decimals, so offsets do not drift with order, and
    it runs hour block by hour block, so a session with most of the runs is
    still spread over many tasks.
    """
    ok = successful_runs(runs).withColumn("_at", F.col("timestamp").cast("timestamp"))
    wall = F.col("wall_time_seconds").cast("decimal(38,9)")
    placed = blocked_running_sum(
        ok,
        group=["session_id"],
        block=F.floor(F.unix_seconds("_at") / F.lit(OFFSET_BLOCK_SECONDS)),
        order=["_at", "run_id"],
        value=wall,
        name="_start",
        include_current=False,
    )
    return placed.select(
        "run_id",
        "session_id",
        "name",
        F.col("_start").cast("double").alias("start_seconds"),
        (F.col("_start") + wall).cast("double").alias("end_seconds"),
    )


#: The four populate phases whose sum is the graph build's ETL overhead.
POPULATE_PHASES = [
    "populate_providers_seconds",
    "populate_procedures_seconds",
    "populate_billed_for_seconds",
    "populate_referred_to_seconds",
]
OVERHEAD = "etl_overhead_seconds"
_GRAPH_METADATA = "struct<timings: map<string, double>, counts: map<string, double>>"


def phase_breakdown(runs: DataFrame) -> DataFrame:
    """One row per graph run and recorded phase timing or graph count.

    The stored overhead is never added in: it is recomputed as the sum of the
    four populate phases (absent ones as 0), rounded to 3 decimals.
    """
    graph = runs.where(F.col("name") == "graph").select(
        "run_id", F.from_json("metadata", _GRAPH_METADATA).alias("m")
    )
    timings = graph.select("run_id", F.explode("m.timings").alias("item", "value")).where(
        F.col("item") != OVERHEAD
    )
    overhead = F.lit(0.0)
    for phase in POPULATE_PHASES:
        overhead = overhead + F.coalesce(F.col("m.timings")[phase], F.lit(0.0))
    recomputed = graph.where(F.col("m.timings").isNotNull()).select(
        "run_id", F.lit(OVERHEAD).alias("item"), round_half_even(overhead, 3).alias("value")
    )
    counts = graph.select("run_id", F.explode("m.counts").alias("item", "value"))
    return (
        timings.unionByName(recomputed)
        .select("run_id", F.lit("timing").alias("kind"), "item", "value")
        .unionByName(counts.select("run_id", F.lit("count").alias("kind"), "item", "value"))
    )


# Reference SQL over the stored run records, for testing the reports above.

RUN_LOG_CTE = """run_log AS (
  SELECT run_id, any_value(session_id) AS session_id, any_value(name) AS name,
         coalesce(any_value(wall_time_seconds), 0.0) AS wall_time_seconds,
         coalesce(any_value(cpu_user_seconds), 0.0) AS cpu_user_seconds,
         coalesce(any_value(cpu_system_seconds), 0.0) AS cpu_system_seconds,
         coalesce(any_value(peak_memory_mb), 0.0) AS peak_memory_mb,
         CAST(coalesce(any_value(disk_bytes), 0) AS BIGINT) AS disk_bytes,
         CAST(coalesce(any_value(row_count), 0) AS BIGINT) AS row_count,
         any_value(error) AS error, any_value(timestamp) AS timestamp,
         coalesce(any_value(metadata), '{}') AS metadata
  FROM run_records GROUP BY run_id)"""

OK_RUNS_CTE = "ok_runs AS (SELECT * FROM run_log WHERE coalesce(error, '') = '')"

READ_RUN_RECORDS_SQL = f"WITH {RUN_LOG_CTE}\nSELECT * FROM run_log"

SUCCESSFUL_RUNS_SQL = f"WITH {RUN_LOG_CTE},\n{OK_RUNS_CTE}\nSELECT * FROM ok_runs"

_RATE = "CASE WHEN wall_time_seconds > 0 AND row_count > 0 THEN row_count / wall_time_seconds ELSE 0.0 END"

COMPARE_RUNS_SQL = f"""WITH {RUN_LOG_CTE},
{OK_RUNS_CTE}
SELECT run_id, session_id, name,
       {_rsql("wall_time_seconds", 1)} AS wall_time_seconds,
       {_rsql("cpu_user_seconds", 1)} AS cpu_user_seconds,
       {_rsql("cpu_system_seconds", 1)} AS cpu_system_seconds,
       {_rsql("peak_memory_mb", 0)} AS peak_memory_mb,
       {_rsql("disk_bytes / 1048576.0", 1)} AS disk_mib,
       format('{{:,}}', row_count) AS rows,
       format('{{:,}}', CAST({_rsql(_RATE, 0)} AS BIGINT)) AS rows_per_second
FROM ok_runs"""

STACK_TOTALS_SQL = f"""WITH {RUN_LOG_CTE},
{OK_RUNS_CTE}
SELECT session_id, CAST(count(*) AS BIGINT) AS systems,
       CAST(sum(CAST(wall_time_seconds AS DECIMAL(38,9))) AS DOUBLE) AS total_wall_seconds,
       {_rsql("sum(disk_bytes) / 1048576.0", 0)} AS total_disk_mib
FROM ok_runs GROUP BY session_id"""

STACK_OFFSETS_SQL = f"""WITH {RUN_LOG_CTE},
{OK_RUNS_CTE},
placed AS (
  SELECT run_id, session_id, name, CAST(wall_time_seconds AS DECIMAL(38,9)) AS wall,
         coalesce(sum(CAST(wall_time_seconds AS DECIMAL(38,9))) OVER (
           PARTITION BY session_id ORDER BY CAST(timestamp AS TIMESTAMPTZ), run_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM ok_runs)
SELECT run_id, session_id, name, CAST(start AS DOUBLE) AS start_seconds,
       CAST(start + wall AS DOUBLE) AS end_seconds
FROM placed"""

PHASE_BREAKDOWN_SQL = f"""WITH {RUN_LOG_CTE},
graph_runs AS (SELECT run_id, metadata FROM run_log WHERE name = 'graph'),
timing_items AS (
  SELECT run_id, unnest(json_keys(metadata, '$.timings')) AS item, metadata
  FROM graph_runs WHERE json_type(metadata, '$.timings') = 'OBJECT'),
count_items AS (
  SELECT run_id, unnest(json_keys(metadata, '$.counts')) AS item, metadata
  FROM graph_runs WHERE json_type(metadata, '$.counts') = 'OBJECT')
SELECT run_id, 'timing' AS kind, item,
       CAST(json_extract(json_extract(metadata, '$.timings'), '$."' || item || '"') AS DOUBLE) AS value
FROM timing_items WHERE item <> 'etl_overhead_seconds'
UNION ALL
SELECT run_id, 'timing', 'etl_overhead_seconds',
       {_rsql('''coalesce(CAST(json_extract(metadata, '$.timings.populate_providers_seconds') AS DOUBLE), 0.0)
         + coalesce(CAST(json_extract(metadata, '$.timings.populate_procedures_seconds') AS DOUBLE), 0.0)
         + coalesce(CAST(json_extract(metadata, '$.timings.populate_billed_for_seconds') AS DOUBLE), 0.0)
         + coalesce(CAST(json_extract(metadata, '$.timings.populate_referred_to_seconds') AS DOUBLE), 0.0)''', 3)}
FROM graph_runs WHERE json_type(metadata, '$.timings') = 'OBJECT'
UNION ALL
SELECT run_id, 'count', item,
       CAST(json_extract(json_extract(metadata, '$.counts'), '$."' || item || '"') AS DOUBLE)
FROM count_items"""
