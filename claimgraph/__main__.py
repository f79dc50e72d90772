"""Command line: run a benchmark session, rebuild the graph or verify delivered files.

    python -m claimgraph benchmark DATA_DIR     # three timed loads; exit 1 if any failed
    python -m claimgraph build-graph DATA_DIR   # rebuild and switch the stored graph
    python -m claimgraph verify DATA_DIR        # checksums against the manifest; exit 1 unless all ok

The Spark session comes from the environment (spark-submit, or a local
session when run directly).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m claimgraph")
    parser.add_argument("command", choices=["benchmark", "build-graph", "verify"])
    parser.add_argument("data_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"claimgraph-{args.command}").getOrCreate()

    if args.command == "benchmark":
        from claimgraph.plans.loads import run_benchmark_session

        result = run_benchmark_session(spark, args.data_dir)
        for r in result.records:
            print(json.dumps({"name": r.name, "rows": r.row_count, "seconds": r.wall_time_seconds, "error": r.error}))
        return 1 if result.failed else 0

    if args.command == "build-graph":
        from claimgraph.plans.build import build_claims_graph_tables

        build = build_claims_graph_tables(spark, args.data_dir)
        print(json.dumps({"counts": build.counts, "timings": build.timings, "disk_bytes": build.disk_bytes}))
        return 0

    from pyspark.sql import functions as F

    from claimgraph.plans.profile import verify_source_files

    report = verify_source_files(spark, args.data_dir)
    counts = {r["status"]: r["n"] for r in report.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    print(json.dumps(counts))
    return 0 if set(counts) <= {"ok"} else 1


if __name__ == "__main__":
    sys.exit(main())
