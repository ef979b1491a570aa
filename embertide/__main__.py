"""Command line: list the jobs, or run one and write or show its result.

    python -m embertide list
    python -m embertide run top_call_types --tables /data/tables --out /data/out/top_call_types
    python -m embertide run call_count --tables /data/tables --show 20

Under spark-submit the session comes from the cluster's configuration;
``spark.checkpoint.dir`` must name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = [
    "embertide.plans.calls",
    "embertide.plans.call_analytics",
    "embertide.plans.call_estimates",
    "embertide.plans.call_table",
    "embertide.plans.retail",
    "embertide.plans.specimens",
    "embertide.plans.models",
    "embertide.sources.csv_lines",
    "embertide.sources.feed",
    "embertide.sources.archives",
    "embertide.sources.datasets",
    "embertide.streaming.feed_stream",
]
NOT_JOBS = {"run_stream", "run_hourly_stream"}


def jobs() -> dict[str, object]:
    """Every ``run_<name>(spark, tables_dir)`` job, by name."""
    found = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, callable):
            if name.startswith("run_") and name not in NOT_JOBS:
                found[name[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m embertide")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet (must not exist)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see `python -m embertide list`")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"embertide-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
