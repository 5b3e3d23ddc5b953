"""Command line: run one job over a folder of source tables.

    python -m starwright fact_sales /data/source_tables --out /data/out/fact_sales
    python -m starwright --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from starwright import jobs


# Helpers in the jobs module that share the job signature but are not jobs.
HELPERS = {"star", "extract_lines", "all_deliveries", "operated"}


def available_jobs() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in HELPERS:
            continue
        params = inspect.signature(fn).parameters
        required = [p for p in params if params[p].default is inspect.Parameter.empty]
        if required == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starwright", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet source tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available_jobs()))
        return 0
    if args.job not in available_jobs() or not args.source_dir:
        parser.error("give a job from --list and a source folder")
    spark = SparkSession.builder.appName(f"starwright-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
