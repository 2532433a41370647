"""Command line: run one job over a folder of stored tables.

    python -m contrail JOB FOLDER [--show N] [--out PATH] [--master URL]

``--out`` writes the result as Parquet to a path that must not exist yet;
otherwise the first ``--show`` rows are printed. ``python -m contrail --list``
lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from contrail import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction) if fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m contrail", description="Run a flight analytics job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.folder or args.job not in job_names():
        parser.error("give a job from --list and a folder")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"contrail-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
