"""Run a job from the command line (also under ``spark-submit``).

    python -m jobsift <job> <tables_dir> [--out PATH] [--show N]

``<job>`` is any function of ``(spark, tables_dir)`` in ``jobsift.plans``;
``python -m jobsift --list`` prints them.  With ``--out`` the result is
written as Parquet (overwriting PATH); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from jobsift.plans import digest, landing, matching, postings, refresh, resumes, search, statistics, text, vectors

MODULES = (postings, statistics, text, resumes, vectors, search, matching, landing, refresh, digest)


def jobs() -> dict:
    """Every public job function of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            takes_tables = list(signature.parameters)[:2] == ["spark", "tables_dir"]
            returns_frame = signature.return_annotation in ("DataFrame", "'DataFrame'")
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_tables and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jobsift", description="Run a jobsift job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = SparkSession.builder.appName(f"jobsift-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
