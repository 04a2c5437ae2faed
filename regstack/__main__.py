"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files regstack.zip -m regstack JOB BRONZE_ROOT OUTPUT [--month YYYY-MM] [--warehouse FOLDER]
    python -m regstack status_by_snapshot_and_state /data/bronze /data/reports/status
    python -m regstack --list

The session comes from the submitting platform (or a local one when run
directly); the job reads the bronze tables under BRONZE_ROOT. With --warehouse,
loads write into that folder's lasting tables and reports read them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from regstack.plans import jobs


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def describe(table: dict) -> str:
    """One line per job: its name and the first line of its docstring."""
    width = max(map(len, table), default=0)
    lines = []
    for name, fn in sorted(table.items()):
        summary = (fn.__doc__ or "").strip().splitlines()
        lines.append(f"{name.ljust(width)}  {summary[0] if summary else ''}")
    return "\n".join(lines)


def main(argv: list[str] | None = None) -> None:
    table = available()
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        print(describe(table))
        return
    parser = argparse.ArgumentParser(
        prog="regstack", description="Run one registry job (--list shows every job and what it computes)."
    )
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("bronze_root")
    parser.add_argument("output")
    parser.add_argument("--month", help="snapshot month YYYY-MM, for jobs that take one")
    parser.add_argument("--warehouse", help="folder of lasting silver and gold tables to write or read")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"regstack-{args.job}").getOrCreate()
    fn = table[args.job]
    accepted = inspect.signature(fn).parameters
    given = {"month": args.month, "warehouse": args.warehouse}
    kwargs = {name: value for name, value in given.items() if value and name in accepted}
    fn(spark, args.bronze_root, **kwargs).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
