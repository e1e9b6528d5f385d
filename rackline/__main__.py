"""Run one job from the command line.

    python -m rackline <job> <tables folder> [--output FOLDER] [--set NAME=VALUE ...] [--show N]
    python -m rackline top_products /data/shop --set months=3 --set brand=Nube
    spark-submit rackline/__main__.py top_customers s3a://shop/raw --output s3a://shop/reports/top

A job that writes tables puts them under ``--output``; the result of any
other job is written there as Parquet.  Without it the first rows are printed.  ``python -m rackline --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime
from decimal import Decimal, InvalidOperation

from pyspark.sql import SparkSession

from rackline.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def parse_option(text: str) -> tuple[str, object]:
    """``name=value`` with numbers, true, false and ISO times as such, and anything else as text."""
    name, _, value = text.partition("=")
    for kind in (int, Decimal, datetime.fromisoformat):
        try:
            return name, kind(value)
        except (ValueError, InvalidOperation):
            pass
    return name, {"true": True, "false": False}.get(value.lower(), value)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rackline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a filter or option of the job, such as months=3 or allow_sellout=true")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.root:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    spark = SparkSession.builder.appName(f"rackline-{args.job}").getOrCreate()
    job = known[args.job]
    options = dict(map(parse_option, args.set))
    writes = "output" in inspect.signature(job).parameters
    if writes and args.output:
        options["output"] = args.output
    result = job(spark, args.root, **options)
    if args.output and not writes:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
