"""Command line: run one job over a folder of monitoring tables and write its result.

    python -m sintonia list
    python -m sintonia run news_feed --root /data/monitoring --out /data/out/feed [--format parquet]

Spark settings come from the usual places (``spark-submit`` options,
``spark-defaults.conf``); ``--master`` is only for runs outside ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from sintonia.plans import alerts, archive, catalog, coverage, feed, maintenance, quality

PLAN_MODULES = (feed, alerts, catalog, coverage, archive, maintenance, quality)


def jobs() -> dict[str, Callable]:
    """Every job of the form ``job(spark, root, ...)`` in the plans modules."""
    found = {}
    for mod in PLAN_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sintonia", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", default=None, help="Spark master for runs outside spark-submit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m sintonia list'")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"sintonia-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    try:
        result = available[args.job](spark, args.root)
        result.write.mode("errorifexists").format(args.format).save(args.out)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
