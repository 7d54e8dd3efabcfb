"""Command line: build the warehouse or run one job and write its result.

    python -m strata build --sources <folder> --root <folder> [--csv] [--load-time <time>]
    python -m strata run <job> --sources <folder> --out <folder>
    python -m strata list

On a cluster, submit ``strata/__main__.py`` with the package zipped in
``--py-files``.

``build`` loads bronze, silver and gold below ``--root`` and prints the gold
row counts.  ``run`` writes the job's result as Parquet to ``--out`` (a new
folder).  The session's ``spark.checkpoint.dir`` must name a shared folder on
a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from strata.plans import (
    assortment, catchup, changes, clustered, daily, deliveries, events, exploration, forecast, layers, loads, quality,
    reports,
)
from strata.session import build_session
from strata.streaming import jobs as streams

MODULES = [layers, loads, reports, exploration, quality, deliveries, catchup, daily, changes,
           assortment, events, clustered, forecast, streams]


def jobs() -> dict:
    """Every job taking (spark, folder), by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and hasattr(fn, "on"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="load bronze, silver and gold")
    build.add_argument("--sources", required=True)
    build.add_argument("--root", required=True)
    build.add_argument("--csv", action="store_true", help="sources are the delivered CSV files")
    build.add_argument("--prefix", default="")
    build.add_argument("--load-time", type=dt.datetime.fromisoformat, help="stamp of the silver rows; now (UTC) if not given")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--sources", required=True)
    run.add_argument("--out", required=True)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = build_session()
    if args.command == "build":
        load_time = args.load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        counts = loads.build_warehouse_at(spark, args.sources, args.root, args.prefix, load_time,
                                          source_format="csv" if args.csv else "parquet")
        for row in counts.collect():
            print(f"{row['table_name']}\t{row['rows']}")
        return 0
    registry = jobs()
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m strata list'", file=sys.stderr)
        return 2
    registry[args.job](spark, args.sources).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
