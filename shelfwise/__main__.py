"""Run one named query over a folder of tables and store its result.

    python -m shelfwise list
    python -m shelfwise run gold_reorder_status --tables /data/tables --out /lake/gold \\
        [--master local[8]] [--checkpoint-dir /shared/checkpoints] [--conf key=value ...]

The result is written as Parquet at ``--out`` (replacing what is there) and
its row count is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shelfwise import jobs
from shelfwise.session import build_session


def available_jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="where to write the result as Parquet")
    run.add_argument("--master")
    run.add_argument("--checkpoint-dir")
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        for name in sorted(found):
            print(name)
        return 0
    if args.name not in found:
        parser.error(f"unknown query {args.name!r}; try 'list'")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"shelfwise-{args.name}", master=args.master, conf=conf)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = found[args.name](spark, args.tables)
    result.write.mode("overwrite").parquet(args.out)
    print(f"{args.name}: {spark.read.parquet(args.out).count()} rows written to {args.out}")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
