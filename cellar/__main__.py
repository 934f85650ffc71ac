"""Run a job over a folder of tables from the command line.

    python -m cellar list
    python -m cellar run incremental_archive_merge --tables /data/tables --out /data/out/merge \\
        [--master local[8]] [--checkpoint-dir /shared/checkpoints] [--format parquet]

Jobs are the functions of ``cellar.plans`` that take (spark, tables_dir). The
result is written to ``--out`` (which must not exist) or, without it, counted.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import cellar.plans
from cellar.session import get_session


def discover_jobs() -> dict:
    """Every public function of the plan modules whose parameters are (spark, tables_dir)."""
    jobs = {}
    for info in pkgutil.iter_modules(cellar.plans.__path__):
        module = importlib.import_module(f"cellar.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cellar")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding one Parquet table per name")
    run.add_argument("--out", help="folder to write the result to (must not exist)")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master")
    run.add_argument("--checkpoint-dir", help="shared folder for snapshots, stream checkpoints and sinks")
    args = parser.parse_args(argv)
    jobs = discover_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = get_session(args.master, conf=conf)
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.format(args.format).mode("errorifexists").save(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
