"""Run one job from the command line and write its result.

    python -m ledgerline JOB TABLES_DIR OUTPUT [--format parquet|csv] [--master URL]
    spark-submit ledgerline/__main__.py JOB TABLES_DIR OUTPUT

JOB is a function of :mod:`ledgerline.jobs` (for example ``loan_features``);
TABLES_DIR holds the bank tables as ``<table>.parquet``. The result is written to
OUTPUT (a new folder) in the chosen format; ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerline import jobs
from ledgerline.plans import refresh
from ledgerline.session import build_session

# Flows from the folder of source files to a folder of their own layout.
FLOWS = {"ingest": refresh.ingest, "full_refresh": refresh.full_refresh}


def available_jobs() -> dict[str, object]:
    """Public functions of :mod:`ledgerline.jobs` taking (spark, tables_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="print the available jobs")
    args = parser.parse_args(argv)
    registry = available_jobs() | FLOWS
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = build_session(args.master, app_name=f"ledgerline-{args.job}")
    if args.job in FLOWS:
        FLOWS[args.job](spark, args.tables_dir, args.output).show(100, truncate=False)
        return 0
    result = registry[args.job](spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
