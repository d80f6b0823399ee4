"""Command line: run one job over a folder of tables and write or show its result.

    python -m rollbook list
    python -m rollbook run billing_report --tables /data/warehouse --output /data/out/billing_report
    spark-submit --py-files rollbook.zip rollbook/cli.py run rental_report --tables ... --show 50
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rollbook import jobs


def job_names() -> list[str]:
    """Every job of :mod:`rollbook.jobs` taking (spark, folder)."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--output", help="write the result here as Parquet (overwrites)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    from rollbook.session import build_session

    spark = build_session(args.master, app_name=f"rollbook-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
