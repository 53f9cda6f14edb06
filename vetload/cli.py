"""Command line: run the jobs on a cluster with ``spark-submit`` or locally.

    python -m vetload extract  --tables DIR --snapshots DIR [--as-of TS] [--name NAME] [--query FILE] [--arg NAME=VALUE]
    python -m vetload report   --snapshots DIR --reports DIR [--snapshot PATH | --older N] [--csv] [--periods P,...]
    python -m vetload run      --tables DIR --snapshots DIR --reports DIR [--as-of TS] [--csv] [--periods P,...]
    python -m vetload run      --tables DIR --snapshots DIR --reports DIR --query FILE [--start DATE] [--end DATE]
    python -m vetload run      --tables DIR --snapshots DIR --reports DIR --by-dates [--start DATE] [--end DATE]
    python -m vetload stays    --tables DIR --out DIR
    python -m vetload stream   --tables DIR --snapshot DIR --checkpoint DIR [--continuous SECONDS]

Paths may be on any file system Spark can write (HDFS, object stores, local disk).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from vetload.plans.extracts import stays_extract
from vetload.plans.reports import (
    extract_and_report,
    extract_params_and_report,
    extract_to_snapshot,
    query_and_report,
    query_to_snapshot,
    workload_report,
)
from vetload.session import build_session
from vetload.sources.tables import SALES_TABLES, STAY_TABLES, read_tables
from vetload.streaming.incremental import start_incremental_snapshot


def _timestamp(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def _periods(text: str | None) -> list[str] | None:
    return [p.strip() for p in text.split(",") if p.strip()] if text else None


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="vetload", description="Clinic workload reports on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    e = sub.add_parser("extract", help="extract the sales fact and save it as a snapshot")
    e.add_argument("--tables", required=True, help="folder of <table>.parquet source tables")
    e.add_argument("--snapshots", required=True, help="snapshot root folder")
    e.add_argument("--as-of", help="run time, ISO format (default: now)")
    e.add_argument("--name", help="snapshot name (default: dados_vendas_<YYYYmmdd_HHMMSS>)")

    e.add_argument("--query", help="a saved .sql query to run instead of the sales extract")
    e.add_argument("--arg", action="append", default=[], help="a named parameter of the query, NAME=VALUE")

    r = sub.add_parser("report", help="report from a saved snapshot (the newest by default)")
    r.add_argument("--snapshots", help="snapshot root folder")
    r.add_argument("--snapshot", help="one snapshot folder")
    r.add_argument("--older", type=int, default=0, metavar="N", help="take the N-th snapshot before the newest")
    r.add_argument("--reports", required=True, help="report root folder")
    r.add_argument("--csv", action="store_true", help="write matrices as CSV instead of Parquet")
    r.add_argument("--periods", help="comma-separated YYYY-MM columns for every matrix (default: those present)")

    a = sub.add_parser("run", help="extract, save a snapshot and report from it")
    a.add_argument("--tables", required=True)
    a.add_argument("--snapshots", required=True)
    a.add_argument("--reports", required=True)
    a.add_argument("--as-of")
    a.add_argument("--csv", action="store_true")
    a.add_argument("--periods", help="comma-separated YYYY-MM columns for every matrix")

    a.add_argument("--query", help="a saved .sql query with :start and :end to run instead of the sales extract")
    a.add_argument("--by-dates", action="store_true", help="run the extract that takes a start and an end date")
    a.add_argument("--start", default="2023-01-01", help="first document date (with --query or --by-dates)")
    a.add_argument("--end", help="last document date, at midnight (default: today)")

    s = sub.add_parser("stays", help="list hospital stays with ward type, newest first")
    s.add_argument("--tables", required=True)
    s.add_argument("--out", required=True, help="output Parquet folder")

    m = sub.add_parser("stream", help="keep a snapshot current from arriving invoice-line files")
    m.add_argument("--tables", required=True)
    m.add_argument("--snapshot", required=True)
    m.add_argument("--checkpoint", required=True)
    m.add_argument("--continuous", type=int, help="poll every N seconds instead of stopping when caught up")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(app_name=f"vetload-{args.command}")
    if args.command == "extract":
        tables = read_tables(spark, args.tables, SALES_TABLES)
        if args.query:
            rows = query_to_snapshot(tables, args.snapshots, args.query, dict(a.split("=", 1) for a in args.arg), args.name)
        else:
            rows = extract_to_snapshot(tables, args.snapshots, name=args.name, as_of=_timestamp(args.as_of))
        print(f"snapshot rows: {rows.count()}")
    elif args.command == "report":
        if not (args.snapshot or args.snapshots):
            print("give --snapshot or --snapshots", file=sys.stderr)
            return 2
        out = workload_report(spark, snapshot=args.snapshot, snapshot_root=args.snapshots,
                              output_root=args.reports, fmt="csv" if args.csv else "parquet",
                              periods=_periods(args.periods), n=args.older + 1)
        print(f"report rows: {out.count()}")
    elif args.command == "run":
        tables = read_tables(spark, args.tables, SALES_TABLES)
        form = {"fmt": "csv" if args.csv else "parquet", "periods": _periods(args.periods)}
        if args.query:
            out = query_and_report(tables, args.query, args.snapshots, args.reports, args.start, args.end, **form)
        elif args.by_dates:
            out = extract_params_and_report(tables, args.snapshots, args.reports, args.start, args.end, **form)
        else:
            out = extract_and_report(tables, args.snapshots, args.reports, as_of=_timestamp(args.as_of), **form)
        print(f"report rows: {out.count()}")
    elif args.command == "stays":
        t = read_tables(spark, args.tables, STAY_TABLES)
        stays_extract(t["stay"], t["company"], t["ward"]).write.mode("errorifexists").parquet(args.out)
    elif args.command == "stream":
        query = start_incremental_snapshot(
            spark, args.tables, args.snapshot, args.checkpoint, available_now=args.continuous is None,
            processing_time=f"{args.continuous} seconds" if args.continuous else None)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
