"""Command line: run the pipeline's jobs without writing Python.

    python -m eventmart refresh --root /data/tables --out /warehouse --as-of "2026-04-01 00:00:00"
    python -m eventmart checks  --root /data/tables
    python -m eventmart facts   --root /data/tables --out /warehouse
    python -m eventmart ingest  --source /landing/clickstream --lake /lake [--once]
    python -m eventmart job     daily_active_users --root /data/tables [--show 20]

``refresh`` runs the gated layered refresh and prints its check report; ``checks`` prints the
report of all declared checks without gating; ``facts`` runs one incremental fact load;
``ingest`` streams delivered events from Parquet files arriving in a folder into raw events,
dead letters and revenue windows; ``job`` runs any report job by name and prints its rows.
The session is taken from ``spark-submit`` when there is one.
"""

from __future__ import annotations

import argparse
import sys

from eventmart.plans import lake, layers, models, reports, schedule, topic
from eventmart.session import build_session
from eventmart.streaming import ingest

JOB_MODULES = (reports, layers, lake, topic, models, schedule)


def find_job(name: str):
    """A job ``(spark, root) -> DataFrame`` of ``eventmart.plans`` by function name."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"no job named {name!r}")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="eventmart", description="Web-shop click event pipeline on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="gated layered refresh; prints the check report")
    r.add_argument("--root", required=True)
    r.add_argument("--out")
    r.add_argument("--as-of", required=True, help="UTC time of the snapshots, such as 2026-04-01 00:00:00")
    c = sub.add_parser("checks", help="all declared checks without gating")
    c.add_argument("--root", required=True)
    f = sub.add_parser("facts", help="one incremental load of both fact tables")
    f.add_argument("--root", required=True)
    f.add_argument("--out", required=True)
    f.add_argument("--lookback")
    i = sub.add_parser("ingest", help="stream delivered events from a folder of Parquet files")
    i.add_argument("--source", required=True)
    i.add_argument("--lake", required=True)
    i.add_argument("--once", action="store_true", help="process what is there, then stop")
    k = sub.add_parser("compact", help="pack the small files of a lake's raw events")
    k.add_argument("--lake", required=True)
    j = sub.add_parser("job", help="run a report job by name and print its rows")
    j.add_argument("name")
    j.add_argument("--root", required=True)
    j.add_argument("--show", type=int, default=20)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(app_name=f"eventmart-{args.command}")
    if args.command == "refresh":
        layers.refresh(spark, args.root, as_of=args.as_of, out=args.out).show(100, truncate=False)
    elif args.command == "checks":
        layers.quality_report(spark, args.root).show(100, truncate=False)
    elif args.command == "facts":
        for name, table in layers.incremental_facts(spark, args.root, args.out, args.lookback).items():
            print(name, table.count())
    elif args.command == "ingest":
        events = ingest.read_event_stream(spark, args.source, max_files_per_trigger=None)
        queries = ingest.start_ingest(events, ingest.IngestPaths(args.lake),
                                      {"availableNow": True} if args.once else None)
        ingest.await_all(queries)
    elif args.command == "compact":
        lake.compact_events(spark, args.lake)
    elif args.command == "job":
        find_job(args.name)(spark, args.root).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
