"""Command-line entry points: ``python -m vitrine <command> ...`` (or spark-submit).

Commands:

* ``daily``   clean one arrival day (default yesterday, UTC) or every day of a raw
  root and publish the five daily tables;
* ``ingest``  fan finished log files out to the raw archive and the event topic;
* ``stream``  run the trending and cart-alert queries from the event topic;
* ``compact`` merge the new puts of a keyed table into sorted runs;
* ``lookup``  print the current rows of a keyed table for one user;
* ``run``     run any job of ``vitrine.jobs`` over a folder of landed tables and
  show its rows or write them as Parquet.

Tables persist across runs in whatever catalog the session uses; with the
built-in in-memory catalog they live for one process only.
"""

from __future__ import annotations

import argparse
import sys

from vitrine.session import build_session
from vitrine.sinks.keyed import KeyedTable
from vitrine.sinks.warehouse import DEFAULT_DATABASE, ensure_database
from vitrine.sources.topic import DEFAULT_TOPIC, read_topic


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily", help="publish the daily tables")
    daily.add_argument("--raw-root", required=True, help="folder holding dt=YYYY-MM-DD folders")
    daily.add_argument("--database", default=DEFAULT_DATABASE)
    daily.add_argument("--database-location", help="location for a database created now")
    group = daily.add_mutually_exclusive_group()
    group.add_argument("--day", help="arrival day YYYY-MM-DD (default: yesterday, UTC)")
    group.add_argument("--all-days", action="store_true", help="every day under the raw root")

    ingest = sub.add_parser("ingest", help="archive and publish finished log files")
    ingest.add_argument("--spool", required=True, help="folder the storefront drops log files in")
    ingest.add_argument("--archive", required=True, help="raw archive root (dt=YYYY-MM-DD)")
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--kafka", help="bootstrap servers; without it records go to --mirror")
    ingest.add_argument("--mirror", help="topic mirror folder")
    ingest.add_argument("--topic", default=DEFAULT_TOPIC)
    ingest.add_argument("--max-files", type=int, default=1000, help="files per micro-batch")
    ingest.add_argument("--once", action="store_true", help="process what is there, then stop")

    stream = sub.add_parser("stream", help="run the trending and cart-alert queries")
    stream.add_argument("--kafka", help="bootstrap servers; without it read --mirror")
    stream.add_argument("--mirror", help="topic mirror folder")
    stream.add_argument("--topic", default=DEFAULT_TOPIC)
    stream.add_argument("--start", default="latest", help="latest, earliest or offsets JSON")
    stream.add_argument("--trending-table", required=True, help="keyed trending table root")
    stream.add_argument("--alerts-table", required=True, help="keyed alert table root")
    stream.add_argument("--once", action="store_true", help="process what is there, then stop")

    compact = sub.add_parser("compact", help="compact a keyed table")
    compact.add_argument("--table", required=True)

    lookup = sub.add_parser("lookup", help="alerts of one user from a keyed table")
    lookup.add_argument("--table", required=True)
    lookup.add_argument("--user", required=True)

    run = sub.add_parser("run", help="run one job over a folder of landed tables")
    run.add_argument("job", help="a function name of vitrine.jobs, e.g. revenue_by_category")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--output", help="write the result here as Parquet instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show")
    return parser


def job_names() -> list[str]:
    """The runnable jobs: public functions of ``vitrine.jobs``."""
    import inspect

    from vitrine import jobs
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    from vitrine.streaming import continuous, ingest
    from vitrine.streaming.continuous import Trigger

    if args.command == "daily":
        from vitrine.plans.daily_batch import run_daily_batch
        ensure_database(spark, args.database, args.database_location)
        result = run_daily_batch(spark, args.raw_root, args.database, args.day, args.all_days)
        result.published.orderBy("dt", "table_name").show(len(result.days) * 5, truncate=False)
        result.audit.orderBy("dt").show(len(result.days), truncate=False)
    elif args.command == "ingest":
        trigger = Trigger(available_now=True) if args.once else Trigger(ingest.ROLL_INTERVAL)
        sinks = {"archive": ingest.archive_sink(args.archive),
                 "topic": ingest.topic_sink(args.topic, args.kafka, args.mirror)}
        query = ingest.start_fanout(spark, args.spool, args.checkpoint, sinks, trigger,
                                    arrival="processing", max_files_per_trigger=args.max_files)
        continuous.await_all([query])
    elif args.command == "stream":
        trigger = Trigger(available_now=True) if args.once else Trigger()
        trending, alerts = (KeyedTable(spark, root) for root in (args.trending_table, args.alerts_table))

        def source(table: KeyedTable):
            return read_topic(spark, servers=args.kafka, mirror=args.mirror, topic=args.topic,
                              start=args.start, positions=f"{table.checkpoint_path}-start")
        continuous.await_all([continuous.start_trending(source(trending), trending, trigger),
                              continuous.start_cart_alerts(source(alerts), alerts, trigger)])
    elif args.command == "compact":
        for run in KeyedTable(spark, args.table).compact().runs:
            print(f"{run.rows} rows from {run.least} to {run.greatest}")
    elif args.command == "run":
        from vitrine import jobs
        if args.job not in job_names():
            raise SystemExit(f"unknown job {args.job!r}; one of: {', '.join(job_names())}")
        result = getattr(jobs, args.job)(spark, args.tables)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "lookup":
        rows = KeyedTable(spark, args.table).lookup_prefix(args.user + "#")
        rows.orderBy("rowkey").show(rows.count(), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
