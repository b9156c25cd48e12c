"""pinglake from the command line.

    python -m pinglake run <job> <tables_dir> [--out PATH]
    python -m pinglake export --source PATH --schema S --table T [--field F] --day D --lake-root R
    python -m pinglake refresh --lake-root R --run D [--closed]
    python -m pinglake daily-batch --source PATH --schema S --table T --field F --day D --lake-root R
    python -m pinglake purge --log PATH --lake-root R --schema S --table T --before D --out PATH
    python -m pinglake ingest --messages PATH --log PATH --rejects PATH --checkpoint PATH [--continuous]

``run`` executes one job of :mod:`pinglake.jobs` over a folder of Parquet
tables. The other commands are the daily operations: export one day of a
Parquet table to the raw lake, refresh the lake (raw table, treated run, final
summary), both in one go, purge archived rows from the log, and ingest the
message topic into the ping log (until caught up, or continuously).
"""

from __future__ import annotations

import argparse
import sys

from pinglake import jobs
from pinglake.session import build_session


def job_names() -> list[str]:
    """Names of the runnable jobs in :mod:`pinglake.jobs`."""
    return sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                  and getattr(getattr(jobs, n), "__module__", "") == "pinglake.jobs")


def _spec(args):
    from pinglake.plans.export import TableSpec
    return TableSpec(0, args.schema, args.table, args.field, args.rows_per_file, args.lake_root)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pinglake", description="Courier location pings on Spark.")
    parser.add_argument("--master")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run one job over a folder of Parquet tables")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables_dir")
    run.add_argument("--out")

    def table_args(p, field_required=False):
        p.add_argument("--source", required=True, help="Parquet table to export")
        p.add_argument("--schema", required=True)
        p.add_argument("--table", required=True)
        p.add_argument("--field", required=field_required, help="day column; omit for a full snapshot")
        p.add_argument("--rows-per-file", type=int, default=10000)
        p.add_argument("--day", help="data day, YYYY-MM-DD (default: yesterday)")
        p.add_argument("--lake-root", required=True)
        p.add_argument("--prune-event-date", action="store_true",
                       help="the source is a pinglake log partitioned by the date of timestamp")

    table_args(sub.add_parser("export", help="export one day of a table to the raw layer"))

    refresh = sub.add_parser("refresh", help="register raw, write the treated run, rebuild the summary")
    refresh.add_argument("--lake-root", required=True)
    refresh.add_argument("--run", help="processing day, YYYY-MM-DD (default: today)")
    refresh.add_argument("--schema", default="courier_ops")
    refresh.add_argument("--table", default="ping_log")
    refresh.add_argument("--closed", action="store_true")
    refresh.add_argument("--database", default="lake")
    refresh.add_argument("--incremental", action="store_true",
                         help="keep the registered raw table and add only the new run (no full listing)")

    batch = sub.add_parser("daily-batch", help="export a day, then refresh the lake with the next run")
    table_args(batch, field_required=True)
    batch.add_argument("--database", default="lake")

    purge = sub.add_parser("purge", help="write the log without rows archived in earlier runs")
    purge.add_argument("--log", required=True)
    purge.add_argument("--lake-root", required=True)
    purge.add_argument("--schema", default="courier_ops")
    purge.add_argument("--table", default="ping_log")
    purge.add_argument("--before", required=True)
    purge.add_argument("--out", required=True)

    ingest = sub.add_parser("ingest", help="ingest the message topic into the ping log")
    ingest.add_argument("--messages", required=True, help="message folder, or topic with --kafka")
    ingest.add_argument("--kafka", help="Kafka bootstrap servers")
    ingest.add_argument("--log", required=True)
    ingest.add_argument("--rejects", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--continuous", action="store_true", help="keep running (one-minute triggers)")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen command; returns the exit code."""
    from pinglake.functions.time import run_bounds
    args = _parser().parse_args(argv)
    today, yesterday = run_bounds()
    if getattr(args, "day", "") is None:
        args.day = yesterday
    if getattr(args, "run", "") is None:
        args.run = today
    spark = build_session(args.master)
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.tables_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "export":
        from pinglake.plans.export import export_day
        print(export_day(spark, spark.read.parquet(args.source), _spec(args), args.day, args.lake_root,
                           args.prune_event_date))
    elif args.command == "refresh":
        from pinglake.plans.lake import refresh_lake
        print(refresh_lake(spark, args.lake_root, args.run, args.schema, args.table, closed=args.closed,
                           database=args.database, incremental=args.incremental))
    elif args.command == "daily-batch":
        from pinglake.plans.daily import daily_batch
        print(daily_batch(spark, spark.read.parquet(args.source), _spec(args), args.day, args.lake_root,
                          args.database, args.prune_event_date))
    elif args.command == "purge":
        from pinglake.plans.daily import purge_log
        from pinglake.plans.export import TableSpec
        from pinglake.sources.log import read_log
        spec = TableSpec(0, args.schema, args.table, "timestamp", 10000, args.lake_root)
        print(purge_log(spark, read_log(spark, args.log), args.lake_root, spec, args.before, args.out))
    elif args.command == "ingest":
        from pinglake.sources.messages import read_messages
        from pinglake.streaming.queries import stream_ingest_messages
        options = {"kafka.bootstrap.servers": args.kafka} if args.kafka else {}
        source = read_messages(spark, args.messages, options)
        trigger = {"processingTime": "1 minute"} if args.continuous else None
        stream_ingest_messages(source, args.log, args.rejects, args.checkpoint, trigger=trigger).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
