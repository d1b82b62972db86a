"""Command line: run a job, one sync, or the continuous sync.

    python -m timeledger run JOB FOLDER OUT            write a job's result as Parquet
    python -m timeledger sync FOLDER STATE [--date D]  one sync around D (default: the day of --as-of, or today), then stop
    python -m timeledger stream LANDING FOLDER STATE   merge landed event pages every 15 minutes

FOLDER holds the landed inputs and, for the first sync, the stored tables.
STATE is the versioned store the syncs commit to. Use with spark-submit on a
cluster; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from timeledger import jobs
from timeledger.plans.sync import read_landed_inputs, sync_calendar
from timeledger.settings import DEFAULT_RUN, RunSettings, parse_day
from timeledger.sources.tables import read_stored
from timeledger.streaming.continuous import start_continuous_sync


def _settings(args: argparse.Namespace) -> RunSettings:
    as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return RunSettings(as_of=as_of, centre=as_of.date(), radius_days=args.radius,
                       report_tz=args.report_tz, default_tz=args.default_tz)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="timeledger")
    parser.add_argument("--as-of", help="the run's clock, ISO text (UTC); default: now. With it, a stream's clock stands still")
    parser.add_argument("--radius", type=int, default=DEFAULT_RUN.radius_days, help="sync window radius in days")
    parser.add_argument("--report-tz", default=DEFAULT_RUN.report_tz)
    parser.add_argument("--default-tz", default=DEFAULT_RUN.default_tz)
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("out")
    one = sub.add_parser("sync", help="one whole refresh around a date, then stop")
    one.add_argument("folder")
    one.add_argument("state")
    one.add_argument("--date", help="centre day YYYY-MM-DD (default: the day of --as-of)")
    one.add_argument("--detect-deletions", action="store_true")
    stream = sub.add_parser("stream", help="continuous sync of landed event pages")
    stream.add_argument("landing")
    stream.add_argument("folder")
    stream.add_argument("state")
    stream.add_argument("--checkpoint", help="stream checkpoint folder (default STATE/_stream)")
    stream.add_argument("--once", action="store_true", help="consume what has landed, then stop")
    args = parser.parse_args(argv)

    settings = _settings(args)
    if args.command == "sync":
        # The date is checked before Spark starts or anything is written.
        settings = settings.with_centre(parse_day(args.date, settings))
    spark = SparkSession.builder.appName(f"timeledger-{args.command}").getOrCreate()
    if args.command == "run":
        job = getattr(jobs, args.job, None)
        if job is None or args.job.startswith("_") or not callable(job):
            raise SystemExit(f"unknown job {args.job!r}")
        result = job(spark, args.folder, settings=settings) if "settings" in job.__code__.co_varnames \
            else job(spark, args.folder)
        result.write.mode("overwrite").parquet(args.out)
    elif args.command == "sync":
        sync_calendar(spark, args.folder, args.folder, args.state, settings, detect_deletions=args.detect_deletions)
    else:
        query = start_continuous_sync(
            spark, args.landing, lambda: read_landed_inputs(spark, args.folder), read_stored(spark, args.folder),
            args.state, args.checkpoint or f"{args.state.rstrip('/')}/_stream", lambda: _settings(args), available_now=args.once)
        query.awaitTermination()


if __name__ == "__main__":
    main()
