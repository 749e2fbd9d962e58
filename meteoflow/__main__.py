"""Command line of the live load: ``python -m meteoflow --root /data/weather --cities "Chennai, Mumbai" --days 7``."""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession

from meteoflow.plans.live import NothingFetched, run_live, run_spec
from meteoflow.sources.http import Transport, urllib_transport
from meteoflow.sources.tables import table_path
from meteoflow.vocab import DEFAULT_CITIES, DEFAULT_DAYS


def main(argv: list[str] | None = None, transport: Transport = urllib_transport) -> int:
    """Fetch and load the cities' hours, or write a CSV preview; returns 1 if nothing could be fetched."""
    parser = argparse.ArgumentParser(prog="meteoflow", description="Fetch hourly weather and append it to the stored table.")
    parser.add_argument("--root", required=True, help="folder of the job's tables, shared by the cluster")
    parser.add_argument("--cities", help=f"comma-separated names (default: {', '.join(DEFAULT_CITIES)})")
    parser.add_argument("--days", type=int, default=DEFAULT_DAYS, help="days to look back (default: %(default)s)")
    parser.add_argument("--dry-run", action="store_true", help="write <root>/previews/run_id=<id> instead of loading")
    parser.add_argument("--run-id", type=int, default=time.time_ns() // 1000, help="give a stopped run's id to go on with it")
    parser.add_argument("--callers", type=int, help="most calls made at once")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("meteoflow").getOrCreate()
    specs = run_spec(spark, args.run_id, args.cities, args.days, dry_run=args.dry_run)
    print(f"run {args.run_id}")
    try:
        report = run_live(
            spark, specs, args.root, table_path(args.root, "observations"), f"{args.root}/_load_log",
            preview_root=f"{args.root}/previews" if args.dry_run else None, transport=transport, partitions=args.callers,
        )
    except NothingFetched as stop:
        print(stop, file=sys.stderr)
        return 1
    if args.dry_run:
        print(f"preview in {args.root}/previews/run_id={args.run_id}")
    else:
        report.summary.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
