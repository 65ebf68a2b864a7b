"""Command-line entry point for the batch jobs, for ``spark-submit``.

    spark-submit --py-files tripyard.zip tripyard/cli.py load-facts \\
        --bronze s3a://lake/bronze/trips --table silver.facttrip \\
        --start 2034-01-01 --end 2034-01-31 --year-offset 2 --mode replace_days

or, where the package is installed, ``python -m tripyard load-facts ...``.

Subcommands: ``land`` (a day range, optionally year-shifted, from a listing
table), ``load-dimensions``, ``load-facts`` and ``daily`` (land, dimensions
and facts for one run date). Arguments are validated before any data is
read; dates are ``YYYY-MM-DD``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripyard.functions.timekeys import as_date
from tripyard.session import apply_recommended_conf, ensure_checkpoint_dir


def _date(text: str):
    try:
        return as_date(text, "date")
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _fetcher(args):
    from tripyard.sources.fetch import HttpFetcher, MirrorFetcher

    if args.mirror_root:
        return MirrorFetcher(args.mirror_prefix, args.mirror_root)
    return HttpFetcher(timeout=args.timeout)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripyard", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def fetch_args(p):
        p.add_argument("--listing", required=True, help="Parquet listing with source_day, name, uri, listed_at")
        p.add_argument("--landing-root", required=True)
        p.add_argument("--status-path", required=True)
        p.add_argument("--mirror-root", help="read sources from this mirror instead of over HTTP")
        p.add_argument("--mirror-prefix", default="https://")
        p.add_argument("--timeout", type=float, default=30.0)

    land = sub.add_parser("land", help="copy listed source files into day folders")
    fetch_args(land)
    land.add_argument("--start", type=_date, required=True)
    land.add_argument("--end", type=_date, required=True)
    land.add_argument("--year-offset", type=int, default=0)
    land.add_argument("--concurrency", type=int, default=10)
    land.add_argument("--label", choices=["requested", "source"], default="requested",
                      help="file replayed days under the requested or the source date")

    dims = sub.add_parser("load-dimensions", help="publish the four dimensions")
    dims.add_argument("--zones-csv", required=True)
    dims.add_argument("--namespace", required=True)
    dims.add_argument("--start", type=_date, required=True)
    dims.add_argument("--end", type=_date, required=True)
    dims.add_argument("--year-offset", type=int, default=0)

    facts = sub.add_parser("load-facts", help="load landed day folders into the fact table")
    facts.add_argument("--bronze", required=True)
    facts.add_argument("--table", required=True)
    facts.add_argument("--start", type=_date, required=True)
    facts.add_argument("--end", type=_date, required=True)
    facts.add_argument("--year-offset", type=int, default=0)
    facts.add_argument("--mode", choices=["append", "overwrite", "replace_days"], default="replace_days")
    facts.add_argument("--skip-missing", action="store_true")
    facts.add_argument("--check-schema", action="store_true", help="compare column types across day folders first")

    daily = sub.add_parser("daily", help="land, refresh dimensions and load facts for one run date")
    fetch_args(daily)
    daily.add_argument("--run-date", type=_date, required=True)
    daily.add_argument("--zones-csv", required=True)
    daily.add_argument("--namespace", required=True)
    return parser


def run(args: argparse.Namespace, spark: SparkSession):
    from tripyard.plans import ingest, loads

    if args.command == "land":
        listing = spark.read.parquet(args.listing)
        return ingest.land_range_shifted(
            spark, listing, args.start, args.end, args.year_offset, args.landing_root, _fetcher(args),
            args.status_path, args.concurrency, args.label,
        )
    if args.command == "load-dimensions":
        return loads.load_dimensions(spark, args.zones_csv, args.namespace, args.start, args.end, args.year_offset)
    if args.command == "load-facts":
        return loads.load_trip_facts(
            spark, args.bronze, args.table, args.start, args.end, args.year_offset, args.mode,
            "skip" if args.skip_missing else "error", args.check_schema,
        )
    if args.command == "daily":
        listing = spark.read.parquet(args.listing)
        return loads.daily_increment(
            spark, args.run_date, listing, _fetcher(args), args.landing_root, args.status_path,
            args.zones_csv, args.namespace,
        )
    raise ValueError(f"unknown command {args.command}")


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tripyard-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    ensure_checkpoint_dir(spark)
    result = run(args, spark)
    result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
