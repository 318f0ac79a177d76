"""Command line for scheduled runs, e.g. under spark-submit.

    python -m headway list
    python -m headway report apc_route --tables s3://transit/tables --out s3://transit/reports
    python -m headway bundle --tables s3://transit/tables --out s3://transit/nightly
    python -m headway ingest stop_event --raw s3://landing/stop_event --out s3://transit/tables/stop_event

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings are whatever
spark-submit or the environment gives it. Outputs are published as new complete versions.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from headway.plans.bundle import BATCH_REPORTS, report_bundle
from headway.sources.ingest import LAYOUT, ingest
from headway.sources.store import publish
from headway.sources.tables import TransitData


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m headway", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="print the names of the batch reports")
    report = commands.add_parser("report", help="write one report")
    report.add_argument("name", choices=sorted(BATCH_REPORTS))
    report.add_argument("--tables", required=True, help="folder with one table per name")
    report.add_argument("--out", required=True, help="folder to write the report under")
    bundle = commands.add_parser("bundle", help="write every batch report")
    bundle.add_argument("--tables", required=True)
    bundle.add_argument("--out", required=True)
    bundle.add_argument("--parallel", type=int, default=4, help="reports run at a time")
    landing = commands.add_parser("ingest", help="land raw files as a curated table")
    landing.add_argument("table", choices=sorted(LAYOUT))
    landing.add_argument("--raw", required=True, help="raw Parquet files of the table")
    landing.add_argument("--out", required=True, help="curated table location")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(BATCH_REPORTS)))
        return 0
    session = spark or SparkSession.builder.appName(f"headway {args.command}").getOrCreate()
    if args.command == "report":
        data = TransitData.load(session, args.tables)
        folder = publish(BATCH_REPORTS[args.name](data), f"{args.out.rstrip('/')}/{args.name}")
        print(folder)
    elif args.command == "bundle":
        data = TransitData.load(session, args.tables)
        for row in report_bundle(data, args.out, parallel_reports=args.parallel).collect():
            print(f"{row['report_name']}\t{row['row_count']}\t{row['output_path']}")
    elif args.command == "ingest":
        stored = ingest(session, args.table, args.raw, args.out)
        print(f"{args.table}\t{stored.count()} rows\t{args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
