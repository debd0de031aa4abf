"""Command line: run one job with explicit paths.

    python -m ridestack ingest  --source LANDING --bronze BRONZE [--format csv|json] [--mode append]
    python -m ridestack stream-ingest --source LANDING --bronze BRONZE --checkpoint CKPT [--format csv]
    python -m ridestack silver  --bronze BRONZE --silver SILVER --quarantine QUARANTINE [--layout bronze|records]
    python -m ridestack gold    --silver SILVER --gold GOLD [--layout bronze|records]
    python -m ridestack daily   --landing LANDING --lake LAKE_ROOT
    python -m ridestack refresh --new NEW_BRONZE --silver SILVER --quarantine QUARANTINE --gold GOLD [--layout ...]
    python -m ridestack stream-silver --bronze BRONZE --root STREAM_ROOT [--layout bronze|records]
    python -m ridestack stream-gold --bronze BRONZE --target TABLE --checkpoint CKPT --table hourly_demand|driver_performance

Each command builds its own session (UTC, adaptive execution); on a cluster
launch it with spark-submit so the cluster's settings apply.
"""

import argparse
import sys

from ridestack.schema import BRONZE_SCHEMA, TRIP_RECORD_SCHEMA
from ridestack.session import build_session

LAYOUTS = {"bronze": BRONZE_SCHEMA, "records": TRIP_RECORD_SCHEMA}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m ridestack", description="Run one ridestack job.")
    sub = p.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="batch-ingest landing files into bronze")
    ingest.add_argument("--source", required=True)
    ingest.add_argument("--bronze", required=True)
    ingest.add_argument("--format", default="csv", choices=("csv", "json"))
    ingest.add_argument("--mode", default="append")

    stream = sub.add_parser("stream-ingest", help="ingest only new landing files, then stop")
    stream.add_argument("--source", required=True)
    stream.add_argument("--bronze", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--format", default="csv", choices=("csv", "json"))

    silver = sub.add_parser("silver", help="build silver and quarantine behind the rejection gate")
    silver.add_argument("--bronze", required=True)
    silver.add_argument("--silver", required=True)
    silver.add_argument("--quarantine", required=True)
    silver.add_argument("--layout", default="bronze", choices=tuple(LAYOUTS))
    silver.add_argument("--mode", default="overwrite")

    gold = sub.add_parser("gold", help="overwrite the three gold tables from silver")
    gold.add_argument("--silver", required=True)
    gold.add_argument("--gold", required=True)
    gold.add_argument("--layout", default="bronze", choices=tuple(LAYOUTS))

    daily = sub.add_parser("daily", help="ingest, silver, reconcile and gold in one run")
    daily.add_argument("--landing", required=True)
    daily.add_argument("--lake", required=True)
    daily.add_argument("--format", default="csv", choices=("csv", "json"))

    refresh = sub.add_parser("refresh", help="fold newly arrived bronze rows into stored silver and gold")
    refresh.add_argument("--new", required=True)
    refresh.add_argument("--silver", required=True)
    refresh.add_argument("--quarantine", required=True)
    refresh.add_argument("--gold", required=True)
    refresh.add_argument("--layout", default="bronze", choices=tuple(LAYOUTS))

    ssilver = sub.add_parser("stream-silver", help="append newly committed bronze rows to silver and quarantine")
    ssilver.add_argument("--bronze", required=True)
    ssilver.add_argument("--root", required=True)
    ssilver.add_argument("--layout", default="bronze", choices=tuple(LAYOUTS))

    sgold = sub.add_parser("stream-gold", help="fold newly committed bronze rows into a maintained gold table")
    sgold.add_argument("--bronze", required=True)
    sgold.add_argument("--target", required=True)
    sgold.add_argument("--checkpoint", required=True)
    sgold.add_argument("--table", default="hourly_demand", choices=("hourly_demand", "driver_performance"))
    sgold.add_argument("--layout", default="bronze", choices=tuple(LAYOUTS))
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"ridestack-{args.command}")
    try:
        if args.command == "ingest":
            from ridestack.sources.landing import ingest_bronze

            ingest_bronze(spark, args.source, args.bronze, mode=args.mode, fmt=args.format)
        elif args.command == "stream-ingest":
            from ridestack.streaming.bronze_stream import ingest_bronze_incremental

            ingest_bronze_incremental(spark, args.source, args.bronze, args.checkpoint, args.format)
        elif args.command == "silver":
            from ridestack.plans.silver_job import run_silver

            bronze = spark.read.schema(LAYOUTS[args.layout]).parquet(args.bronze)
            report = run_silver(spark, bronze, args.silver, args.quarantine, mode=args.mode)
            print(f"silver written: {report['total_rows'] - report['rejected_rows']} valid, "
                  f"{report['rejected_rows']} rejected ({report['rejection_rate']:.2%})")
        elif args.command == "gold":
            from ridestack.plans.gold_job import run_gold
            from ridestack.plans.silver_job import read_silver

            run_gold(spark, read_silver(spark, args.silver, LAYOUTS[args.layout]), args.gold)
        elif args.command == "daily":
            from ridestack.plans.daily_refresh import LakeLayout, run_daily

            run_daily(spark, LakeLayout.under(args.lake, args.landing), fmt=args.format)
        elif args.command == "refresh":
            from ridestack.plans.late_refresh import refresh_partitions

            new = spark.read.schema(LAYOUTS[args.layout]).parquet(args.new)
            refresh_partitions(spark, new, args.silver, args.quarantine, args.gold, LAYOUTS[args.layout])
        elif args.command == "stream-silver":
            from ridestack.streaming.silver_stream import SilverStreamPaths, append_silver

            append_silver(spark, args.bronze, SilverStreamPaths.under(args.root), LAYOUTS[args.layout])
        elif args.command == "stream-gold":
            from ridestack.streaming import gold_stream

            table = gold_stream.HOURLY_DEMAND if args.table == "hourly_demand" else gold_stream.VENDOR_PERFORMANCE
            gold_stream.update_gold_table(
                spark, table, args.bronze, args.target, args.checkpoint, LAYOUTS[args.layout]
            )
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
