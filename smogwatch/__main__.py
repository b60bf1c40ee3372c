"""Command line: ``python -m smogwatch <command> ...``.

  refresh  --landing DIR --warehouse DIR [--as-of ISO] [--run-name NAME] [--method overwrite]
           bronze ingest, gold staging and the five stored reports, resumable by run name
  reports  --warehouse DIR [--as-of ISO]
           row counts of the five reports over the gold tables, storing nothing
  stream   --landing DIR --warehouse DIR --checkpoint DIR [--trigger "1 minute"] [--once]
           keep bronze measurements current as measurement pages land

``--as-of`` defaults to the run time of the latest landed measurement run. The
session comes from ``spark-submit`` settings; ``spark.checkpoint.dir`` names the
shared folder for checkpoints.
"""

from __future__ import annotations

import argparse
import sys


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smogwatch")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--as-of")
    refresh.add_argument("--run-name", default="refresh")
    refresh.add_argument("--method", default="overwrite")
    reports = commands.add_parser("reports")
    reports.add_argument("--warehouse", required=True)
    reports.add_argument("--as-of", required=True)
    stream = commands.add_parser("stream")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--trigger", default="1 minute")
    stream.add_argument("--once", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)

    from smogwatch.plans import bronze as B
    from smogwatch.plans import jobs as J
    from smogwatch.queries import latest_run_time
    from smogwatch.session import build_session, ensure_checkpoint_dir
    from smogwatch.sources.landed import Landed

    spark = build_session()
    ensure_checkpoint_dir(spark)
    warehouse = J.Warehouse(spark, args.warehouse)
    if args.command == "refresh":
        landed = Landed.read(spark, args.landing)
        as_of = args.as_of or latest_run_time(landed.measurement_pages)
        J.full_refresh(landed, warehouse, as_of, run_name=args.run_name, method=args.method).show(truncate=False)
    elif args.command == "reports":
        J.gold_reports(warehouse.gold, args.as_of, mode="query").show(truncate=False)
    else:
        from smogwatch.streaming.measurements import page_stream, start_measurement_stream

        landed = Landed.read(spark, args.landing)
        locations = B.build_locations(landed.location_pages, landed.geocode_lookups).checkpoint()
        query = start_measurement_stream(
            page_stream(spark, args.landing), locations, warehouse.bronze, args.checkpoint,
            available_now=args.once, processing_time=None if args.once else args.trigger,
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
