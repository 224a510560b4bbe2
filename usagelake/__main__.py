"""Command line for the scheduled jobs.

    python -m usagelake daily-load  --data DIR --out DIR [--first-day D --last-day D]
                                    [--business-date D] [--landing-text DIR]
    python -m usagelake backfill    --data DIR --out DIR --first-day D --last-day D
    python -m usagelake gated-etl   --data DIR --out DIR
    python -m usagelake report NAME --data DIR --out DIR        (any report, written as Parquet)
    python -m usagelake alert-stream --messages DIR [--glob NAME] --out DIR [--once]
    python -m usagelake alert-stream --kafka SERVERS --topic T --out DIR

Spark settings come from ``spark-submit``/``spark-defaults.conf``; the
command adds the package's scale settings on top when it creates the
session.  Printed output is a one-line JSON summary per job.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
import sys

from usagelake.plans import (etl_jobs, generation, landing_jobs, quality_reports, skew_jobs,
                             usage_reports, warehouse)
from usagelake.session import build_session
from usagelake.sources.files import read_landing_text
from usagelake.sources.tables import read_table
from usagelake.streaming import alerts as stream_alerts
from usagelake.streaming import jobs as stream_jobs

REPORT_MODULES = (usage_reports, quality_reports, skew_jobs, landing_jobs, etl_jobs, generation)


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _report(name: str):
    for module in REPORT_MODULES:
        for known in (f"{name}_report", name):
            fn = getattr(module, known, None)
            if callable(fn) and fn.__module__ == module.__name__:
                return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="usagelake")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("daily-load", help="audit, quarantine, parse, clean, load and export the mart")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--first-day", type=_day, help="first day the audit expects files for")
    p.add_argument("--last-day", type=_day, help="last day the audit expects files for")
    p.add_argument("--landing-text", help="read the landing lines from the CDR text files in this folder "
                                         "instead of the landing_lines table")
    p.add_argument("--business-date", type=_day, action="append",
                   help="load only the files of this business day (repeatable); the audit then expects "
                        "files for these days unless --first-day/--last-day say otherwise")

    p = sub.add_parser("backfill", help="replace the usage fact's day partitions of a date range")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--first-day", type=_day, required=True)
    p.add_argument("--last-day", type=_day, required=True)

    p = sub.add_parser("gated-etl", help="gate each extract batch and load positive usage in GB")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("report", help="run one report and write it as Parquet")
    p.add_argument("name")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("alert-stream", help="decode, reject and label the usage-message stream")
    p.add_argument("--messages", help="folder of Parquet message files")
    p.add_argument("--glob", help="only files of the folder whose names match, e.g. usage_messages.parquet")
    p.add_argument("--kafka", help="bootstrap servers")
    p.add_argument("--topic")
    p.add_argument("--out", required=True)
    p.add_argument("--once", action="store_true", help="process what is available, then stop")

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(app_name=f"usagelake-{args.command}")

    if args.command == "daily-load":
        dates = args.business_date or []
        first = args.first_day or (min(dates) if dates else landing_jobs.AUDIT_FIRST_DAY)
        last = args.last_day or (max(dates) if dates else landing_jobs.AUDIT_LAST_DAY)
        lines = (read_landing_text(spark, args.landing_text) if args.landing_text
                 else read_table(spark, args.data, "landing_lines"))
        run = warehouse.run_daily_cdr_load(
            spark, read_table(spark, args.data, "landing_files"), lines,
            read_table(spark, args.data, "subscribers"), args.out, first, last, business_dates=dates or None)
        summary = {"job": "daily-load", "rows_loaded": run.rows_loaded, "mart": run.mart_file or run.mart}
    elif args.command == "backfill":
        loaded = warehouse.daily_backfill(spark, args.data, args.first_day, args.last_day, target=args.out)
        summary = {"job": "backfill", "table": args.out, "rows": loaded.count()}
    elif args.command == "gated-etl":
        run = etl_jobs.run_gated_etl(spark, read_table(spark, args.data, "etl_batches"),
                                     read_table(spark, args.data, "etl_records"), args.out,
                                     status_table=f"{args.out}_status")
        summary = {"job": "gated-etl", "alerts": run.alerts, "rows_loaded": run.rows_loaded}
    elif args.command == "report":
        _report(args.name)(spark, args.data).write.mode("overwrite").parquet(args.out)
        summary = {"job": "report", "name": args.name, "output": args.out}
    else:
        if args.kafka and args.topic:
            source = stream_alerts.kafka_source(spark, args.kafka, args.topic)
        elif args.messages:
            source = stream_alerts.file_source(spark, args.messages, file_glob=args.glob)
        else:
            raise SystemExit("give --messages, or --kafka and --topic")
        query = stream_alerts.start_alert_stream(source, f"{args.out}/out", f"{args.out}/checkpoint",
                                                 available_now=args.once)
        stream_jobs.run_to_end(query)
        summary = {"job": "alert-stream", "output": f"{args.out}/out"}
    print(json.dumps(summary))
    return 0


if __name__ == "__main__":
    sys.exit(main())
