"""Command line for the whole jobs: ``python -m skyledger <job> ...``.

Each job is one Spark application taking its input folder, output folder and
run date. Submit it with ``spark-submit -m skyledger`` on a cluster, or run it
directly for a local session.
"""

from __future__ import annotations

import argparse
import datetime as dt
from zoneinfo import ZoneInfo

from skyledger.session import OUTPUT_DIR_CONF, build_session


def _today() -> dt.date:
    return dt.datetime.now(ZoneInfo("America/Denver")).date()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument("job", choices=["delay-star", "delay-daily", "status-star", "status-daily", "status-ingest", "status-landing",
                                        "response-star", "delay-refresh", "publish"])
    parser.add_argument("--input", required=True, help="folder holding the input tables")
    parser.add_argument("--output", required=True, help="folder the job writes to")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, default=None,
                        help="poll or download day, YYYY-MM-DD (default: today in America/Denver)")
    parser.add_argument("--no-publish", action="store_true", help="write Parquet only")
    parser.add_argument("--files", action="store_true",
                        help="the input folder holds downloaded CSV files (delay-refresh: in its folder downloads) or saved JSON responses")
    parser.add_argument("--master", default=None, help="Spark master for a local run")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"skyledger-{args.job}")
    if not spark.conf.get(OUTPUT_DIR_CONF, None):
        spark.conf.set(OUTPUT_DIR_CONF, args.output)
    run_date = args.run_date or _today()
    publish = not args.no_publish
    if args.job == "delay-star":
        from skyledger.plans.delay_star import run_delay_star

        run_delay_star(spark, args.input, args.output, run_date, publish)
    elif args.job == "delay-daily":
        from skyledger.plans.delay_star import run_delay_daily

        run_delay_daily(spark, args.input, args.output, run_date, publish, files=args.files)
    elif args.job == "status-star":
        from skyledger.plans.status_star import run_status_star

        run_status_star(spark, args.input, args.output, run_date, publish)
    elif args.job == "status-daily":
        from skyledger.plans.status_star import run_status_daily

        run_status_daily(spark, args.input, args.output, run_date, publish, files=args.files)
    elif args.job == "status-ingest":
        from skyledger.streaming.ingest import page_stream, response_stream, run_page_ingest

        pages = (response_stream if args.files else page_stream)(spark, args.input)
        for query in run_page_ingest(spark, pages, args.output):
            query.awaitTermination()
    elif args.job == "status-landing":
        from skyledger.streaming.ingest import page_stream, response_stream
        from skyledger.streaming.landing import LandedTable, run_page_landing

        pages = (response_stream if args.files else page_stream)(spark, args.input)
        run_page_landing(pages, args.output).awaitTermination()
        LandedTable(spark, f"{args.output}/landed").compact()
    elif args.job == "response-star":
        from skyledger.session import database
        from skyledger.streaming.ingest import response_stream
        from skyledger.streaming.responses import publish_response_star, run_response_star

        run_response_star(response_stream(spark, args.input), args.output).awaitTermination()
        if publish:
            publish_response_star(spark, args.output, database(spark))
    elif args.job == "delay-refresh":
        from skyledger.plans.star_refresh import refresh_from_downloads
        from skyledger.sources.files import read_csv_lines
        from skyledger.sources.tables import read_table

        lines = read_csv_lines(spark, f"{args.input}/downloads") if args.files else read_table(spark, args.input, "delay_csv_lines")
        refresh_from_downloads(spark, read_table(spark, args.input, "delay_stats"), lines, args.output)
    elif args.job == "publish":
        from skyledger.plans.publish import build_and_publish
        from skyledger.session import database

        for name, rows in build_and_publish(spark, args.input, args.output, database(spark)):
            print(f"{name}\t{rows}")
    spark.stop()


if __name__ == "__main__":
    main()
