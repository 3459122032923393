"""Command line: run a report, the report set, or an ingest on a data folder.

    python -m reviewlens report top_rated_details --folder /data --out /out/details
    python -m reviewlens run-reports --folder /data --out /out/run-1 --k 10
    python -m reviewlens text-report top_rated_details --business /in/business --review /in/review --out /out/top
    python -m reviewlens ingest --folder /data --out /out/typed
    python -m reviewlens update-reviews --table /out/reviews-1 --folder /new --out /out/reviews-2
    python -m reviewlens list

With spark-submit, pass this module's file as the application.  ``report``
writes the report as a Parquet table to a new folder; ``--show N`` prints
rows instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reviewlens import jobs
from reviewlens.plans import quality
from reviewlens.plans.integrity import write_updated_reviews
from reviewlens.plans.reports import TEXT_REPORTS, ReportSettings, run_reports
from reviewlens.session import build_session
from reviewlens.sources.sinks import write_keyed_table
from reviewlens.sources.storage import write_atomically
from reviewlens.sources.tables import SourceTables


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlens", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    sub.add_parser("list", help="print the report names")

    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--folder", required=True)
    rep.add_argument("--out", help="new folder for the Parquet result")
    rep.add_argument("--show", type=int, default=0, help="print this many rows instead")
    rep.add_argument(
        "--key",
        help="comma-separated columns to cluster the written table by (range partitioned and "
        "sorted), such as business_id",
    )
    rep.add_argument(
        "--ingested",
        help="folder written by the ingest command; reports read its typed tables instead of "
        "parsing the raw lines again (users and ratings still come from --folder)",
    )

    run = sub.add_parser("run-reports", help="write the quarantines and the four place and rating reports")
    run.add_argument("--folder", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--listing-place", default="Palo Alto")
    run.add_argument("--review-place", default="Stanford")
    run.add_argument("--k", type=int, default=10)
    run.add_argument("--min-business-rows", type=int, default=1)

    text = sub.add_parser("text-report", help="run one report from text files to text files")
    text.add_argument("name", choices=sorted(TEXT_REPORTS))
    text.add_argument("--business", help="folder of business text files")
    text.add_argument("--review", help="folder of review text files")
    text.add_argument("--out", required=True, help="new folder for the text lines")

    upd = sub.add_parser("update-reviews", help="merge new review lines into a review table")
    upd.add_argument("--table", required=True, help="review table, as dedupe_reviews gives it")
    upd.add_argument("--folder", required=True, help="data folder with the new review lines")
    upd.add_argument("--out", required=True, help="new folder for the merged table")

    ing = sub.add_parser("ingest", help="write typed tables, quarantine and the load report")
    ing.add_argument("--folder", required=True)
    ing.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(report_names()))
        return 0
    spark = build_session(master=args.master)
    if args.command == "report":
        if args.ingested:
            df = jobs.run_on_ingested(spark, args.name, args.folder, args.ingested)
        else:
            df = getattr(jobs, args.name)(spark, args.folder)
        if args.out and args.key:
            write_keyed_table(df, args.key.split(","), args.out)
        elif args.out:
            write_atomically(df, args.out, fmt="parquet")
        else:
            df.show(args.show or 20, truncate=False)
    elif args.command == "run-reports":
        settings = ReportSettings(args.listing_place, args.review_place, args.k, args.min_business_rows)
        run_reports(spark, SourceTables.from_folder(spark, args.folder), args.out, settings).show(
            truncate=False
        )
    elif args.command == "text-report":
        tables = SourceTables.from_text(spark, business=args.business, review=args.review)
        print(TEXT_REPORTS[args.name](tables, args.out))
    elif args.command == "update-reviews":
        new = SourceTables.from_folder(spark, args.folder).reviews()
        print(write_updated_reviews(spark.read.parquet(args.table), new, args.out))
    else:
        for name, path in quality.ingest(SourceTables.from_folder(spark, args.folder), args.out).items():
            print(f"{name}\t{path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
