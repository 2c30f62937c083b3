"""Command line for the yearly report.

    python -m isotherm files  --catalog CATALOG --readings 2006.txt 2007.txt ... --output OUT
    python -m isotherm tables --tables FOLDER --output OUT
    python -m isotherm audit  --tables FOLDER --output OUT

``files`` reads a raw catalog text file and an ordered list of readings
text files; ``tables`` reads the Parquet line tables ``station_lines``,
``reading_lines`` and ``reading_files`` from FOLDER and uses only the
registered files.  Both write one report text file into OUT, which must
not exist yet.  ``--keep all`` counts every reading instead of each
station's last.  ``audit`` writes every data-quality check over the tables
in FOLDER as a Parquet table under OUT (one sub-folder per check).
"""

from __future__ import annotations

import argparse
import os
import sys

from isotherm.operators.catalog import DEFAULT_COUNTRY
from isotherm.plans import jobs
from isotherm.plans.monthly import KEEP_MODES
from isotherm.plans.yearly_job import report_from_lines, report_from_text_files, write_report
from isotherm.session import build_session
from isotherm.sources.tables import read_table


# Checks written by ``audit``: each lists rows or groups that need a look.
AUDIT_CHECKS = {
    "reading_line_errors": jobs.reading_line_errors,
    "station_line_skips": jobs.station_line_skips,
    "reading_file_line_counts": jobs.reading_file_line_counts,
    "bad_month_readings": jobs.bad_month_readings,
    "rejected_readings_all": jobs.rejected_readings_all,
    "unmatched_reading_stations": jobs.unmatched_reading_stations,
    "stations_without_readings": jobs.stations_without_readings,
    "duplicate_catalog_stations": jobs.duplicate_catalog_stations,
    "last_line_not_latest": jobs.last_line_not_latest,
    "delivery_completeness": jobs.delivery_completeness,
    "delivery_preflight": jobs.delivery_preflight,
}


def write_audit(spark, folder: str, output: str) -> None:
    """Write each check of :data:`AUDIT_CHECKS` to ``output/<check>``; existing folders are refused."""
    for name, check in AUDIT_CHECKS.items():
        check(spark, folder).write.mode("errorifexists").parquet(os.path.join(output, name))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="isotherm", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="source", required=True)
    files = sub.add_parser("files", help="raw text files in")
    files.add_argument("--catalog", required=True)
    files.add_argument("--readings", required=True, nargs="+", help="readings files in input order")
    tables = sub.add_parser("tables", help="Parquet line tables in")
    tables.add_argument("--tables", required=True)
    for p in (files, tables):
        p.add_argument("--keep", choices=KEEP_MODES, default="last")
        p.add_argument("--country", default=DEFAULT_COUNTRY)
    audit = sub.add_parser("audit", help="data-quality checks over Parquet tables")
    audit.add_argument("--tables", required=True)
    for p in (files, tables, audit):
        p.add_argument("--output", required=True)
        p.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session("isotherm-yearly", master=args.master)
    if args.source == "audit":
        write_audit(spark, args.tables, args.output)
        return 0
    if args.source == "files":
        report = report_from_text_files(spark, args.catalog, args.readings, args.keep, args.country)
    else:
        report = report_from_lines(
            read_table(spark, args.tables, "station_lines"),
            read_table(spark, args.tables, "reading_lines"),
            read_table(spark, args.tables, "reading_files"),
            keep=args.keep,
            country=args.country,
        )
    write_report(report, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
