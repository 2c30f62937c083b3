"""The yearly job end to end: raw catalog and readings text in, report text out.

Readings come from the registered files of the ordered file list; the
catalog from its raw lines.  Both are ingested exactly as the yearly job
reads them (see :mod:`isotherm.sources`), then the monthly report is
computed and written as one text file of ``<state> <MonthName><TAB><mean>``
lines in the job's byte order.  Ingestion failures (a malformed readings
line) and naming failures (a surviving month outside '01'-'12') surface
when the report is computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.catalog import DEFAULT_COUNTRY
from isotherm.operators.report import report_lines
from isotherm.plans.monthly import monthly_report
from isotherm.sources.catalog_lines import scan_stations
from isotherm.sources.reading_lines import scan_readings
from isotherm.sources.sinks import write_report_text
from isotherm.sources.text_files import read_text_lines


def report_from_lines(
    station_lines: DataFrame,
    reading_lines: DataFrame,
    reading_files: DataFrame,
    keep: str = "last",
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """The monthly report from raw line tables and the file manifest."""
    stations = scan_stations(station_lines)
    readings = scan_readings(reading_lines, reading_files).withColumnRenamed("line_no", "line_pos")
    return monthly_report(stations, readings, keep=keep, country=country)


def report_from_text_files(
    spark: SparkSession,
    catalog_path: str,
    reading_paths: Sequence[str],
    keep: str = "last",
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """The monthly report from a catalog text file and an ordered list of readings files.

    Every listed readings file is registered; its rank is its position.
    """
    station_lines = spark.read.text(catalog_path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
    reading_lines = read_text_lines(spark, reading_paths)
    manifest = spark.createDataFrame(
        [(rank, True) for rank in range(1, len(reading_paths) + 1)], "file_rank int, registered boolean"
    )
    return report_from_lines(station_lines, reading_lines, manifest, keep=keep, country=country)


def write_report(report: DataFrame, output: str) -> None:
    """Write the report as text lines to ``output``, which must not exist yet."""
    write_report_text(report_lines(report), output)
