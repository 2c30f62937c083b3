"""The keep-last monthly report after each readings file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.catalog import DEFAULT_COUNTRY
from isotherm.plans.monthly import monthly_report
from isotherm.sources.parted_tables import PartedTables
from isotherm.streaming.upsert import LastReadingTable, merge_each_file

REPORTS = "file_rank int, state string, month string, month_name string, avg_temp double"


def report_after_each_file(stations: DataFrame, readings: DataFrame, folder: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Merge the files in ``readings`` in order and write the report that holds after each; return all reports under ``folder``.

    Between files only each station's last reading is kept, one row per
    station.  A newer reading takes the older one's place there, whatever
    month it was in, and the report is added up from these rows, so no
    earlier file is read and no sum has to be taken back.  A later call
    with new files goes on from there; merging the newest file again changes
    nothing.  Files older than that are refused: their reports can't be told
    from the readings kept.  A month outside '01'-'12' in a report fails.
    """
    spark = readings.sparkSession
    held, reports = LastReadingTable(spark, os.path.join(folder, "last")), PartedTables(spark, folder)
    newest = reports.read("reports", REPORTS).agg(F.max("file_rank")).first()[0]
    oldest = readings.agg(F.min("file_rank")).first()[0]
    if newest is not None and oldest is not None and oldest < newest:
        raise ValueError(f"file {oldest} is older than file {newest}, which was merged before")
    for rank in merge_each_file(held, readings):
        report = monthly_report(stations, held.current(), keep="all", country=country)
        part = str(rank)
        reports.replace({"reports": (report.select(F.lit(rank).alias("file_rank"), "*", F.lit(part).alias("part")), [part])})
    return reports.read("reports", REPORTS)
