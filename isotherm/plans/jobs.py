"""Jobs over a folder of Parquet tables, one function per published result.

Each function takes a session and the folder holding the tables
(``stations``, ``readings``, ``station_lines``, ``reading_lines``,
``reading_files``) and returns a lazy DataFrame with the result's columns.
Nothing runs until the caller acts on it, except in the jobs that write
tables of their own, such as ``load_readings``: these go to a new folder of
the shared one first.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import catalog, dedup, id_match, measures
from isotherm.operators.aggregate import counted_groups
from isotherm.operators.report import report_lines, sort_report
from isotherm.plans import checks, delivery, missing_months, monthly, rolling_report, station_reports, station_series
from isotherm.plans.stored_quantiles import StoredQuantiles
from isotherm.plans.stored_sums import StoredSums
from isotherm.plans.yearly_job import report_from_lines
from isotherm.session import shared_dir
from isotherm.sources import catalog_lines, catalog_table, reading_lines
from isotherm.sources.tables import read_stream, read_table
from isotherm.streaming import station_status
from isotherm.streaming.upsert import LastReadingTable, merge_files_in_order

READING_COLUMNS = ("station_id", "wban", "date_raw", "temp_raw", "count_raw", "rest_raw", "file_rank", "line_pos")
STATION_COLUMNS = ("station_id", "wban", "station_name", "country", "state", "lat", "lon", "elev_m")


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def _own_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the session's shared one for the tables of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


# Ingestion of raw text --------------------------------------------------


def scan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Registered readings files as five text fields per data line; fails on a malformed line."""
    return reading_lines.scan_readings(read_table(spark, folder, "reading_lines"), read_table(spark, folder, "reading_files"))


def scan_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The raw catalog as the yearly job reads it."""
    return catalog_lines.scan_stations(read_table(spark, folder, "station_lines"))


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Readings lines of every file without the header token."""
    lines = read_table(spark, folder, "reading_lines")
    return reading_lines.drop_header_lines(lines).select("file_rank", "line_no", "line")


def reading_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed data lines of every readings file, registered or not."""
    return reading_lines.reading_line_errors(read_table(spark, folder, "reading_lines"))


def station_line_skips(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines dropped by ingestion, with the reason."""
    return catalog_lines.station_line_skips(read_table(spark, folder, "station_lines"))


def reading_file_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per readings file: header, data and malformed line counts, and registration."""
    return reading_lines.reading_file_line_counts(
        read_table(spark, folder, "reading_lines"), read_table(spark, folder, "reading_files")
    )


def avg_temp_state_month_files(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly report from the raw line tables, each station's last line only."""
    return report_from_lines(
        read_table(spark, folder, "station_lines"),
        read_table(spark, folder, "reading_lines"),
        read_table(spark, folder, "reading_files"),
        keep="last",
    )


def avg_temp_state_month_files_all(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly report from the raw line tables, every line counted."""
    return report_from_lines(
        read_table(spark, folder, "station_lines"),
        read_table(spark, folder, "reading_lines"),
        read_table(spark, folder, "reading_files"),
        keep="all",
    )


# Reports over split tables ----------------------------------------------


def avg_temp_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean per US state and month, each station's last reading only."""
    return monthly.monthly_report(_stations(spark, folder), _readings(spark, folder), keep="last")


def avg_temp_state_month_all(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean per US state and month over every reading."""
    return monthly.monthly_report(_stations(spark, folder), _readings(spark, folder), keep="all")


def avg_temp_state_month_canada(spark: SparkSession, folder: str) -> DataFrame:
    """The keep-last monthly report for Canadian provinces."""
    return monthly.monthly_report(_stations(spark, folder), _readings(spark, folder), keep="last", country="CA")


def avg_temp_state_year_month_all(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean per US state, year and month over every reading."""
    return monthly.monthly_report(
        _stations(spark, folder), _readings(spark, folder), keep="all", keys=("year", "month")
    )


def avg_temp_by_state_all(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean per US state over every reading and month."""
    return monthly.state_report(_stations(spark, folder), _readings(spark, folder), keep="all")


def avg_temp_by_station_all(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean per station over all its readings."""
    return monthly.station_report(_readings(spark, folder))


def state_month_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Additive sums behind the every-reading monthly report."""
    sums = monthly.state_sums(_stations(spark, folder), _readings(spark, folder), ("month",), keep="all")
    return sums.select("state", "month", "n_rows", "sum_weight", "sum_total")


def station_month_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Additive sums per station and month over every reading, without the catalog.

    Catalog corrections can be applied to these sums later without
    scanning the readings again.
    """
    sums = monthly.station_sums(_readings(spark, folder), ("month",), keep="all")
    return counted_groups(sums).select("station_id", "month", "n_rows", "sum_weight", "sum_total")


def state_month_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stations and counted readings behind each every-reading monthly mean."""
    return monthly.state_month_station_counts(_stations(spark, folder), _readings(spark, folder))


def report_text_all(spark: SparkSession, folder: str) -> DataFrame:
    """The every-reading report as numbered text lines in the yearly job's order."""
    return report_lines(avg_temp_state_month_all(spark, folder))


def last_vs_all_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Keep-last against every-reading monthly means."""
    return monthly.last_vs_all_gap(_stations(spark, folder), _readings(spark, folder))


def sorted_report(spark: SparkSession, folder: str) -> DataFrame:
    """The keep-last report numbered in output order."""
    return sort_report(avg_temp_state_month(spark, folder))


def report_text(spark: SparkSession, folder: str) -> DataFrame:
    """The keep-last report as numbered text lines."""
    return report_lines(avg_temp_state_month(spark, folder))


# Single steps -----------------------------------------------------------


def filter_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Usable US catalog rows, all columns."""
    return catalog.filter_stations(_stations(spark, folder)).select(*STATION_COLUMNS)


def reading_month(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its month text."""
    return measures.with_month(_readings(spark, folder)).select(
        "file_rank", "line_pos", "station_id", "date_raw", "month"
    )


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose measures parse, with the weighted total."""
    return measures.cast_measures(_readings(spark, folder)).select(
        "file_rank", "line_pos", "station_id", "temp", "obs_count", "total_temp"
    )


def rejected_readings_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading whose temperature or count is not a number, with the reason."""
    return measures.rejected_readings(_readings(spark, folder)).select(
        "file_rank", "line_pos", "station_id", "temp_raw", "count_raw", "reason"
    )


def last_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's last reading in input order."""
    return dedup.last_per_station(_readings(spark, folder)).select(*READING_COLUMNS)


def join_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Last readings joined to the usable US catalog rows."""
    joined = monthly.joined_last_readings(_stations(spark, folder), _readings(spark, folder))
    return joined.select("station_id", "state", "date_raw", "temp_raw", "count_raw", "file_rank", "line_pos")


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Joined keep-last pairs dropped for a non-numeric measure."""
    return monthly.rejected_rows(_stations(spark, folder), _readings(spark, folder))


# Catalog and coverage checks --------------------------------------------


def unmatched_reading_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stations no usable catalog row carries."""
    return catalog.unmatched_reading_stations(_stations(spark, folder), _readings(spark, folder))


def stations_without_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Usable catalog stations with no reading."""
    return catalog.stations_without_readings(_stations(spark, folder), _readings(spark, folder))


def duplicate_catalog_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids listed more than once among usable catalog rows."""
    return catalog.duplicate_catalog_stations(_stations(spark, folder))


def last_line_not_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose last line is not their latest date."""
    return dedup.last_line_not_latest(_readings(spark, folder))


def bad_month_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with an impossible month and whether each would fail a report."""
    return checks.bad_month_readings(_stations(spark, folder), _readings(spark, folder))


def last_reading_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the keyed last-reading table by merging one readings file at a time.

    The table is written under a fresh folder in the session's shared
    folder and the final version is returned.
    """
    table = LastReadingTable(spark, _own_folder(spark, "last-reading"))
    return merge_files_in_order(table, _readings(spark, folder)).select(*READING_COLUMNS)


def monthly_report_from_sums(spark: SparkSession, folder: str) -> DataFrame:
    """The every-reading report from sums stored file by file."""
    stored = StoredSums(spark, _own_folder(spark, "sums"))
    stored.add(_readings(spark, folder))
    return stored.report(_stations(spark, folder))


# Deliveries and station reports ------------------------------------------


def delivery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Announced against received lines and bytes per readings file."""
    return delivery.delivery_completeness(*(read_table(spark, folder, t) for t in ("delivery_notes", "reading_lines", "reading_files")))


def delivery_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the raw delivery that would stop a report or be thrown away."""
    return delivery.delivery_preflight(read_table(spark, folder, "reading_lines"), scan_stations(spark, folder))


def load_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw delivery as typed readings, one per station and date; bad lines are set aside."""
    return delivery.load_readings(read_table(spark, folder, "reading_lines"), _own_folder(spark, "readings"))


def station_month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dates with a counted reading per station and month."""
    return station_reports.station_month_coverage(_readings(spark, folder))


def state_warmest_coldest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's warmest and coldest month."""
    return station_reports.state_warmest_coldest_month(_stations(spark, folder), _readings(spark, folder))


def station_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's monthly mean with and without each station."""
    return station_reports.station_influence(_stations(spark, folder), _readings(spark, folder))


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The raw catalog as typed stations, quoted commas read properly; broken lines are set aside."""
    return catalog_table.load_catalog(read_table(spark, folder, "station_lines"), _own_folder(spark, "catalog"))


def report_after_each_file(spark: SparkSession, folder: str) -> DataFrame:
    """The keep-last monthly report as it stood after each readings file."""
    return rolling_report.report_after_each_file(_stations(spark, folder), _readings(spark, folder), _own_folder(spark, "reports"))


def live_station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's last reading and greatest date, from the readings as a stream."""
    own = _own_folder(spark, "status")
    station_status.follow_stations(read_stream(spark, folder, "readings"), own).awaitTermination()
    return station_status.station_statuses(spark, own)


def state_month_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and both ends of each state's monthly temperatures, from summaries stored per file."""
    stored = StoredQuantiles(spark, _own_folder(spark, "quantiles"))
    stored.add(_readings(spark, folder))
    return stored.report(_stations(spark, folder))


def export_numbered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All readings as files in order of station and date, numbered throughout."""
    return delivery.export_numbered(_readings(spark, folder).select(*READING_COLUMNS), _own_folder(spark, "series"))


# Station series -----------------------------------------------------------


def fill_missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months without a reading, filled from the nearest station that has one."""
    return missing_months.fill_missing_months(_stations(spark, folder), _readings(spark, folder))


def suggest_station_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog ids that unknown station ids were probably meant to be."""
    return id_match.suggest_station_ids(_stations(spark, folder), _readings(spark, folder))


def station_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's most likely break in its temperature series."""
    return station_series.station_breaks(_readings(spark, folder))


def temperature_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far from what their station usually reports in that month."""
    return station_series.temperature_outliers(_readings(spark, folder))


def temperature_index(spark: SparkSession, folder: str) -> DataFrame:
    """How much warmer than usual the network was in each month."""
    return station_series.temperature_index(_stations(spark, folder), _readings(spark, folder))


__all__ = sorted(
    name for name, value in dict(globals()).items()
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
)
