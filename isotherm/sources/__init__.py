"""Inputs and outputs: Parquet tables, raw line tables, text files, the report sink."""

from isotherm.sources.catalog_lines import scan_stations, station_line_skip_reason, station_line_skips
from isotherm.sources.reading_lines import (
    HEADER_TOKEN,
    drop_header_lines,
    reading_file_line_counts,
    reading_line_error,
    reading_line_errors,
    scan_readings,
)
from isotherm.sources.sinks import write_report_text
from isotherm.sources.tables import read_table
from isotherm.sources.text_files import read_text_lines

__all__ = [
    "HEADER_TOKEN",
    "drop_header_lines",
    "read_table",
    "read_text_lines",
    "reading_file_line_counts",
    "reading_line_error",
    "reading_line_errors",
    "scan_readings",
    "scan_stations",
    "station_line_skip_reason",
    "station_line_skips",
    "write_report_text",
]
