"""Parquet tables, one file or folder per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column layout of the tables the jobs read.  Declaring it saves a
# schema-inference pass over file footers on every read; Parquet columns
# are matched by name, so extra columns in the files are simply not read.
SCHEMAS = {
    "stations": (
        "station_id string, wban string, station_name string, country string, state string, "
        "lat double, lon double, elev_m double"
    ),
    "readings": (
        "station_id string, wban string, date_raw string, temp_raw string, count_raw string, "
        "rest_raw string, file_rank int, line_pos bigint"
    ),
    "station_lines": "line_no bigint, line string",
    "reading_lines": "file_rank int, file_name string, line_no bigint, line string",
    "reading_files": "file_rank int, file_name string, registered boolean",
    "delivery_notes": "note_no bigint, file_rank int, n_lines bigint, n_bytes bigint",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    The scan is lazy; Catalyst prunes columns and pushes filters into it,
    so callers select what they need afterwards.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(os.path.join(folder, f"{name}.parquet"))


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` as a stream; files that are added to it later come as further batches."""
    # As a pattern, the path may be a single file as well as a folder.
    return spark.readStream.schema(SCHEMAS[name]).parquet(os.path.join(folder, f"{name}[.]parquet"))
