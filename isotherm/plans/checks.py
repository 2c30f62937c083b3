"""Data-quality checks that run before or beside the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.calendar import MONTH_TEXTS, month_of
from isotherm.functions.numbers import is_number
from isotherm.operators.catalog import DEFAULT_COUNTRY, filter_stations
from isotherm.operators.dedup import last_position_per_station


# Tasks that the rows of one station can be dealt to.
SALTS = 64


def bad_month_readings(stations: DataFrame, readings: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Readings whose month text is not '01'-'12', and whether each would fail a report.

    ``fatal_all``: the row's station has a usable catalog row and both
    measures parse, so the every-reading report would fail on it.
    ``fatal_last``: additionally the row is its station's last, so the
    keep-last report would fail on it.  Bad rows are joined once, to one row
    per station that has any; that row is repeated :data:`SALTS` times, so
    the bad rows of a single station spread over as many tasks.
    """
    month = month_of("date_raw")
    bad = readings.select("file_rank", "line_pos", "station_id", "date_raw", "temp_raw", "count_raw").filter(
        month.isNull() | ~month.isin(*MONTH_TEXTS)
    )
    usable_ids = (
        filter_stations(stations, country).select("station_id").distinct().withColumn("_usable", F.lit(True))
    )
    usable = F.coalesce(F.col("_usable"), F.lit(False)) & is_number("temp_raw") & is_number("count_raw")
    is_last = F.coalesce(F.struct("file_rank", "line_pos") == F.col("_last_pos"), F.lit(False))
    known = (
        last_position_per_station(readings)
        .join(bad.select("station_id").distinct(), "station_id", "left_semi")
        .join(usable_ids, "station_id", "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    return (
        bad.withColumn("_salt", F.pmod(F.hash("file_rank", "line_pos"), F.lit(SALTS)))
        .join(known, ["station_id", "_salt"], "left")
        .select(
            "file_rank",
            "line_pos",
            "station_id",
            "date_raw",
            month.alias("month"),
            usable.alias("fatal_all"),
            (usable & is_last).alias("fatal_last"),
        )
    )
