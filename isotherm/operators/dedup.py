"""Last write wins: one reading per station, by input order.

Input order is (``file_rank``, ``line_pos``): the file's place in the
ordered input list, then the line's place in its file.  The date plays
no part, so a late correction at the end of a later file wins even when
its date is older.  Rows equal in both positions are identical copies,
so which copy is kept does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_COLUMNS = ("file_rank", "line_pos")


def last_per_station(
    readings: DataFrame,
    order: tuple[str, str] = ORDER_COLUMNS,
    partition_by: tuple[str, ...] = ("station_id",),
) -> DataFrame:
    """Each station's final readings row, all columns unchanged.

    Planned as a rank-1 window.  Spark inserts a partial group limit
    before the shuffle, so every map task sends at most one row per
    station and a station holding a large share of the rows does not
    overload one reducer.  ``partition_by`` can refine the group, e.g. to
    one last row per station and file.
    """
    w = Window.partitionBy(*partition_by).orderBy(*[F.col(c).desc() for c in order])
    return readings.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def last_line_not_latest(readings: DataFrame) -> DataFrame:
    """Stations whose kept last line is not their greatest date text.

    Dates compare as text by bytes.  One aggregation per station keeps
    the last position with its date and the greatest date; the partial
    aggregation collapses a hot station on the map side.
    """
    per_station = readings.groupBy("station_id").agg(
        F.max(F.struct("file_rank", "line_pos", "date_raw")).alias("_last"),
        F.max("date_raw").alias("max_date"),
    )
    return per_station.filter(F.col("_last.date_raw") < F.col("max_date")).select(
        "station_id",
        F.col("_last.date_raw").alias("last_date"),
        "max_date",
        F.col("_last.file_rank").alias("file_rank"),
        F.col("_last.line_pos").alias("line_pos"),
    )


def last_position_per_station(readings: DataFrame) -> DataFrame:
    """``station_id`` and the (file_rank, line_pos) struct of its last row.

    Two hash aggregations with fixed-width buffers: the greatest line per
    station and file, then per station the line of its greatest file.
    Both are partial on the map side and need no sort of the readings.
    """
    per_file = readings.groupBy("station_id", "file_rank").agg(F.max("line_pos").alias("line_pos"))
    last = per_file.groupBy("station_id").agg(
        F.max("file_rank").alias("file_rank"), F.max_by("line_pos", "file_rank").alias("line_pos")
    )
    return last.select("station_id", F.struct("file_rank", "line_pos").alias("_last_pos"))
