"""Each station's current status, followed on a stream of readings.

Spark's streaming state holds one row per station: its last reading in input
order and the greatest date seen.  Both only ever grow, so rows may arrive in
any order and more than once.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.operators.dedup import last_per_station

READING = "wban string, date_raw string, temp_raw string, count_raw string, rest_raw string"
STATUS = f"station_id string, {READING}, file_rank int, line_pos bigint, max_date string, stale boolean"


def changed_statuses(readings: DataFrame) -> DataFrame:
    """The stations of a ``readings`` stream whose status the current micro-batch changed.

    Every row carries its batch's time, negated so that of equal rows the
    first to arrive stays.  A status is new if its reading or its greatest
    date arrived just now; a copy that comes again changes nothing.
    """
    arrived = (-F.unix_micros(F.current_timestamp())).alias("arrived")
    values = [c.split()[0] for c in READING.split(", ")]
    rows = readings.select("station_id", "date_raw", F.struct("file_rank", "line_pos", arrived, *values).alias("reading"), arrived)
    status = rows.groupBy("station_id").agg(F.max("reading").alias("last"), F.max(F.struct("date_raw", "arrived")).alias("latest"))
    now = F.least("last.arrived", "latest.arrived") == -F.unix_micros(F.current_timestamp())
    return status.where(now).select(
        "station_id", *[f"last.{c}" for c in (*values, "file_rank", "line_pos")], F.col("latest.date_raw").alias("max_date"),
        F.coalesce(F.col("last.date_raw") < F.col("latest.date_raw"), F.lit(False)).alias("stale"),
    )


def follow_stations(readings: DataFrame, folder: str) -> StreamingQuery:
    """Start following a ``readings`` stream; each micro-batch adds the changed statuses to ``folder``.

    Takes what is there and stops.  A later call goes on where this one
    ended, also after a crash: a batch that is written twice says the same.
    """

    def add(changed: DataFrame, batch: int) -> None:
        changed.write.parquet(os.path.join(folder, "changes", f"{batch:08d}-{uuid.uuid4().hex}"))

    stream = changed_statuses(readings).writeStream.outputMode("update").foreachBatch(add)
    return stream.option("checkpointLocation", os.path.join(folder, "progress")).trigger(availableNow=True).start()


def station_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per station from the changes that :func:`follow_stations` wrote."""
    try:
        changes = spark.read.schema(STATUS).option("recursiveFileLookup", "true").parquet(os.path.join(folder, "changes"))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], STATUS)
        raise
    return last_per_station(changes, order=("file_rank", "line_pos", "max_date"))
