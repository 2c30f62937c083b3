"""A keyed table of each station's last reading, updated one batch at a time.

The table holds one row per station id: the readings row with the
greatest (``file_rank``, ``line_pos``) seen so far.  Merging a batch
reduces it to its own last row per station, unions that with the held
table and keeps the greater row per station.  Because the rule is a
maximum, merging is commutative and idempotent: batches may arrive in any
order, and re-merging a batch after a stop or by mistake leaves the
content as it was.

Storage is plain Parquet under one root folder, which should sit in the
cluster's shared folder:

* ``versions/<n>-<id>/`` one folder per merge, holding the whole table;
* ``log/`` an append-only Parquet table of ``(version, batch_id, folder)``.

A version counts only once its log row is written, so a merge that dies
part-way leaves an unreferenced folder and the previous version stays
current.  One writer at a time is assumed; the newest entry of the log is
read once and then kept up to date by the writer's own merges.  Each version is a complete table read from its own folder,
which also cuts the lineage of the merges before it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.operators.dedup import last_per_station

_LOG_SCHEMA = "version int, batch_id string, folder string"


class LastReadingTable:
    """Each station's last reading, persisted under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._log_path = os.path.join(root, "log")
        self._versions_path = os.path.join(root, "versions")
        self._last: tuple[int, str] | None = None

    def refresh(self) -> None:
        """Forget the version last seen, e.g. after another writer merged into the table."""
        self._last = None

    def _log(self) -> DataFrame:
        """All committed merges, one small row each."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], _LOG_SCHEMA)
            raise

    def _newest(self) -> tuple[int, str] | None:
        """The last committed version and its folder; only this one row of the log is fetched, and only once."""
        if self._last is None:
            row = self._log().agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
            self._last = tuple(row) if row else None
        return self._last

    def merged_batches(self) -> set[str]:
        """Ids of the batches merged so far."""
        return {row["batch_id"] for row in self._log().select("batch_id").distinct().collect()}

    def unused_folders(self, keep: int = 1) -> list[str]:
        """Folders of all but the last ``keep`` versions, oldest first, for whoever removes old tables."""
        last = self._newest()
        old = self._log().where(F.col("version") <= last[0] - keep).select("version", "folder").collect() if last else []
        return [folder for _, folder in sorted(old)]

    def current(self) -> DataFrame | None:
        """The table as of the last committed merge, or None before the first."""
        last = self._newest()
        return self.spark.read.parquet(last[1]) if last else None

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Merge ``batch`` into the table; ``batch_id`` is only recorded.

        A batch that comes again is merged again, so lines added to a file
        since its last delivery are never missed.
        """
        last = self._newest()
        version = last[0] + 1 if last else 1
        incoming = batch
        if last:
            held = self.spark.read.schema(batch.schema).parquet(last[1])
            incoming = held.unionByName(batch.select(*held.columns))
        folder = os.path.join(self._versions_path, f"{version:06d}-{uuid.uuid4().hex}")
        # One rank-1 window over held and incoming rows; it is limited on the
        # map side, so the batch is reduced before the shuffle.
        last_per_station(incoming).write.mode("errorifexists").parquet(folder)
        entry = self.spark.range(0, 1, 1, 1).select(
            F.lit(version).cast("int").alias("version"),
            F.lit(batch_id).alias("batch_id"),
            F.lit(folder).alias("folder"),
        )
        entry.write.mode("append").parquet(self._log_path)
        self._last = (version, folder)


def merge_each_file(table: LastReadingTable, readings: DataFrame) -> Iterator[int]:
    """Merge the readings of each ``file_rank`` as one batch, in ascending rank, and yield the rank after its merge.

    One pass first reduces every file to its own last row per station (a
    rank-1 window per station and file, limited on the map side) and
    stages the result under the table root, partitioned by rank.  Each
    merge then reads only its file's staged partition, and the readings
    are scanned once however many files there are.  The rank list is one
    value per file, small enough to order the batches on the driver.
    Every file passed in is merged; pass only the new or changed ones to
    update an existing table.
    """
    staged_path = os.path.join(table.root, "staged", uuid.uuid4().hex)
    per_file = last_per_station(readings, partition_by=("station_id", "file_rank"))
    per_file.hint("rebalance", "file_rank").write.partitionBy("file_rank").parquet(staged_path)
    staged = table.spark.read.schema(per_file.schema).parquet(staged_path).select(*readings.columns)
    for rank in sorted(r.file_rank for r in staged.select("file_rank").distinct().collect()):
        table.merge(staged.filter(F.col("file_rank") == rank), f"file_rank={rank}")
        yield rank


def merge_files_in_order(table: LastReadingTable, readings: DataFrame) -> DataFrame:
    """:func:`merge_each_file` for all files at once; returns the final table."""
    for _ in merge_each_file(table, readings):
        pass
    final = table.current()
    return readings.limit(0) if final is None else final


def merge_stream(
    table: LastReadingTable, stream: DataFrame, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Merge every micro-batch of a readings stream into ``table``.

    Micro-batch ids restart with a new checkpoint, so they cannot tell a
    replayed batch from a new one; every micro-batch is merged and its id
    is only recorded.  A batch the engine replays after a failure is merged
    again, which the maximum rule leaves without effect on the content.
    """
    handler: Callable[[DataFrame, int], None] = lambda df, epoch: (
        table.merge(df, f"stream epoch={epoch}") if not df.isEmpty() else None
    )
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
