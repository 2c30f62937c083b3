"""The incremental last-reading table against a one-shot dedup."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from isotherm.operators.dedup import last_per_station
from isotherm.plans import jobs
from isotherm.streaming import LastReadingTable, merge_files_in_order, merge_stream
from tests.compare import assert_same_rows
from tests.conftest import table_folder

COLS = jobs.READING_COLUMNS


def _rows(df):
    return [tuple(r) for r in df.select(*COLS).collect()]


def test_merging_files_in_order_equals_one_shot_dedup(spark, scratch):
    readings = spark.read.parquet(os.path.join(table_folder("odd"), "readings.parquet"))
    table = LastReadingTable(spark, os.path.join(scratch, "table"))
    final = merge_files_in_order(table, readings)
    assert_same_rows(_rows(final), _rows(last_per_station(readings)), "upsert")


def test_remerging_a_batch_leaves_table_unchanged(spark, scratch):
    readings = spark.read.parquet(os.path.join(table_folder("sf0.001"), "readings.parquet"))
    table = LastReadingTable(spark, os.path.join(scratch, "table"))
    merge_files_in_order(table, readings)
    before = _rows(table.current())
    table.merge(readings.filter(F.col("file_rank") == 2), "file_rank=2")
    merge_files_in_order(table, readings.filter(F.col("file_rank") == 1))
    assert_same_rows(_rows(table.current()), before, "re-merge")


def test_batches_in_any_order_give_the_same_table(spark, scratch):
    readings = spark.read.parquet(os.path.join(table_folder("sf0.001"), "readings.parquet"))
    table = LastReadingTable(spark, os.path.join(scratch, "table"))
    for rank in (4, 1, 3, 2):
        table.merge(readings.filter(F.col("file_rank") == rank), f"r{rank}")
    assert_same_rows(_rows(table.current()), _rows(last_per_station(readings)), "any order")


def test_later_line_with_earlier_date_wins(spark, scratch):
    schema = "station_id string, wban string, date_raw string, temp_raw string, count_raw string, rest_raw string, file_rank int, line_pos bigint"
    first = spark.createDataFrame([("1", "9", "20060105", "1.0", "2", None, 1, 0)], schema)
    late = spark.createDataFrame([("1", "9", "20051231", "n/a", None, None, 2, 7)], schema)
    table = LastReadingTable(spark, os.path.join(scratch, "table"))
    table.merge(first, "a")
    table.merge(late, "b")
    assert _rows(table.current()) == [("1", "9", "20051231", "n/a", None, None, 2, 7)]


def test_stream_of_files_merges_into_table(spark, scratch):
    readings = spark.read.parquet(os.path.join(table_folder("sf0.001"), "readings.parquet"))
    landing = os.path.join(scratch, "landing")
    for rank in (1, 2, 3, 4):
        readings.filter(F.col("file_rank") == rank).coalesce(1).write.parquet(os.path.join(landing, f"rank={rank}"))
    stream = (
        spark.readStream.schema(readings.schema)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    table = LastReadingTable(spark, os.path.join(scratch, "table"))
    query = merge_stream(table, stream, os.path.join(scratch, "stream-checkpoint"))
    query.awaitTermination(300)
    assert len(table.merged_batches()) == 4
    assert_same_rows(_rows(table.current()), _rows(last_per_station(readings)), "stream")


def test_upsert_job_matches_last_per_station(spark):
    folder = table_folder("sf0.01")
    assert_same_rows(
        _rows(jobs.last_reading_upsert(spark, folder)), _rows(jobs.last_per_station(spark, folder)), "job"
    )


def test_empty_readings_give_an_empty_table(spark, scratch):
    readings = spark.read.parquet(os.path.join(table_folder("sf0.001"), "readings.parquet")).limit(0)
    table = LastReadingTable(spark, os.path.join(scratch, "table"))
    assert merge_files_in_order(table, readings).collect() == []
    assert table.merged_batches() == set()


def test_second_stream_with_new_checkpoint_is_not_skipped(spark, scratch):
    schema = "station_id string, wban string, date_raw string, temp_raw string, count_raw string, rest_raw string, file_rank int, line_pos bigint"
    table = LastReadingTable(spark, os.path.join(scratch, "table"))
    for i, (rank, temp) in enumerate([(1, "1.0"), (2, "2.0")]):
        landing = os.path.join(scratch, f"landing{i}")
        spark.createDataFrame([("7", "9", "20060101", temp, "1", None, rank, 0)], schema).write.parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        merge_stream(table, stream, os.path.join(scratch, f"checkpoint{i}")).awaitTermination(300)
    assert [r.temp_raw for r in table.current().collect()] == ["2.0"]


def test_a_file_delivered_again_with_more_lines_is_merged_whole(spark, scratch):
    schema = "station_id string, wban string, date_raw string, temp_raw string, count_raw string, rest_raw string, file_rank int, line_pos bigint"
    row = lambda station, rank, pos: (station, "9", "20060105", str(pos), "2", None, rank, pos)
    table = LastReadingTable(spark, os.path.join(scratch, "table"))
    merge_files_in_order(table, spark.createDataFrame([row("1", 1, 0)], schema))
    longer = [row("1", 1, 0), row("1", 1, 1), row("2", 1, 2)]
    merge_files_in_order(table, spark.createDataFrame(longer, schema))
    assert sorted(_rows(table.current())) == [row("1", 1, 1), row("2", 1, 2)]
    merge_files_in_order(table, spark.createDataFrame([row("2", 2, 0)], schema))
    assert sorted(_rows(table.current())) == [row("1", 1, 1), row("2", 2, 0)]
