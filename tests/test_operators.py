"""Operators on small tables built here, including odd rows.

The station ids, states and readings are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from isotherm.operators import (
    cast_measures,
    filter_stations,
    last_per_station,
    rejected_readings,
    sort_report,
)
from isotherm.plans import jobs
from isotherm.plans.monthly import monthly_report
from isotherm.sources import scan_readings, scan_stations, station_line_skips
from tests.compare import assert_same_rows
from tests.conftest import table_folder

READINGS = "station_id string, wban string, date_raw string, temp_raw string, count_raw string, rest_raw string, file_rank int, line_pos bigint"
STATIONS = "station_id string, wban string, station_name string, country string, state string, lat double, lon double, elev_m double"


def _stations(spark, rows):
    return spark.createDataFrame([(sid, "99999", "X", c, s, None, None, None) for sid, c, s in rows], STATIONS)


def _readings(spark, rows):
    return spark.createDataFrame([(sid, "1", d, t, n, None, fr, lp) for sid, d, t, n, fr, lp in rows], READINGS)


def test_filter_stations_is_exact(spark):
    st = _stations(spark, [("1", "US", "CA"), ("2", "us", "CA"), ("3", "US ", "TX"), ("4", "US", ""),
                           ("5", "US", None), ("6", None, "CA"), ("7", "US", " TX"), ("8", "US", "ca"), ("1", "US", "CA")])
    assert sorted(r.station_id for r in filter_stations(st).collect()) == ["1", "1", "7", "8"]


def test_last_per_station_uses_input_order_not_date(spark):
    rd = _readings(spark, [("1", "20091231", "1", "1", 1, 5), ("1", "20050101", "2", "1", 2, 0),
                           ("2", "20060101", "3", "1", 3, 1), ("2", "20060102", "4", "1", 3, 2),
                           ("2", "20060102", "4", "1", 3, 2), ("0002", "20060101", "5", "1", 1, 1)])
    got = sorted((r.station_id, r.temp_raw) for r in last_per_station(rd).collect())
    assert got == [("0002", "5"), ("1", "2"), ("2", "4")]


def test_bad_last_line_drops_station(spark):
    st = _stations(spark, [("1", "US", "CA")])
    rd = _readings(spark, [("1", "20060101", "40.0", "24", 1, 0), ("1", "20060201", "n/a", "24", 1, 1)])
    assert monthly_report(st, rd, keep="last").collect() == []
    assert [r.avg_temp for r in monthly_report(st, rd, keep="all").collect()] == [40.0]


def test_repeated_catalog_rows_each_count(spark):
    st = _stations(spark, [("1", "US", "CA"), ("1", "US", "CA"), ("1", "US", "NV"), ("2", "US", "CA")])
    rd = _readings(spark, [("1", "20060101", "10.0", "1", 1, 0), ("2", "20060101", "40.0", "1", 1, 1)])
    got = sorted((r.state, r.avg_temp) for r in monthly_report(st, rd).collect())
    assert got == [("CA", 20.0), ("NV", 10.0)]


def test_cast_and_reject_partition_the_input(spark):
    rd = spark.read.parquet(os.path.join(table_folder("odd"), "readings.parquet"))
    kept = cast_measures(rd).count()
    rejected = rejected_readings(rd).count()
    assert kept + rejected == rd.count()


def test_sort_order_is_by_packed_bytes(spark):
    report = spark.createDataFrame(
        [("N_1", "01", "January", 1.0), ("N_10", "01", "January", 2.0), (" TX", "02", "February", 3.0),
         ("AK", "12", "December", 4.0), ("AK", "01", "January", 5.0)],
        "state string, month string, month_name string, avg_temp double",
    )
    got = [(r.pos, r.state, r.month) for r in sort_report(report).collect()]
    assert sorted(got) == [(1, " TX", "02"), (2, "AK", "01"), (3, "AK", "12"), (4, "N_10", "01"), (5, "N_1", "01")]


def test_unregistered_malformed_file_is_not_read(spark):
    lines = spark.createDataFrame(
        [(1, "a.txt", 0, "STN x"), (1, "a.txt", 1, "100001 1 20060101 1.0 2"), (2, "b.txt", 0, "broken")],
        "file_rank int, file_name string, line_no bigint, line string",
    )
    files = spark.createDataFrame([(1, "a.txt", True), (2, "b.txt", False)], "file_rank int, file_name string, registered boolean")
    assert [r.station_id for r in scan_readings(lines, files).collect()] == ["100001"]
    registered = spark.createDataFrame([(1, "a.txt", True), (2, "b.txt", True)], "file_rank int, file_name string, registered boolean")
    with pytest.raises((PySparkException, Py4JJavaError)):
        scan_readings(lines, registered).collect()


def test_scan_stations_and_skips_partition_the_lines(spark):
    lines = spark.read.parquet(os.path.join(table_folder("odd"), "station_lines.parquet"))
    kept = {r.line_no for r in scan_stations(lines).select("line_no").collect()}
    skipped = {r.line_no for r in station_line_skips(lines).select("line_no").collect()}
    assert not kept & skipped
    assert len(kept) + len(skipped) == lines.count()


def test_keep_all_equals_keep_last_with_one_reading_per_station(spark):
    folder = table_folder("sf0.01")
    st = spark.read.parquet(os.path.join(folder, "stations.parquet"))
    last = last_per_station(spark.read.parquet(os.path.join(folder, "readings.parquet")))
    a = [tuple(r) for r in monthly_report(st, last, keep="all").collect()]
    b = [tuple(r) for r in monthly_report(st, last, keep="last").collect()]
    assert_same_rows(a, b, "one reading per station")


def test_doubled_catalog_keeps_means(spark):
    folder = table_folder("sf0.01")
    st = spark.read.parquet(os.path.join(folder, "stations.parquet"))
    rd = spark.read.parquet(os.path.join(folder, "readings.parquet"))
    once = {(r.state, r.month): r.avg_temp for r in monthly_report(st, rd, keep="all").collect()}
    twice = {(r.state, r.month): r.avg_temp for r in monthly_report(st.unionByName(st), rd, keep="all").collect()}
    assert once.keys() == twice.keys()
    for k, v in once.items():
        if v == v:
            assert twice[k] == pytest.approx(v, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("partitions", ["1", "3", "17"])
def test_result_does_not_depend_on_partition_count(spark, partitions):
    folder = table_folder("sf0.01")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = [tuple(r) for r in jobs.sorted_report(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    base = [tuple(r) for r in jobs.sorted_report(spark, folder).collect()]
    assert_same_rows(got, base, f"{partitions} partitions")


@pytest.mark.parametrize("name", ["avg_temp_state_month", "avg_temp_state_month_all", "cast_measures", "avg_temp_state_month_files"])
def test_results_do_not_depend_on_ansi_mode(spark, name):
    folder = table_folder("odd")
    base = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false" if old == "true" else "true")
    try:
        other = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert_same_rows(other, base, f"{name} with ANSI mode switched")
