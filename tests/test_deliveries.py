"""Deliveries, station reports and the malformed-line and month checks, on hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from isotherm.plans import checks, delivery, monthly, station_reports
from isotherm.plans.stored_sums import StoredSums
from isotherm.sources.reading_lines import scan_readings

READINGS = "station_id string, date_raw string, temp_raw string, count_raw string, file_rank int, line_pos bigint"
STATIONS = "station_id string, country string, state string"
LINES = "file_rank int, file_name string, line_no bigint, line string"


def _readings(spark, *rows):
    return spark.createDataFrame([(*r[:4], r[4] if len(r) > 4 else 1, i) for i, r in enumerate(rows)], READINGS)


def _lines(spark, *lines):
    return spark.createDataFrame([(1, "a.txt", i, line) for i, line in enumerate(lines)], LINES)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("read", [lambda df: df.count(), lambda df: df.select("line_no").collect(), lambda df: df.where("temp_raw = '1'").collect()])
def test_a_malformed_line_fails_whatever_is_read(spark, read):
    lines = _lines(spark, "1 9 20060101 1 1", "broken line")
    files = lambda registered: spark.createDataFrame([(1, "a.txt", registered)], "file_rank int, file_name string, registered boolean")
    with pytest.raises(Exception, match="malformed readings line"):
        read(scan_readings(lines, files(True)))
    read(scan_readings(lines, files(False)))


def test_bad_months_and_what_they_break(spark):
    readings = _readings(spark, ("1", "20061301", "1", "1"), ("1", "20061401", "1", "1"), ("2", "2006-01-01", "1", "1"), ("3", "20060001", "x", "1"), ("1x", "20060101", "1", "1"))
    stations = spark.createDataFrame([("1", "US", "CA"), ("3", "US", "CA"), ("2", "CA", "ON")], STATIONS)
    found = {(r["station_id"], r["month"]): (r["fatal_all"], r["fatal_last"]) for r in checks.bad_month_readings(stations, readings).collect()}
    assert found == {("1", "13"): (True, False), ("1", "14"): (True, True), ("2", "-0"): (False, False), ("3", "00"): (False, False)}


def test_coverage_counts_dates_once(spark):
    readings = _readings(spark, ("1", "20070315", "1", "1"), ("1", "20070315", "2", "1"), ("1", "20080315", "9999.9", "0"), ("1", "20070316", "n/a", "1"), ("2", "200704", "1", None))
    assert _rows(station_reports.station_month_coverage(readings)) == [("1", "03", 2)]


def test_completeness(spark):
    lines = spark.createDataFrame([(1, "a", 0, "é\r"), (1, "a", 1, ""), (3, "c", 0, "x")], LINES)
    notes = spark.createDataFrame([(1, 1, 1, 4), (2, 1, 1, 1), (3, 2, 5, None), (4, 3, None, 2)], "note_no bigint, file_rank int, n_lines bigint, n_bytes bigint")
    files = spark.createDataFrame([(1, "a", True)], "file_rank int, file_name string, registered boolean")
    assert _rows(delivery.delivery_completeness(notes, lines, files)) == [
        (1, True, 2, 2, 5, 5, True), (2, None, 5, 0, None, 0, False), (3, None, None, 1, 2, 2, None)
    ]


def test_preflight_and_load(spark, scratch):
    good, later = "1 9 20060101 1 2 more", "1 8 20060101 7 2"
    lines = _lines(spark, "STN header", good, "x y", "1 9 2006 1 1", "1 9 20061301 1 1", "2 9 20061301 1 1", "1 9 20060102 n/a 1", later, "3 9 20060101 1 bad")
    stations = spark.createDataFrame([("1", "US", "CA"), ("3", "US", "NV")], STATIONS)
    found = [(r[1], r[3], r[4], r[5]) for r in _rows(delivery.delivery_preflight(lines, stations))]
    assert found == [
        (2, "short", "fail", "fail"), (3, "short_date", "fail", "fail"), (4, "bad_month", "fail", "none"), (6, "bad_temp", "reject", "none"), (8, "bad_count", "reject", "reject")
    ]
    assert _rows(delivery.load_readings(lines, f"{scratch}/load")) == [("1", "20060101", "8", 7.0, 2.0, 1, 7)]
    assert [(r["line_no"], r["reason"]) for r in delivery.quarantined_lines(spark, f"{scratch}/load").orderBy("line_no").collect()] == [
        (2, "short"), (3, "short_date"), (4, "bad_month"), (5, "bad_month"), (6, "bad_temp"), (8, "bad_count")
    ]


def test_warmest_and_coldest_month(spark):
    readings = _readings(spark, ("1", "20060101", "10", "1"), ("1", "20070101", "20", "3"), ("1", "20060201", "17.5", "1"), ("1", "20060301", "9999.9", "1"), ("1", "20060401", "-3", "2"), ("1", "20060501", "NaN", "1"), ("2", "20060601", "5", "1"))
    stations = spark.createDataFrame([("1", "US", "CA"), ("2", "US", "NV")], STATIONS)
    assert _rows(station_reports.state_warmest_coldest_month(stations, readings)) == [("CA", "01", 17.5, "04", -3.0, 20.5), ("NV", "06", 5.0, "06", 5.0, 0.0)]
    bad = _readings(spark, ("1", "20061301", "1", "1"))
    for report in (station_reports.state_warmest_coldest_month, station_reports.station_influence):
        with pytest.raises(Exception, match="month outside"):
            report(stations, bad).collect()


def test_influence_of_a_faulty_station(spark):
    readings = _readings(spark, ("1", "20060101", "10", "1"), ("2", "20060101", "NaN", "1"), ("3", "20060101", "20", "3"), ("1", "20060201", "4", "1"))
    stations = spark.createDataFrame([(s, "US", "CA") for s in "123"], STATIONS)
    found = {(r["month"], r["station_id"]): r["avg_without"] for r in station_reports.station_influence(stations, readings).collect()}
    assert found[("01", "2")] == 17.5 and found[("02", "1")] is None
    assert math.isnan(found[("01", "1")]) and math.isnan(found[("01", "3")])


def test_report_from_stored_sums_follows_deliveries_and_catalog(spark, scratch):
    readings = _readings(spark, ("1", "20060101", "10", "1", 1), ("1", "20070101", "20", "3", 2), ("2", "20070201", "5", "1", 2), ("2", "20070201", "bad", "1", 2))
    stored = StoredSums(spark, f"{scratch}/sums")
    for rank in (2, 1):
        stored.add(readings.where(F.col("file_rank") == rank))
    for catalog in ([("1", "US", "CA")], [("1", "US", "NV"), ("1", "US", "NV"), ("2", "US", "CA")]):
        stations = spark.createDataFrame(catalog, STATIONS)
        assert _rows(stored.report(stations)) == _rows(monthly.monthly_report(stations, readings, keep="all"))
    stored.add(_readings(spark, ("1", "20070101", "30", "1", 2)))
    assert _rows(stored.report(spark.createDataFrame([("1", "US", "CA"), ("2", "US", "CA")], STATIONS))) == [("CA", "01", "January", 20.0)]


def test_gap_and_silent_stations(spark):
    readings = _readings(spark, ("1", "20060101", "10", "1"), ("1", "20060201", "20", "1"), ("2", "20060101", "30", "1"), ("2", "20060102", "n/a", "1"))
    stations = spark.createDataFrame([("1", "US", "CA"), ("2", "US", "CA"), ("4", "US", "CA")], STATIONS)
    found = {r["month"]: (r["avg_last"], r["avg_all"], r["diff"]) for r in monthly.last_vs_all_gap(stations, readings).collect()}
    assert found == {"01": (None, 20.0, None), "02": (20.0, 20.0, 0.0)}
    from isotherm.operators.catalog import stations_without_readings

    stations = stations.select("*", *[F.lit(None).cast("string").alias(c) for c in ("wban", "station_name")])
    assert [r["station_id"] for r in stations_without_readings(stations, readings).collect()] == ["4"]
