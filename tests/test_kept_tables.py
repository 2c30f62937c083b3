"""Tables that are kept between runs: loads, catalogs, reports per file, summaries and stream state."""

from __future__ import annotations

import csv
import io
import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from isotherm.operators.dedup import last_per_station
from isotherm.plans import delivery, jobs, monthly, rolling_report
from isotherm.plans.stored_quantiles import QUANTILES, StoredQuantiles
from isotherm.sources import catalog_table
from isotherm.sources.parted_tables import PartedTables
from isotherm.sources.tables import SCHEMAS, read_stream, read_table
from isotherm.streaming.station_status import follow_stations, station_statuses
from tests.compare import assert_same_rows
from tests.conftest import table_folder

LINES = "file_rank int, file_name string, line_no bigint, line string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _file(spark, rank, *lines):
    return spark.createDataFrame([(rank, f"{rank}.txt", i, line) for i, line in enumerate(lines)], LINES)


def _one_load(spark, scratch, *files):
    whole = files[0]
    for file in files[1:]:
        whole = whole.union(file)
    folder = f"{scratch}/whole-{random.random()}"
    return _rows(delivery.load_readings(whole, folder)), _rows(delivery.quarantined_lines(spark, folder))


def test_loads_can_be_repeated_and_corrected(spark, scratch):
    first = _file(spark, 1, "STN", "1 9 20060101 1 1", "1 9 20060201 2 1", "broken", "2 9 20060101 x 1")
    second = _file(spark, 2, "1 9 20060101 5 1", "1 9 20070101 6 1", "3 9 2007 1 1")
    mended = _file(spark, 2, "STN", "1 9 20070101 7 1", "3 9 20070301 1 1")
    folder = f"{scratch}/table"
    state = lambda: (_rows(delivery.loaded_readings(spark, folder)), _rows(delivery.quarantined_lines(spark, folder)))
    delivery.load_readings(second, folder)
    for _ in range(2):
        delivery.load_readings(first, folder)
        assert state() == _one_load(spark, scratch, first, second)
    # The mended file takes a correction back, so the first file's reading counts again.
    delivery.load_readings(mended, folder)
    assert state() == _one_load(spark, scratch, first, mended)
    assert ("1", "20060101", "9", 1.0, 1.0, 1, 1) in state()[0]
    delivery.load_readings(_file(spark, 1, "STN only"), folder)
    assert state() == _one_load(spark, scratch, mended)
    assert PartedTables(spark, folder).unused_folders()


def test_a_stopped_load_changes_nothing(spark, scratch, monkeypatch):
    first, second = _file(spark, 1, "1 9 20060101 1 1", "bad"), _file(spark, 2, "1 9 20060101 2 1", "bad too")
    folder = f"{scratch}/table"
    delivery.load_readings(first, folder)
    before = _rows(delivery.loaded_readings(spark, folder)), _rows(delivery.quarantined_lines(spark, folder))
    with monkeypatch.context() as stopped:
        # Stops between writing the new parts and listing them.
        stopped.setattr(spark.__class__, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            PartedTables(spark, folder).replace({"readings": (delivery.loaded_readings(spark, folder).withColumn("part", F.lit("200601")).limit(0), ["200601"])})
    assert before == (_rows(delivery.loaded_readings(spark, folder)), _rows(delivery.quarantined_lines(spark, folder)))
    delivery.load_readings(second, folder)
    assert (_rows(delivery.loaded_readings(spark, folder)), _rows(delivery.quarantined_lines(spark, folder))) == _one_load(spark, scratch, first, second)


def test_only_touched_months_are_written_anew(spark, scratch):
    folder = f"{scratch}/table"
    delivery.load_readings(_file(spark, 1, "1 9 20060101 1 1", "1 9 20060201 1 1"), folder)
    folders = lambda: PartedTables(spark, folder)._newest()[1]
    before = folders()
    delivery.load_readings(_file(spark, 2, "1 9 20060201 3 1", "1 9 20060301 1 1"), folder)
    assert folders()[("readings", "200601")] == before[("readings", "200601")]
    assert folders()[("readings", "200602")] != before[("readings", "200602")]


def _catalog(spark, *lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")


def test_catalog_lines(spark, scratch):
    whole = '"7","9","A, ""B"" USAF\t", us , "x",,,,,,'
    good = '"7","9","A, ""B"" USAF\t","us "," tx","K","1.5","n/a","-3","20060131","20060231"'
    lines = _catalog(spark, '"USAF","WBAN"', " USAF ,1", good, whole, "8,9,n,US,CA,K,1,2,3,4,5  ", ",9,n,US,CA,K,1,2,3,20060101,", '8,9,n"x,US,CA,K,1,2,3,4,5', '8,9,"n,US,CA,K,1,2,3,4,5', "8,9", "")
    for _ in range(2):
        found = _rows(catalog_table.load_catalog(lines, f"{scratch}/catalog"))
    date = found[-1][9]
    assert [r[:9] for r in found] == [
        ("", "9", "n", "US", "CA", "K", 1.0, 2.0, 3.0), ("7", "9", 'A, "B" USAF', "US", "TX", "K", 1.5, None, -3.0), ("8", "9", "n", "US", "CA", "K", 1.0, 2.0, 3.0)
    ]
    assert [str(r[9]) for r in found] == ["2006-01-01", "2006-01-31", "None"] and found[1][10] is None and date is None
    assert [r[0] for r in _rows(catalog_table.quarantined_catalog_lines(spark, f"{scratch}/catalog"))] == [3, 6, 7, 8, 9]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_catalog_of_a_whole_table(spark, table_set):
    """Against Python's own reader for such text; it forgives misplaced quotes, which the tables don't hold."""
    lines, expected = read_table(spark, table_folder(table_set), "station_lines"), {}
    for r in sorted(lines.collect()):
        fields = [f.strip(" \t\n\x0b\f\r") for f in next(csv.reader(io.StringIO(r["line"].rstrip(" \t\n\x0b\f\r"), newline="")), [])]
        if len(fields) == 11 and fields[0] != "USAF":
            expected[tuple(fields[:2])] = (fields[2], fields[3].upper(), fields[4].upper(), fields[5], r["line_no"])
    found = {(r["station_id"], r["wban"]): (r["station_name"], r["country"], r["state"], r["call_sign"], r["line_no"]) for r in jobs.load_catalog(spark, table_folder(table_set)).collect()}
    assert found == expected


def _readings(spark, *rows):
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "station_id string, date_raw string, temp_raw string, count_raw string, file_rank int, line_pos bigint")


def _stations(spark, *rows):
    return spark.createDataFrame(list(rows), "station_id string, country string, state string")


def test_report_after_each_file_goes_on_later(spark, scratch):
    stations = _stations(spark, ("1", "US", "CA"), ("2", "US", "CA"), ("2", "US", "NV"))
    rows = [("1", "20060101", "NaN", "1", 1), ("2", "20060101", "4", "1", 1), ("1", "20070201", "8", "2", 2), ("2", "20080101", "n/a", "1", 3)]
    readings, folder = _readings(spark, *rows), f"{scratch}/reports"
    rolling_report.report_after_each_file(stations, readings.where("file_rank <= 2"), folder)
    for _ in range(2):
        found = rolling_report.report_after_each_file(stations, readings.where("file_rank = 3"), folder)
        for rank in (1, 2, 3):
            expected = monthly.monthly_report(stations, readings.where(F.col("file_rank") <= rank), keep="last")
            assert_same_rows(found.where(F.col("file_rank") == rank).drop("file_rank").collect(), expected.collect())
    with pytest.raises(ValueError, match="older"):
        rolling_report.report_after_each_file(stations, readings.where("file_rank = 2"), folder)
    with pytest.raises(Exception, match="month outside"):
        rolling_report.report_after_each_file(stations, _readings(spark, ("1", "20091301", "1", "1", 4)), folder)


def _shares(temps, value):
    return sum(t < value for t in temps) / len(temps), sum(t <= value for t in temps) / len(temps)


def test_quantiles_of_redelivered_files(spark, scratch):
    draw = random.Random(2)
    rows = [(str(draw.randint(1, 9)), "20060101", str(round(draw.gauss(50, 9), 2)), "1", rank) for rank in (1, 2, 3) for _ in range(12_000)]
    readings, stations = _readings(spark, *rows), _stations(spark, *[(str(i), "US", "CA") for i in range(1, 10)], ("3", "US", "CA"))
    stored = StoredQuantiles(spark, f"{scratch}/quantiles")
    stored.add(readings.where("file_rank = 3").withColumn("temp_raw", F.lit("999")))
    for rank in (2, 3, 1):
        stored.add(readings.where(F.col("file_rank") == rank))
    temps = [float(r[2]) for r in rows for _ in range(2 if r[0] == "3" else 1)]
    (found,) = stored.report(stations).collect()
    assert (found["state"], found["month"], found["n_rows"]) == ("CA", "01", len(temps))
    for name, q in QUANTILES.items():
        below, up_to = _shares(temps, found[name])
        assert found[name] in temps and below <= q + 0.01 and up_to >= q - 0.01
    stored.add(_readings(spark, ("1", "20061301", "1", "1", 4)))
    with pytest.raises(Exception, match="month outside"):
        stored.report(stations).collect()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_quantiles_of_a_whole_table(spark, table_set):
    folder = table_folder(table_set)
    jobs.measures.real_readings(read_table(spark, folder, "readings")).createOrReplaceTempView("real_readings")
    jobs.catalog.filter_stations(read_table(spark, folder, "stations")).createOrReplaceTempView("usable")
    joined = spark.sql("select state, substr(date_raw, 5, 2) as month, temp from real_readings join usable using (station_id)").toPandas()
    exact = {key: group["temp"].tolist() for key, group in joined.groupby(["state", "month"])}
    found = jobs.state_month_quantiles(spark, folder).collect()
    assert len(found) == len(exact)
    for row in found:
        temps = exact[row["state"], row["month"]]
        assert row["n_rows"] == len(temps)
        for name, q in QUANTILES.items():
            below, up_to = _shares(temps, row[name])
            assert row[name] in temps and below <= q + 0.01 and up_to >= q - 0.01


def test_station_status_follows_a_stream(spark, scratch):
    rows = [("1", "20060105", 1, 1), ("1", "20060101", 1, 2), ("2", "20060101", 1, 3), ("1", "20060301", 2, 1), ("2", "20050101", 2, 2)]
    table = spark.createDataFrame([(s, None, d, "1", None, None, rank, line) for s, d, rank, line in rows], SCHEMAS["readings"])
    changes = lambda: spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/status/changes").count()
    counts = []
    # Late, early, repeated and unchanged rows; the last call finds nothing new.
    for part in ("file_rank = 2 and station_id = '1'", "file_rank = 1", "file_rank = 1 or station_id = '1'", "station_id = '2'", None):
        if part:
            table.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/readings.parquet")
        follow_stations(read_stream(spark, scratch, "readings"), f"{scratch}/status").awaitTermination()
        counts.append(changes())
    assert counts == [1, 2, 2, 3, 3]
    found = {r["station_id"]: (r["date_raw"], r["max_date"], r["stale"]) for r in station_statuses(spark, f"{scratch}/status").collect()}
    assert found == {"1": ("20060301", "20060301", False), "2": ("20050101", "20060101", True)}
    assert _rows(station_statuses(spark, f"{scratch}/status").select(*table.columns)) == _rows(last_per_station(table))
    assert station_statuses(spark, f"{scratch}/nothing").count() == 0


def test_numbered_files_follow_each_other(spark, scratch):
    readings = read_table(spark, table_folder("sf0.01"), "readings")
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        delivery.export_numbered(readings, f"{scratch}/series")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    ranges = duckdb.sql(f"select filename, min(seq), max(seq), count(*) from read_parquet('{scratch}/series/*.parquet', filename=true) group by filename order by filename").fetchall()
    assert len(ranges) > 10 and ranges[0][1] == 1
    assert all(last - first + 1 == n for _, first, last, n in ranges)
    assert all(a[2] + 1 == b[1] for a, b in zip(ranges, ranges[1:]))
    assert math.isclose(ranges[-1][2], readings.dropDuplicates(["file_rank", "line_pos"]).count())
