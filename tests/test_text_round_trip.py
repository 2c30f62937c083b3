"""Raw text files written from the line tables and read back give the same results.

A table line may hold a carriage return before more text; in a text file
that is a line break, so such lines are left out on both sides.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from isotherm.plans.yearly_job import report_from_lines, report_from_text_files
from isotherm.sources import read_text_lines, scan_readings
from tests.compare import assert_same_rows
from tests.conftest import table_folder


# A line break inside the text: CR or LF anywhere but a final CR.
INNER_BREAK = r"(\r.|\n)"


def _lines(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).filter(~F.col("line").rlike(INNER_BREAK))


def _render(spark, folder, out):
    lines = _lines(spark, folder, "reading_lines")
    files = spark.read.parquet(os.path.join(folder, "reading_files.parquet"))
    registered = sorted((r.file_rank, r.file_name) for r in files.filter("registered").collect())
    paths = []
    for rank, name in registered:
        rows = lines.filter(lines.file_rank == rank).orderBy("line_no").select("line").collect()
        path = os.path.join(out, name)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(r.line + "\n" for r in rows))
        paths.append(path)
    catalog = os.path.join(out, "stations.csv")
    rows = _lines(spark, folder, "station_lines").orderBy("line_no").collect()
    with open(catalog, "w", encoding="utf-8", newline="") as f:
        f.write("".join(r.line + "\n" for r in rows))
    return catalog, paths, registered


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_text_files_give_the_table_report(spark, scratch, table_set):
    folder = table_folder(table_set)
    catalog, paths, _ = _render(spark, folder, scratch)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        files = spark.read.parquet(os.path.join(folder, "reading_files.parquet"))
        for keep in ("last", "all"):
            from_text = [tuple(r) for r in report_from_text_files(spark, catalog, paths, keep=keep).collect()]
            tables = report_from_lines(
                _lines(spark, folder, "station_lines"), _lines(spark, folder, "reading_lines"), files, keep=keep
            )
            from_tables = [tuple(r) for r in tables.collect()]
            assert_same_rows(from_text, from_tables, f"{table_set} keep={keep}")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_text_line_order_survives_small_splits(spark, scratch):
    folder = table_folder("sf0.01")
    _, paths, registered = _render(spark, folder, scratch)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        text_lines = read_text_lines(spark, paths)
        assert text_lines.rdd.getNumPartitions() > len(paths)
        got = [(r.file_rank, r.line) for r in text_lines.orderBy("file_rank", "line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    lines = _lines(spark, folder, "reading_lines")
    ranks = [rank for rank, _ in registered]
    want = [
        (r.file_rank, r.line.rstrip("\r"))
        for r in lines.filter(lines.file_rank.isin(ranks)).orderBy("file_rank", "line_no").collect()
    ]
    assert got == want


def test_scan_readings_from_text_matches_table(spark, scratch):
    folder = table_folder("odd")
    _, paths, registered = _render(spark, folder, scratch)
    manifest = spark.createDataFrame([(i + 1, True) for i in range(len(paths))], "file_rank int, registered boolean")
    cols = ["station_id", "wban", "date_raw", "temp_raw", "count_raw"]
    from_text = scan_readings(read_text_lines(spark, paths), manifest).select(*cols).collect()
    files = spark.read.parquet(os.path.join(folder, "reading_files.parquet"))
    from_table = scan_readings(_lines(spark, folder, "reading_lines"), files).select(*cols).collect()
    assert_same_rows([tuple(r) for r in from_text], [tuple(r) for r in from_table], "scan")


def test_same_file_names_in_two_folders_keep_their_ranks(spark, scratch):
    a = os.path.join(scratch, "a")
    b = os.path.join(scratch, "b")
    os.makedirs(a)
    os.makedirs(b)
    for folder, lines in ((a, ["x 1", "x 2"]), (b, ["y 1"])):
        with open(os.path.join(folder, "2006.txt"), "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
    got = [(r.file_rank, r.line) for r in read_text_lines(spark, [os.path.join(b, "2006.txt"), os.path.join(a, "2006.txt")]).orderBy("file_rank", "line_no").collect()]
    assert got == [(1, "y 1"), (2, "x 1"), (2, "x 2")]


def test_a_folder_in_the_file_list_fails_instead_of_losing_lines(spark, scratch):
    folder = os.path.join(scratch, "2006")
    os.makedirs(folder)
    with open(os.path.join(folder, "part1.txt"), "w", encoding="utf-8") as f:
        f.write("x 1\n")
    with pytest.raises(Exception, match="not in the list"):
        read_text_lines(spark, [folder]).collect()


def test_names_that_need_encoding_use_the_checked_scan(spark, scratch):
    folder = os.path.join(scratch, "my dir")
    os.makedirs(folder)
    paths = []
    for name, line in (("20 06%.txt", "a 1"), ("2007+ü.txt", "b 2")):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write(line + "\n")
        paths.append(path)
    got = [(r.file_rank, r.line) for r in read_text_lines(spark, paths).orderBy("file_rank").collect()]
    assert got == [(1, "a 1"), (2, "b 2")]


def test_a_folder_among_repeated_names_fails(spark, scratch):
    a = os.path.join(scratch, "a")
    os.makedirs(os.path.join(a, "sub"))
    for path in (os.path.join(a, "x.txt"), os.path.join(a, "sub", "x.txt"), os.path.join(a, "sub", "y.txt")):
        with open(path, "w", encoding="utf-8") as f:
            f.write("z 1\n")
    with pytest.raises(Exception, match="not a single file"):
        read_text_lines(spark, [os.path.join(a, "x.txt"), os.path.join(a, "sub", "x.txt"), os.path.join(a, "sub")]).collect()


def test_a_folder_holding_a_listed_name_fails(spark, scratch):
    os.makedirs(os.path.join(scratch, "arch"))
    for path in (os.path.join(scratch, "y.txt"), os.path.join(scratch, "arch", "y.txt")):
        with open(path, "w", encoding="utf-8") as f:
            f.write("z 1\n")
    with pytest.raises(Exception, match="not in the list"):
        read_text_lines(spark, [os.path.join(scratch, "y.txt"), os.path.join(scratch, "arch")]).collect()


def test_a_pattern_in_a_folder_part_fails(spark, scratch):
    for sub in ("d1", "d2"):
        os.makedirs(os.path.join(scratch, sub))
        with open(os.path.join(scratch, sub, "x.txt"), "w", encoding="utf-8") as f:
            f.write("z 1\n")
    with pytest.raises(Exception, match="not in the list|not a single file"):
        read_text_lines(spark, [os.path.join(scratch, "d*", "x.txt")]).collect()
