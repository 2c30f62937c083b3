"""The yearly job from raw text files: a small hand-checked delivery and its edge cases.

All catalog and readings lines below are made up for the test.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from isotherm.__main__ import main
from isotherm.plans.yearly_job import report_from_text_files, write_report

TAB = "\t"

CATALOG = [
    '"USAF","WBAN","NAME","CTRY","STATE"',
    '"100001","11111","ALPHA","US","CA"',
    '"100002","22222","BRAVO","US","CA"',
    '"100003","33333","CHARLIE","US","AK"',
    '"100003","33334","CHARLIE TWO","US","AK"',
    '"100004","44444","DELTA","US","AK"',
    '"100005","55555","ECHO","CA","BC"',
    '"100006","66666","FOXTROT","US",""',
    '"100007","77777","USAF FIELD","US","CO"',
    '"100008","88888","GOLF, EAST","US","TX"',
    '"100009","99999","HOTEL","US","NY"',
    '"100010","10101","INDIA","US","WA"',
    '"100011","11011","JULIET","US","OR"',
    '"100012","12012"',
    "100013,13013,KILO,US,CA,extra",
    '"100014","14014","LIMA' + TAB + 'WEST","US","NV"',
    '"100015","15015","MIKE","us","UT"',
    '"010016","16016","NOVEMBER","US","ID"',
]

FILES = {
    "2006.txt": [
        "STN WBAN DATE TEMP COUNT",
        "100001 11111 20060115   40.0 24",
        "100002 22222 20061231   50.0  8 extra 1.5",
        "100003 33333 20060110  -10.0 10",
        "100010 10101 20060601   60.0 24",
    ],
    "2007.txt": [
        "STN WBAN DATE TEMP COUNT",
        "100004 00000 20070120   20.0 20",
        "STN WBAN DATE TEMP COUNT",
        "100005 55555 20070301   35.0 24",
        "100006 66666 20070301   36.0 24",
        "100007 77777 20070301   37.0 24",
        "100008 88888 20070301   38.0 24",
    ],
    "2008.txt": [
        "STN WBAN DATE TEMP COUNT",
        "100009 99999 20080704   75.0  0",
        "100013 13013 20081105   58.0 24",
        "100013 13013 20080405   61.5 12",
        "100014 14014 20080801   90.0 24",
        "100015 15015 20080801   80.0 24",
        "10016 16016 20080801    70.0 24",
    ],
    "2009.txt": [
        "STN WBAN DATE TEMP COUNT",
        "100001 11111 20091230   60.0 24",
        "100010 10101 20090601    n/a 24",
        "200000 20000 20091301    1.0  1",
    ],
}

EXPECTED_LAST = [
    "AK January\t5.0",
    "CA April\t61.5",
    "CA December\t57.5",
    "NY July\t0.0",
]

EXPECTED_ALL = [
    "AK January\t5.0",
    "CA January\t40.0",
    "CA April\t61.5",
    "CA November\t58.0",
    "CA December\t57.5",
    "NY July\t0.0",
    "WA June\t60.0",
]


def _write(path: str, lines: list[str], ending: str = "\n") -> str:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + ending for line in lines))
    return path


def _delivery(folder: str, files: dict[str, list[str]] | None = None) -> tuple[str, list[str]]:
    catalog = _write(os.path.join(folder, "stations.csv"), CATALOG)
    paths = [_write(os.path.join(folder, name), lines) for name, lines in (files or FILES).items()]
    return catalog, paths


def _report_lines(output: str) -> list[str]:
    parts = glob.glob(os.path.join(output, "part-*"))
    assert len(parts) == 1, parts
    with open(parts[0], encoding="utf-8") as f:
        return f.read().splitlines()


@pytest.mark.parametrize("keep, expected", [("last", EXPECTED_LAST), ("all", EXPECTED_ALL)])
def test_golden_delivery(spark, scratch, keep, expected):
    catalog, paths = _delivery(scratch)
    output = os.path.join(scratch, "out")
    write_report(report_from_text_files(spark, catalog, paths, keep=keep), output)
    assert _report_lines(output) == expected


def test_golden_delivery_with_tiny_splits(spark, scratch):
    """Order recovery must not depend on how files are split into tasks."""
    catalog, paths = _delivery(scratch)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    try:
        rows = report_from_text_files(spark, catalog, paths).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = sorted((r.state, r.month_name, r.avg_temp) for r in rows)
    assert got == sorted([("AK", "January", 5.0), ("CA", "April", 61.5), ("CA", "December", 57.5), ("NY", "July", 0.0)])


def test_existing_output_folder_is_refused(spark, scratch):
    catalog, paths = _delivery(scratch)
    output = os.path.join(scratch, "out")
    os.makedirs(output)
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_report(report_from_text_files(spark, catalog, paths), output)


def test_command_line(spark, scratch):
    catalog, paths = _delivery(scratch)
    output = os.path.join(scratch, "cli-out")
    assert main(["files", "--catalog", catalog, "--readings", *paths, "--output", output]) == 0
    assert _report_lines(output) == EXPECTED_LAST


G = "100001 11111 20060115 40.0 24"

EDGE_CASES = [
    # (name, readings lines, expected rows or None for a failure)
    ("blank line", [G, "", G], None),
    ("four tokens", [G, "100001 11111 20060115 40.0"], None),
    ("four tokens and a space", [G, "100001 11111 20060115 40.0 "], None),
    ("short date", [G, "100001 11111 20061 40.0 24"], None),
    ("leading space", [G, " 100001 11111 20060115 40.0 24"], None),
    ("unknown station short line", [G, "900000 1"], None),
    ("month 13", ["100001 11111 20061315 40.0 24"], None),
    ("month 00", ["100001 11111 20060015 40.0 24"], None),
    ("iso date", ["100001 11111 2006-01-15 40.0 24"], None),
    ("bad month overwritten", ["100001 11111 20061315 40.0 24", G], [("CA", "January", 40.0)]),
    ("bad month and bad number", ["100001 11111 20061315 n/a 24"], []),
    ("weights cancel", [G, "100002 22222 20060115 30.0 -24"], [("CA", "January", 240.0)]),
    ("missing marker", ["100001 11111 20060115 9999.9 24"], [("CA", "January", 9999.9)]),
    ("nan temperature", ["100001 11111 20060115 NaN 24", "100002 22222 20060115 30.0 24"], [("CA", "January", "nan")]),
    ("fractional weight", ["100001 11111 20060115 40.0 0.5"], [("CA", "January", 40.0)]),
    ("negative zero", ["100001 11111 20060115 -40.0 0"], [("CA", "January", 0.0)]),
    ("header only", ["STN x"], []),
    ("data line with header token", [G, "100001 11111 20060215 50.0 24 STN"], [("CA", "January", 40.0)]),
]


@pytest.mark.parametrize("name, lines, expected", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_cases(spark, scratch, name, lines, expected):
    catalog, paths = _delivery(scratch, {"2006.txt": lines})
    report = report_from_text_files(spark, catalog, paths)
    if expected is None:
        with pytest.raises((PySparkException, Py4JJavaError)):
            report.collect()
        return
    got = [(r.state, r.month_name, "nan" if r.avg_temp != r.avg_temp else r.avg_temp) for r in report.collect()]
    assert got == expected
    if expected and expected[0][2] == 0.0:
        assert str(report.collect()[0].avg_temp) == "0.0"


def test_crlf_line_ending(spark, scratch):
    catalog = _write(os.path.join(scratch, "stations.csv"), CATALOG)
    path = _write(os.path.join(scratch, "2006.txt"), [G], ending="\r\n")
    rows = report_from_text_files(spark, catalog, [path]).collect()
    assert [(r.state, r.month_name, r.avg_temp) for r in rows] == [("CA", "January", 40.0)]


@pytest.mark.parametrize(
    "name, lines", [(n, ls) for n, ls, want in EDGE_CASES if want is None], ids=[c[0] for c in EDGE_CASES if c[2] is None]
)
def test_failures_also_fail_when_every_line_counts(spark, scratch, name, lines):
    """Counting every line must not let a number filter drop a malformed line before it is checked."""
    catalog, paths = _delivery(scratch, {"2006.txt": lines})
    with pytest.raises((PySparkException, Py4JJavaError)):
        report_from_text_files(spark, catalog, paths, keep="all").collect()


def test_command_line_over_line_tables(spark, scratch):
    from isotherm.operators.report import report_lines
    from isotherm.plans import jobs
    from tests.conftest import table_folder

    folder = table_folder("sf0.01")
    output = os.path.join(scratch, "tables-out")
    assert main(["tables", "--tables", folder, "--output", output]) == 0
    expected = report_lines(jobs.avg_temp_state_month_files(spark, folder)).orderBy("pos").collect()
    written = _report_lines(output)
    assert len(written) == len(expected) > 0
    for line, row in zip(written, expected):
        head, number = line.split("\t")
        want_head, want_number = row.line.split("\t")
        assert head == want_head
        assert float(number) == pytest.approx(float(want_number), rel=1e-9)


def test_audit_command_writes_every_check(spark, scratch):
    from isotherm.__main__ import AUDIT_CHECKS
    from isotherm.plans import jobs
    from tests.conftest import table_folder

    folder = table_folder("odd")
    output = os.path.join(scratch, "audit")
    assert main(["audit", "--tables", folder, "--output", output]) == 0
    for name in AUDIT_CHECKS:
        written = spark.read.parquet(os.path.join(output, name)).count()
        assert written == getattr(jobs, name)(spark, folder).count(), name
