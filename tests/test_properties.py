"""Generated inputs checked against plain-Python versions of the rules.

All station ids, states and readings here are generated for the test.
"""

from __future__ import annotations

import math
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from isotherm.functions import parse_double
from isotherm.plans.monthly import monthly_report

# Double literal grammar as documented for java.lang.Double.valueOf.
_JAVA_FLOAT = re.compile(
    r"[+-]?(NaN|Infinity|((([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
    r"|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+))[fFdD]?)"
)


def java_double(text):
    """Python model of Double.valueOf: None when the text is not a number."""
    if text is None:
        return None
    body = text.strip("".join(chr(c) for c in range(0x21)))
    if not _JAVA_FLOAT.fullmatch(body):
        return None
    if body.lstrip("+-") == "NaN":
        return math.nan
    if body.lstrip("+-") == "Infinity":
        return -math.inf if body.startswith("-") else math.inf
    if body[-1] in "fFdD":
        body = body[:-1]
    if "x" in body or "X" in body:
        return float.fromhex(body)
    return float(body)


number_like = st.text(alphabet="0123456789+-.eExXpPdDfFaNnIiyt \t", max_size=8) | st.sampled_from(
    ["NaN", "-NaN", "Infinity", "+Infinity", "inf", "nan", "0x1p3", "0x.8p1", "1e400", "n/a", "41.2*", "9999.9", ""]
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(number_like, min_size=50, max_size=200))
def test_parse_double_follows_the_grammar(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r.d for r in df.select(parse_double("x").alias("d")).collect()]
    for text, value in zip(texts, got):
        want = java_double(text)
        if want is None or value is None:
            assert want is None and value is None, (text, want, value)
        elif math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want, (text, want, value)


STATION_IDS = ["1", "01", "2", "3", "4"]
station_rows = st.tuples(
    st.sampled_from(STATION_IDS),
    st.sampled_from(["US", "us", "US ", "CA", None]),
    st.sampled_from(["CA", " CA", "NY", "", None]),
)
reading_rows = st.tuples(
    st.sampled_from(STATION_IDS + ["9"]),
    st.sampled_from(["200601", "20060215", "200612", "2006-1", "200613", "20061"]),
    st.sampled_from(["40.0", "-10.5", "0", "n/a", "NaN", None, "9999.9", "1e1"]),
    st.sampled_from(["24", "0", "-24", "0.5", "n/a", None, "1"]),
    st.integers(1, 3),
    st.integers(0, 6),
)


def brute_report(stations, readings, keep):
    """Plain-Python keep-last / keep-all report; raises ValueError for a surviving bad month."""
    if keep == "last":
        last = {}
        for r in readings:
            if r[0] not in last or (r[4], r[5]) > (last[r[0]][4], last[r[0]][5]):
                last[r[0]] = r
        readings = list(last.values())
    sums = {}
    for sid, country, state in stations:
        if country != "US" or not state:
            continue
        for r in readings:
            if r[0] != sid:
                continue
            temp, count = java_double(r[2]), java_double(r[3])
            if temp is None or count is None:
                continue
            key = (state, r[1][4:6])
            total, weight = sums.get(key, (0.0, 0.0))
            sums[key] = (total + temp * count, weight + count)
    out = {}
    for (state, month), (total, weight) in sums.items():
        if month not in {f"{m:02d}" for m in range(1, 13)}:
            raise ValueError(month)
        out[(state, month)] = total / (1.0 if weight == 0 else weight)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(station_rows, max_size=8), st.lists(reading_rows, max_size=25), st.sampled_from(["last", "all"]))
def test_monthly_report_matches_brute_force(spark, stations, readings, keep):
    # Rows with equal positions must be copies, as the tables promise.
    by_pos = {}
    for r in readings:
        by_pos.setdefault((r[4], r[5]), r)
    readings = [by_pos[(r[4], r[5])] for r in readings]
    st_df = spark.createDataFrame(
        [(sid, "99999", "X", c, s, None, None, None) for sid, c, s in stations],
        "station_id string, wban string, station_name string, country string, state string, lat double, lon double, elev_m double",
    )
    rd_df = spark.createDataFrame(
        [(sid, "1", d, t, n, None, fr, lp) for sid, d, t, n, fr, lp in readings],
        "station_id string, wban string, date_raw string, temp_raw string, count_raw string, rest_raw string, file_rank int, line_pos bigint",
    )
    try:
        want = brute_report(stations, readings, keep)
    except ValueError:
        with pytest.raises((PySparkException, Py4JJavaError)):
            monthly_report(st_df, rd_df, keep=keep).collect()
        return
    got = {(r.state, r.month): r.avg_temp for r in monthly_report(st_df, rd_df, keep=keep).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        if math.isnan(v):
            assert math.isnan(got[k]), k
        else:
            assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9), k


def java_split(text, pattern):
    """Python model of Java's String.split(regex): trailing empty strings are removed."""
    parts = re.split(pattern, text)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


line_text = st.text(alphabet="ab1.  \t\r\x0b\x0c,\"", max_size=24)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_text, min_size=30, max_size=120))
def test_tokenising_follows_java_split(spark, lines):
    from isotherm.functions import comma_fields, whitespace_tokens
    from isotherm.sources import reading_line_error

    df = spark.createDataFrame([(t,) for t in lines], "line string")
    rows = df.select(
        whitespace_tokens("line").alias("w"), comma_fields("line").alias("c"), reading_line_error("line").alias("e")
    ).collect()
    for text, row in zip(lines, rows):
        want_w = java_split(text, r"[ \t\n\x0b\f\r]+")
        want_c = java_split(text, ",")
        # An all-separator text gives no field in Java and one empty field here;
        # both are shorter than any layout needs.
        assert row.w == (want_w or [""]), repr(text)
        assert row.c == (want_c or [""]), repr(text)
        want_e = "short" if len(want_w) < 5 else ("short_date" if len(want_w[2]) < 6 else None)
        assert row.e == want_e, repr(text)


catalog_line = st.lists(
    st.sampled_from(['"1"', "2", '"US"', "US", '""', "", "USAF", '"A, B"', "x\ty", '"TX"', "us"]), max_size=7
).map(",".join)


def model_catalog_row(line):
    """Plain-Python catalog rule: None when the line is skipped, else (id, wban, country, state)."""
    key = line.split("\t", 1)[0]
    if "USAF" in key:
        return None
    fields = java_split(key, ",")
    if len(fields) < 5:
        return None
    return tuple(fields[i].replace('"', "") for i in (0, 1, 3, 4))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(catalog_line, min_size=20, max_size=80))
def test_catalog_ingestion_follows_the_rule(spark, lines):
    from isotherm.sources import scan_stations

    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    got = {r.line_no: (r.station_id, r.wban, r.country, r.state) for r in scan_stations(df).collect()}
    want = {i: row for i, line in enumerate(lines) if (row := model_catalog_row(line)) is not None}
    assert got == want
