"""Column expressions: number grammar, tokenising, month fields."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from isotherm.functions import comma_fields, month_name, month_of, parse_double, whitespace_tokens

NUMBERS = {
    "1.5": 1.5,
    "-8": -8.0,
    "+2": 2.0,
    "12.5": 12.5,
    "1.": 1.0,
    ".5": 0.5,
    "1e5": 1e5,
    "1.5E-3": 1.5e-3,
    "1.5d": 1.5,
    "2F": 2.0,
    "0x1p3": 8.0,
    "0X1.8P1": 3.0,
    "NaN": math.nan,
    "-NaN": math.nan,
    "Infinity": math.inf,
    "-Infinity": -math.inf,
    " 4.0 ": 4.0,
    "\t3\r": 3.0,
    "9999.9": 9999.9,
}

NOT_NUMBERS = ["n/a", "41.2*", "", ".", "1e", "nan", "inf", "-inf", "infinity", "INFINITY", "1_0", "0x1", "1.0\u2028", "Infinityd", "e5", None]


def _parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r.d for r in df.select(parse_double("x").alias("d")).collect()]


def test_numbers_parse(spark):
    got = _parse(spark, list(NUMBERS))
    for (text, want), value in zip(NUMBERS.items(), got):
        if math.isnan(want):
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, text


def test_non_numbers_give_null(spark):
    assert _parse(spark, NOT_NUMBERS) == [None] * len(NOT_NUMBERS)


@pytest.mark.parametrize(
    "line, tokens",
    [
        ("a b  c", ["a", "b", "c"]),
        ("a\tb \t c  ", ["a", "b", "c"]),
        (" a b", ["", "a", "b"]),
        ("a b\r", ["a", "b"]),
        ("", [""]),
        ("   ", [""]),
        ("a b c", ["a b", "c"]),
    ],
)
def test_whitespace_tokens(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(whitespace_tokens("line").alias("t")).first().t == tokens


@pytest.mark.parametrize(
    "text, fields",
    [
        ('"a","b",,"c"', ['"a"', '"b"', "", '"c"']),
        ("a,b,,,", ["a", "b"]),
        (",a", ["", "a"]),
        ('a,""', ["a", '""']),
        (",,,", [""]),
    ],
)
def test_comma_fields(spark, text, fields):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(comma_fields("t").alias("f")).first().f == fields


def test_month_of_keeps_short_and_odd_dates(spark):
    dates = ["20061231", "2007-03-15", "20071315", "20061", "2006", "200601"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    assert [r.m for r in df.select(month_of("d").alias("m")).collect()] == ["12", "-0", "13", "1", "", "01"]


def test_month_name_names_and_fails(spark):
    df = spark.createDataFrame([(f"{m:02d}",) for m in range(1, 13)], "m string")
    names = [r.n for r in df.select(month_name("m").alias("n")).collect()]
    assert names[0] == "January" and names[11] == "December" and len(set(names)) == 12
    for bad in ("13", "00", "-0", "1", "+1"):
        with pytest.raises((PySparkException, Py4JJavaError)):
            spark.createDataFrame([(bad,)], "m string").select(month_name("m").alias("n")).collect()
