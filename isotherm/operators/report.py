"""Naming, ordering and rendering of the monthly report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.calendar import month_name


def with_month_name(report: DataFrame) -> DataFrame:
    """Add ``month_name`` after ``month``; a month outside '01'-'12' fails the query."""
    cols = []
    for c in report.columns:
        cols.append(F.col(c))
        if c == "month":
            cols.append(month_name("month").alias("month_name"))
    return report.select(*cols)


def packed_key() -> Column:
    """``state:month``; its byte order is the report's output order."""
    return F.concat(F.col("state"), F.lit(":"), F.col("month"))


def sort_report(report: DataFrame) -> DataFrame:
    """Number report rows from 1 by the bytes of ``state:month``.

    Strings compare as unsigned bytes, so months run in calendar order
    within a state, but 'N_10:01' precedes 'N_1:01'.  The report has one
    row per (state, month) group, at most twelve per state, so the global
    numbering runs in a single task over that small result.
    """
    w = Window.orderBy(packed_key())
    return report.select(F.row_number().over(w).cast("bigint").alias("pos"), *report.columns)


def report_line() -> Column:
    """``<state> <MonthName><TAB><avg_temp>``; the number is Java's ``Double.toString`` text."""
    return F.concat(
        F.col("state"), F.lit(" "), F.col("month_name"), F.lit("\t"), F.col("avg_temp").cast("string")
    )


def report_lines(report: DataFrame) -> DataFrame:
    """The report as numbered text lines, in output order."""
    return sort_report(report).select("pos", report_line().alias("line"))
