"""Month labels and numeric measures of readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.calendar import month_of, year_of
from isotherm.functions.numbers import is_number, parse_double

# The marker that stands for a missing temperature.
MISSING_TEMP = 9999.9


def with_month(readings: DataFrame, date_col: str = "date_raw") -> DataFrame:
    """Add ``month``, characters 5-6 of the date text, unchecked; years pool together."""
    return readings.withColumn("month", month_of(date_col))


def with_year(readings: DataFrame, date_col: str = "date_raw") -> DataFrame:
    """Add ``year``, characters 1-4 of the date text."""
    return readings.withColumn("year", year_of(date_col))


def rejection_reason(temp_raw: Column | str = "temp_raw", count_raw: Column | str = "count_raw") -> Column:
    """'bad_temp' if the temperature is not a number, else 'bad_count' if the count is not, else null."""
    return F.when(~is_number(temp_raw), F.lit("bad_temp")).when(~is_number(count_raw), F.lit("bad_count"))


def with_measures(readings: DataFrame) -> DataFrame:
    """Add ``temp``, ``obs_count`` and ``total_temp`` without dropping rows.

    A measure that is not a number is null, and so is ``total_temp`` then:
    a row counts exactly when ``total_temp`` is not null (the product of two
    doubles is never null, NaN included).
    """
    temp = parse_double("temp_raw")
    count = parse_double("count_raw")
    return readings.select("*", temp.alias("temp"), count.alias("obs_count"), (temp * count).alias("total_temp"))


def cast_measures(readings: DataFrame) -> DataFrame:
    """Add ``temp``, ``obs_count`` and ``total_temp``; keep rows where both measures parse.

    ``9999.9``, zero, negative and fractional counts are ordinary numbers.
    ``total_temp`` turns the record's mean back into a total.
    """
    return with_measures(readings).filter(F.col("total_temp").isNotNull())


def real_readings(readings: DataFrame) -> DataFrame:
    """:func:`cast_measures` without missing-value markers, non-finite measures and counts of zero or less."""
    finite = lambda c: ~F.isnan(c) & (F.abs(c) != float("inf"))
    return cast_measures(readings).where(finite("temp") & finite("obs_count") & (F.col("temp") != MISSING_TEMP) & (F.col("obs_count") > 0))


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Rows whose temperature or count is not a number, with ``reason``; the complement of cast_measures."""
    return readings.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())
