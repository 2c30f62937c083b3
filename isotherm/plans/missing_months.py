"""Filling the gaps in stations' monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.positions import nearest_by_group, station_positions
from isotherm.plans.station_series import station_months
from isotherm.session import kept


def fill_missing_months(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """For each month that a station has no real reading in, the mean of the nearest station that has one.

    Only months in which some station of known position reported are filled.
    """
    positions = station_positions(stations).withColumnRenamed("station_id", "id")
    reported = kept(station_months(readings).withColumnRenamed("station_id", "id").join(positions.select("id").distinct(), "id", "left_semi"))
    # One short text per month of the calendar.
    months = sorted(r["year_month"] for r in reported.select("year_month").distinct().collect())
    every = positions.select("id").distinct().select("id", F.explode(F.split(F.lit(",".join(months)), ",")).alias("year_month")).where("year_month != ''")
    missing = every.join(reported, ["id", "year_month"], "left_anti")
    nearest = nearest_by_group(missing.join(positions, "id"), reported.select("id", "year_month").join(positions, "id"), "year_month")
    given = reported.select(F.col("id").alias("nearest_id"), "year_month", "avg_temp")
    return nearest.join(given, ["nearest_id", "year_month"]).select(
        F.col("id").alias("station_id"), "year_month", F.col("nearest_id").alias("donor_id"), "distance_km", "avg_temp"
    )
