"""Stations on the globe, and the nearest of many."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.session import kept

EARTH_RADIUS_KM = 6371.0
# Edge of the first search cells where stations are sparse, for a globe of radius 1; about 50 km.
SPARSE_CELL = 2.0**-7


def station_positions(stations: DataFrame) -> DataFrame:
    """The distinct valid positions of every station, ``lat`` and ``lon`` in degrees."""
    valid = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return stations.where(valid).select("station_id", (F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon")).distinct()


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great circle distance between two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    square = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def _in_space(rows: DataFrame) -> DataFrame:
    """``rows`` with their place on a globe of radius 1, where no pole or date line gets in the way."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return rows.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _cell(edge: float) -> list[Column]:
    return [F.floor(F.col(c) / edge).alias(f"_{c}") for c in "xyz"]


def first_cell(givers: DataFrame, group: str) -> float:
    """Edge of cells in which a giver has about two others of its group beside it, or fewer."""
    cells = givers.groupBy(group, *_cell(SPARSE_CELL)).agg(F.count("*").cast("double").alias("n"))
    others = cells.agg(F.sum(F.col("n") * (F.col("n") - 1)) / F.sum("n")).first()[0] or 0.0
    # Half the edge leaves a quarter of the surface.
    return SPARSE_CELL / 2 ** math.ceil(math.log2(max(others / 2, 1)) / 2)


def _on_globe(edge: float) -> Column:
    """Whether the surface of the globe passes through a cell; all others are empty."""
    near = lambda c: F.greatest(F.lit(0), F.col(c), -F.col(c) - 1)
    far = lambda c: F.greatest(-F.col(c), F.col(c) + 1)
    square = lambda side: sum((side(c) * side(c) for c in ("_x", "_y", "_z")), F.lit(0)) * edge**2
    return (square(near) <= 1 + 1e-9) & (square(far) >= 1 - 1e-9)


def nearest_by_group(seekers: DataFrame, givers: DataFrame, group: str) -> DataFrame:
    """For each of ``seekers(id, group, lat, lon)`` the nearest of ``givers(id, group, lat, lon)`` in its group.

    Returns ``id``, the group, ``nearest_id`` and ``distance_km``; at equal
    distance the smallest id wins.  Ids may have several positions; the
    closest pair counts.  The search goes by cells of space: what lies within
    a cell's edge is in the seeker's cell or one beside it.  Seekers that find
    nothing so close look again with cells of twice the size, so only lonely
    ones ever look far.  The first cells are the smaller the denser the givers
    are, so a seeker meets about as many of them however many there are.
    """
    left, found = kept(_in_space(seekers)), None
    # Of several givers at one place, only the smallest id can be the nearest.
    givers = kept(_in_space(givers.groupBy(group, "lat", "lon").agg(F.min("id").alias("id"))))
    edge = first_cell(givers, group)
    while not left.isEmpty():
        cell = _cell(edge)
        around = left.select("id", group, "lat", "lon", *cell)
        for c in ("_x", "_y", "_z"):
            around = around.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
        around = around.where(_on_globe(edge))
        there = givers.select(F.col("id").alias("nearest_id"), group, F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), *cell)
        far = distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")).alias("distance_km")
        pairs = around.join(there, [group, "_x", "_y", "_z"]).select("id", group, "nearest_id", far)
        best = pairs.groupBy("id", group).agg(F.min(F.struct("distance_km", "nearest_id")).alias("best"))
        # The straight line through the globe is what must fit into a cell's edge.
        sure = 2 * F.sin(F.col("best.distance_km") / (2 * EARTH_RADIUS_KM)) <= edge * (1 - 1e-9) if edge < 2 else F.lit(True)
        now = kept(best.where(sure).select("id", group, "best.nearest_id", "best.distance_km"))
        found = now if found is None else found.union(now)
        if edge >= 2:
            break
        left, edge = kept(left.join(now, ["id", group], "left_anti")), edge * 2
    return seekers.sparkSession.createDataFrame([], seekers.select("id", group, F.col("id").alias("nearest_id"), F.lit(0.0).alias("distance_km")).schema) if found is None else found
