"""Attaching the catalog's state to readings."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_readings(usable_stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Inner equi-join on the station id text; wban is ignored on both sides.

    Unmatched rows on either side vanish and a station listed twice gives
    two rows, possibly in two states.  No strategy is forced: the optimizer
    and adaptive execution choose broadcast or sort-merge from the sizes
    they measure.
    """
    catalog = usable_stations.select("station_id", "state")
    return catalog.join(readings.drop("wban", "state"), "station_id", "inner")
