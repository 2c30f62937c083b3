"""Station catalog operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_COUNTRY = "US"


def filter_stations(stations: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Catalog rows the report can use.

    Country must equal ``country`` exactly and state must be neither null
    nor empty.  Nothing is trimmed or case-folded: 'us' and 'US ' fail, a
    state of ' TX' passes as its own state.  Repeated rows are all kept.
    """
    return stations.filter(
        (F.col("country") == F.lit(country)) & F.col("state").isNotNull() & (F.col("state") != F.lit(""))
    )


def duplicate_catalog_stations(stations: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Station ids listed more than once among usable rows.

    Each listing counts again in the report, possibly in another state.
    ``n_states`` counts distinct exact state texts, ``n_wban`` distinct
    non-null wbans.
    """
    return (
        filter_stations(stations, country)
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("state").alias("n_states"),
            F.count_distinct("wban").alias("n_wban"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def stations_without_readings(
    stations: DataFrame, readings: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Usable station ids with no readings row at all, and how many usable rows list them."""
    usable = filter_stations(stations, country).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_catalog_rows")
    )
    reading_ids = readings.select("station_id").distinct()
    return usable.join(reading_ids, "station_id", "left_anti")


def unmatched_reading_stations(
    stations: DataFrame, readings: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Readings station ids that no usable catalog row carries.

    ``n_rows`` counts their readings rows; ``in_catalog`` tells whether any
    catalog row, usable or not, has the id.  Readings are counted per
    station before any join, so a hot station costs one row per map task.
    """
    counts = readings.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows"))
    usable_ids = filter_stations(stations, country).select("station_id").distinct()
    all_ids = stations.select("station_id").distinct().withColumn("in_catalog", F.lit(True))
    return (
        counts.join(usable_ids, "station_id", "left_anti")
        .join(all_ids, "station_id", "left")
        .select("station_id", "n_rows", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))
    )
