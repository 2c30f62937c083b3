"""Catalog ids that an unknown station id was probably meant to be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.text import strip_leading_zeros
from isotherm.session import kept

# Ids take little room, their shorter forms many times more, so tasks are cut by number of ids instead of bytes.
IDS_PER_TASK = 50_000


def _with_shorter_forms(ids: DataFrame, parts: int) -> DataFrame:
    """``ids`` with ``form``: the ``bare`` id itself and each way to leave out one character.

    Two ids that are one change apart share exactly one such form, so a join
    by form finds each of these pairs once.
    """
    without = lambda i: F.concat(F.substring(F.col("bare"), F.lit(1), i - 1), F.substring(F.col("bare"), i + 1, F.length("bare")))
    places = F.sequence(F.lit(1), F.greatest(F.length("bare"), F.lit(1)))
    forms = F.array_distinct(F.concat(F.array("bare"), F.transform(places, without)))
    return ids.repartition(parts, "bare").select("*", F.explode(forms).alias("form")).repartition(parts, "form")


def suggest_station_ids(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """For each readings station id that no catalog row carries, the catalog ids at most one character away.

    Leading zeros don't count.  Only the closest suggestions are given, all
    of them if several tie.  ``n_rows`` is how many readings the id has.
    """
    catalog = stations.select(F.col("station_id").alias("suggested_id")).distinct()
    counts = readings.groupBy("station_id").agg(F.count("*").alias("n_rows"))
    unknown = counts.join(catalog, counts["station_id"] == catalog["suggested_id"], "left_anti")
    known = kept(catalog.withColumn("bare", strip_leading_zeros("suggested_id")))
    unknown = kept(unknown.select("station_id", "n_rows", strip_leading_zeros("station_id").alias("bare")))
    parts = (known.count() + unknown.count()) // IDS_PER_TASK + 1
    suggestion = lambda distance: ["station_id", "suggested_id", F.lit(distance).alias("distance"), "n_rows"]
    same = unknown.join(known, "bare").select(*suggestion(0))
    others = _with_shorter_forms(unknown.join(known, "bare", "left_anti"), parts)
    near = others.join(_with_shorter_forms(known, parts).withColumnRenamed("bare", "known"), "form").where(F.levenshtein("bare", "known") == 1)
    return same.union(near.select(*suggestion(1)))
