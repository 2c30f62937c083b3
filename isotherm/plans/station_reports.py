"""How far single stations and months carry the monthly means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.calendar import MONTH_TEXTS
from isotherm.operators.aggregate import SUM_COLUMNS, counted_groups, measure_sums, rollup_sums, weighted_mean
from isotherm.operators.catalog import DEFAULT_COUNTRY, filter_stations
from isotherm.operators.join import join_readings
from isotherm.operators.measures import cast_measures, real_readings, with_month
from isotherm.plans.monthly import station_sums

# Means this close, relative to their size, count as equal.
SAME_MEAN = 1e-9


def checked_month() -> Column:
    """``month``; a text outside '01'-'12' fails the query."""
    wrong = F.raise_error(F.concat(F.lit("month outside 01-12: '"), F.coalesce("month", F.lit("null")), F.lit("'")))
    return F.when(F.col("month").isin(*MONTH_TEXTS), F.col("month")).otherwise(wrong)


def station_month_coverage(readings: DataFrame) -> DataFrame:
    """Distinct dates with a counted reading per station and calendar month."""
    dates = with_month(cast_measures(readings)).groupBy("station_id", "month", "date_raw").agg(F.lit(1).alias("one"))
    return dates.groupBy("station_id", "month").agg(F.count("one").alias("n_dates"))


def state_warmest_coldest_month(stations: DataFrame, readings: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Each state's warmest and coldest calendar month and the swing between them, from real temperatures only."""
    sums = measure_sums(with_month(real_readings(readings)), ["station_id", "month"])
    joined = join_readings(filter_stations(stations, country), sums).withColumn("month", checked_month())
    means = rollup_sums(joined, ["state", "month"]).select("state", "month", weighted_mean().alias("mean"))
    # A state has a handful of months, so they can travel as one array.
    months = means.groupBy("state").agg(F.array_sort(F.collect_list(F.struct("month", "mean"))).alias("months"), F.max("mean").alias("top"), F.min("mean").alias("low"))
    first = lambda edge: F.get(F.filter("months", lambda m: F.abs(m["mean"] - F.col(edge)) <= SAME_MEAN * F.abs(F.col(edge))), F.lit(0))
    ends = months.select("state", first("top").alias("warm"), first("low").alias("cold"))
    return ends.select(
        "state", F.col("warm.month").alias("warmest_month"), F.col("warm.mean").alias("warmest_avg"),
        F.col("cold.month").alias("coldest_month"), F.col("cold.mean").alias("coldest_avg"), (F.col("warm.mean") - F.col("cold.mean")).alias("swing"),
    )


def station_influence(stations: DataFrame, readings: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Each state's monthly mean, and what it would be without each of its stations.

    The other stations are added up, not subtracted from the whole, so a
    station's NaN or very large values leave no trace in the mean without it.
    """
    joined = join_readings(filter_stations(stations, country), counted_groups(station_sums(readings)))
    own = rollup_sums(joined.withColumn("month", checked_month()), ["state", "month", "station_id"])
    group = Window.partitionBy("state", "month")
    before = group.orderBy("station_id").rowsBetween(Window.unboundedPreceding, -1)
    after = group.orderBy(F.desc("station_id")).rowsBetween(Window.unboundedPreceding, -1)
    part = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0.0))
    others = {c: part(c, before) + part(c, after) for c in SUM_COLUMNS}
    whole = own.select("*", *[F.sum(c).over(group).alias(f"all_{c}") for c in SUM_COLUMNS], *[x.alias(f"other_{c}") for c, x in others.items()])
    without = F.when(F.col("other_n_rows") > 0, weighted_mean("other_sum_total", "other_sum_weight"))
    return whole.select("state", "month", "station_id", "n_rows", weighted_mean("all_sum_total", "all_sum_weight").alias("avg_temp"), without.alias("avg_without"))
