"""Breaks, outliers and network-wide anomalies in stations' temperature series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.calendar import MONTH_TEXTS
from isotherm.operators.aggregate import measure_sums, weighted_mean
from isotherm.operators.measures import real_readings, with_month
from isotherm.operators.positions import station_positions

# Values this close, relative to their size, count as equal.
SAME = 1e-9
# Breaks: dates a series needs, and the largest value that counts as no deviation.
LEAST_DATES = 24
FLAT = 1e-6
# Outliers: readings a group needs, and how many times the usual spread is too far.
LEAST_READINGS = 10
TOO_FAR = 6
CELL_DEGREES = 5


def station_breaks(readings: DataFrame) -> DataFrame:
    """Each station's most likely break, such as a moved sensor, with its score and shift.

    A station's series is its mean temperature per date, less what is usual
    for it in that calendar month.  A break after k dates scores by how far
    the means before and after it lie from the whole series' mean, measured
    in standard deviations.  Running sums give the scores of all breaks in
    one pass over a series, which has one row per date.
    """
    is_date = F.col("date_raw").rlike(r"^[0-9]{8}\z") & F.try_to_timestamp("date_raw", F.lit("yyyyMMdd")).isNotNull()
    dates = measure_sums(with_month(real_readings(readings.where(is_date))), ["station_id", "month", "date_raw"])
    means = dates.select("station_id", "month", "date_raw", weighted_mean().alias("mean"))
    value = F.col("mean") - F.avg("mean").over(Window.partitionBy("station_id", "month"))
    whole = Window.partitionBy("station_id")
    series = means.select("station_id", "date_raw", value.alias("value")).select(
        "*", F.count("*").over(whole).alias("n_dates"), F.avg("value").over(whole).alias("centre"), F.stddev_samp("value").over(whole).alias("deviation"),
        F.max(F.abs("value")).over(whole).alias("largest"),
    ).where((F.col("n_dates") >= LEAST_DATES) & (F.col("largest") > FLAT))
    before = whole.orderBy("date_raw").rowsBetween(Window.unboundedPreceding, -1)
    after = whole.orderBy("date_raw").rowsBetween(0, Window.unboundedFollowing)
    k, rest = F.count("*").over(before), F.count("*").over(after)
    # Each row is the first date after a break.
    breaks = series.select("*", k.alias("k"), F.avg("value").over(before).alias("mean_before"), rest.alias("rest"), F.sum("value").over(whole).alias("total"), F.sum("value").over(before).alias("sum_before"))
    mean_after = (F.col("total") - F.col("sum_before")) / F.col("rest")
    height = lambda mean: F.pow((mean - F.col("centre")) / F.col("deviation"), 2)
    scored = breaks.where("k > 0").withColumn("mean_after", mean_after)
    scored = scored.withColumn("score", F.col("k") * height(F.col("mean_before")) + F.col("rest") * height(F.col("mean_after")))
    best = scored.withColumn("best", F.max("score").over(whole)).where(F.col("score") >= F.col("best") * (1 - SAME))
    first = best.groupBy("station_id").agg(F.min_by(F.struct("date_raw", "score", "mean_before", "mean_after", "n_dates"), "date_raw").alias("at"))
    return first.select("station_id", F.col("at.date_raw").alias("break_date"), "at.score", (F.col("at.mean_after") - F.col("at.mean_before")).alias("shift"), "at.n_dates")


def temperature_outliers(readings: DataFrame) -> DataFrame:
    """Readings further from their station's usual temperature in that calendar month than six times its usual spread.

    Medians are exact and taken over distinct temperatures with their
    counts, so a station with very many readings is no burden to one task.
    """
    real = with_month(real_readings(readings)).dropDuplicates(["file_rank", "line_pos"])
    rows = real.select("file_rank", "line_pos", "station_id", "month", "date_raw", "temp")
    counts = rows.groupBy("station_id", "month", "temp").agg(F.count("*").alias("n"))
    group = ["station_id", "month"]
    median = lambda c: F.percentile(c, 0.5, F.col("n"))
    usual = counts.groupBy(*group).agg(median("temp").alias("usual"), F.sum("n").alias("readings")).where(F.col("readings") >= LEAST_READINGS)
    apart = F.abs(F.col("temp") - F.col("usual"))
    spread = counts.join(usual, group).select(*group, "usual", apart.alias("apart"), "n").groupBy(*group, "usual").agg(median("apart").alias("spread"))
    too_far = apart > TOO_FAR * F.col("spread") * (1 + SAME)
    return rows.join(spread.where("spread > 0"), group).where(too_far).select("file_rank", "line_pos", "station_id", "date_raw", "temp", "usual", "spread")


def year_month() -> Column:
    """``yyyyMM`` of the date text, or null if it doesn't name a month."""
    text = F.substring("date_raw", 1, 6)
    return F.when(text.rlike("^[0-9]{6}") & F.substring(text, 5, 2).isin(*MONTH_TEXTS), text)


def station_months(readings: DataFrame) -> DataFrame:
    """Each station's mean real temperature per ``year_month``."""
    dated = real_readings(readings).withColumn("year_month", year_month()).where("year_month is not null")
    return measure_sums(dated, ["station_id", "year_month"]).select("station_id", "year_month", weighted_mean().alias("avg_temp"))


def temperature_index(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """How much warmer than usual the network was in each month, every part of the globe weighing by its area.

    Stations are averaged within cells of five by five degrees first, so a
    dense region counts no more than its area.
    """
    usual = Window.partitionBy("station_id", F.substring("year_month", 5, 2))
    months = station_months(readings).select("*", F.avg("avg_temp").over(usual).alias("usual"), F.count("*").over(usual).alias("years")).where("years >= 2")
    edge = lambda c, top, last: F.when(F.col(c) == top, F.lit(last)).otherwise(F.floor(F.col(c) / CELL_DEGREES) * CELL_DEGREES).cast("int")
    cells = station_positions(stations).select("station_id", edge("lat", 90, 90 - CELL_DEGREES).alias("south"), edge("lon", 180, -180).alias("west")).distinct()
    per_cell = months.join(cells, "station_id").groupBy("year_month", "south", "west").agg(F.avg(F.col("avg_temp") - F.col("usual")).alias("anomaly"))
    area = F.cos(F.radians(F.col("south") + CELL_DEGREES / 2))
    return per_cell.groupBy("year_month").agg((F.sum(F.col("anomaly") * area) / F.sum(area)).alias("anomaly"), F.count("*").alias("n_cells"))
