"""The observation-weighted monthly temperature report and its variants.

``monthly_report`` is the yearly job's query over split tables: per state
and calendar month, the observation-weighted mean temperature of the
readings whose station has a usable catalog row.  ``keep="last"`` counts
only each station's last reading in input order, as the yearly job does;
``keep="all"`` counts every reading and gives the true monthly mean.

Plan shape, both modes: the readings are reduced to additive sums per
station and key (after the last-reading dedup in ``keep="last"``, whose
partial group limit ships at most one row per station from each map
task), those sums are joined to the usable catalog rows, and the joined
sums are added up per state and key.  A station listed twice in the catalog therefore
contributes twice, as each listing matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.aggregate import SUM_COLUMNS, counted_groups, measure_sums, rollup_sums, weighted_mean
from isotherm.operators.catalog import DEFAULT_COUNTRY, filter_stations
from isotherm.operators.dedup import last_per_station
from isotherm.operators.join import join_readings
from isotherm.operators.measures import rejection_reason, with_measures, with_month, with_year
from isotherm.operators.report import with_month_name

KEEP_MODES = ("last", "all")

_KEY_BUILDERS = {"month": with_month, "year": with_year}


def _with_keys(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    for k in keys:
        readings = _KEY_BUILDERS[k](readings)
    return readings


LAST_COLUMNS = ("n_last", "weight_last", "total_last")


def sums_with_last(readings: DataFrame, keys: Sequence[str] = ("month",)) -> DataFrame:
    """Per station and key: every-reading sums and the keep-last sums.

    ``n_rows``, ``sum_weight``, ``sum_total`` count every reading whose
    measures parse.  ``n_last``, ``weight_last``, ``total_last`` are the
    same for the station's last reading alone, in the one group that holds
    it (zero and null elsewhere).  Numbers are parsed after the last row is
    chosen, so a station whose last line is not numeric counts nothing for
    keep-last rather than falling back to an earlier line.

    Only hash aggregations over fixed-width buffers touch the readings:
    per station, key and file the sums and the file's greatest line with
    its measures, then per station and key the greatest file's line.  A
    window over each station's few groups then finds the group holding the
    station's last row.  Rows with equal positions are copies, so either
    copy's measures are the same.
    """
    measured = _with_keys(with_measures(readings), keys)
    counted = F.col("total_temp").isNotNull()
    per_file = measured.groupBy("station_id", *keys, "file_rank").agg(
        F.count("total_temp").alias("n_rows"),
        F.sum(F.when(counted, F.col("obs_count"))).alias("sum_weight"),
        F.sum("total_temp").alias("sum_total"),
        F.max("line_pos").alias("line_pos"),
        F.max_by("obs_count", "line_pos").alias("last_weight"),
        F.max_by("total_temp", "line_pos").alias("last_total"),
    )
    groups = per_file.groupBy("station_id", *keys).agg(
        *[F.sum(c).alias(c) for c in SUM_COLUMNS],
        F.struct(
            F.max("file_rank").alias("file_rank"),
            F.max_by("line_pos", "file_rank").alias("line_pos"),
            F.max_by("last_weight", "file_rank").alias("obs_count"),
            F.max_by("last_total", "file_rank").alias("total_temp"),
        ).alias("_last"),
    )
    groups = groups.withColumn("_station_last", F.max("_last").over(Window.partitionBy("station_id")))
    last_counted = (F.col("_last") == F.col("_station_last")) & F.col("_last.total_temp").isNotNull()
    return groups.select(
        "station_id",
        *keys,
        *SUM_COLUMNS,
        last_counted.cast("bigint").alias("n_last"),
        F.when(last_counted, F.col("_last.obs_count")).alias("weight_last"),
        F.when(last_counted, F.col("_last.total_temp")).alias("total_last"),
    )


def station_sums(readings: DataFrame, keys: Sequence[str] = ("month",), keep: str = "all") -> DataFrame:
    """``n_rows``, ``sum_weight``, ``sum_total`` per station and key over readings whose measures parse.

    Numbers are parsed after the dedup, so a station whose last line is
    not numeric counts nothing rather than falling back to an earlier line.
    Groups may have ``n_rows = 0``; :func:`state_sums` drops them at the end.
    """
    if keep not in KEEP_MODES:
        raise ValueError(f"keep must be one of {KEEP_MODES}, not {keep!r}")
    chosen = last_per_station(readings) if keep == "last" else readings
    return measure_sums(with_measures(_with_keys(chosen, keys)), ["station_id", *keys])


def state_sums(
    stations: DataFrame,
    readings: DataFrame,
    keys: Sequence[str] = ("month",),
    keep: str = "all",
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Additive sums per state and key over the joined, parsed rows; keys are not checked."""
    per_station = station_sums(readings, keys, keep)
    joined = join_readings(filter_stations(stations, country), per_station)
    return counted_groups(rollup_sums(joined, ["state", *keys]))


def monthly_report(
    stations: DataFrame,
    readings: DataFrame,
    keep: str = "last",
    country: str = DEFAULT_COUNTRY,
    keys: Sequence[str] = ("month",),
) -> DataFrame:
    """``state``, the keys, ``month_name`` and ``avg_temp``.

    Only groups with a surviving row appear.  A surviving month outside
    '01'-'12' fails the query when the report is computed.
    """
    sums = state_sums(stations, readings, keys, keep, country)
    return with_month_name(sums.select("state", *keys, weighted_mean().alias("avg_temp")))


def state_month_station_counts(
    stations: DataFrame, readings: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Distinct stations and counted readings behind each every-reading (state, month) mean.

    A mean resting on one or two stations says less than one resting on
    dozens.  Counted readings are those whose measures parse; a station
    listed twice in a state counts once among ``n_stations`` but its
    readings count per listing, as they do in the mean.
    """
    per_station = counted_groups(station_sums(readings, ("month",), keep="all"))
    joined = join_readings(filter_stations(stations, country), per_station)
    return joined.groupBy("state", "month").agg(
        F.count_distinct("station_id").alias("n_stations"), F.sum("n_rows").alias("n_rows")
    )


def state_report(
    stations: DataFrame, readings: DataFrame, keep: str = "all", country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Weighted mean per state over all months, with the number of joined rows."""
    sums = state_sums(stations, readings, (), keep, country)
    return sums.select("state", "n_rows", weighted_mean().alias("avg_temp"))


def station_report(readings: DataFrame) -> DataFrame:
    """Weighted mean per station over all its readings, without the catalog."""
    sums = counted_groups(measure_sums(with_measures(readings), ["station_id"]))
    return sums.select("station_id", "n_rows", weighted_mean().alias("avg_temp"))


def last_vs_all_gap(stations: DataFrame, readings: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Keep-last against every-reading means per (state, month) present in either report.

    ``diff = avg_last - avg_all``; null when either side is missing.

    Both reports come from one scan, one join and one roll-up.  Per
    station and month the readings give the every-reading sums and the
    group's last row (its position with its parsed measures).  A window
    over each station's few groups finds the group holding the station's
    last row, whose measures become that group's keep-last sums.  Each
    group row thus carries both sets of sums into the catalog join, and
    summing them per (state, month) yields both means at once.  Keep-last
    rows are a subset of all rows, so a key with keep-last rows always has
    every-reading rows too.
    """
    per_group = sums_with_last(readings, ("month",))
    joined = join_readings(filter_stations(stations, country), per_group)
    sums = counted_groups(
        joined.groupBy("state", "month").agg(
            *[F.sum(c).alias(c) for c in (*SUM_COLUMNS, *LAST_COLUMNS)]
        )
    )
    avg_last = F.when(F.col("n_last") > 0, weighted_mean("total_last", "weight_last"))
    gap = sums.select(
        "state", "month", avg_last.alias("avg_last"), weighted_mean().alias("avg_all")
    ).withColumn("diff", F.col("avg_last") - F.col("avg_all"))
    return with_month_name(gap).select("state", "month", "month_name", "avg_last", "avg_all", "diff")


def joined_last_readings(
    stations: DataFrame, readings: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Each station's last reading paired with every usable catalog row of its id."""
    return join_readings(filter_stations(stations, country), last_per_station(readings))


def rejected_rows(stations: DataFrame, readings: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Joined keep-last pairs dropped because a measure is not a number, with the reason."""
    joined = with_month(joined_last_readings(stations, readings, country))
    return (
        joined.withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select("station_id", "temp_raw", "count_raw", "month", "reason")
    )


__all__ = [
    "KEEP_MODES",
    "LAST_COLUMNS",
    "SUM_COLUMNS",
    "joined_last_readings",
    "last_vs_all_gap",
    "monthly_report",
    "rejected_rows",
    "state_month_station_counts",
    "state_report",
    "state_sums",
    "station_report",
    "station_sums",
    "sums_with_last",
]
