"""Monthly temperature quantiles kept current from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.catalog import DEFAULT_COUNTRY, filter_stations
from isotherm.operators.join import join_readings
from isotherm.operators.measures import real_readings, with_month
from isotherm.plans.station_reports import checked_month
from isotherm.sources.parted_tables import PartedTables

SUMMARIES = "station_id string, month string, n_rows bigint, temps binary"
# Size of a summary; ranks are then off by about 0.2% of the readings, also after merging.
SKETCH_SIZE = 2000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


class StoredQuantiles:
    """Temperature summaries per readings file, station and month under ``root``.

    Summaries don't know the catalog, so a changed one needs no second pass
    over the readings.  A summary of few readings holds just these.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.tables = PartedTables(spark, root)

    def add(self, readings: DataFrame) -> None:
        """Store summaries of the files in ``readings``; they replace earlier ones of the same files."""
        files = [str(r["file_rank"]) for r in readings.select("file_rank").distinct().collect()]
        groups = with_month(real_readings(readings)).groupBy("station_id", "month", F.col("file_rank").cast("string").alias("part"))
        summaries = groups.agg(F.count("*").alias("n_rows"), F.kll_sketch_agg_double("temp", F.lit(SKETCH_SIZE)).alias("temps"))
        self.tables.replace({"quantiles": (summaries, files)})

    def report(self, stations: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
        """Approximate quantiles per state and month, and the exact number of readings behind them."""
        joined = join_readings(filter_stations(stations, country), self.tables.read("quantiles", SUMMARIES))
        merged = joined.withColumn("month", checked_month()).groupBy("state", "month").agg(
            F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_double("temps", F.lit(SKETCH_SIZE)).alias("temps")
        )
        return merged.select("state", "month", "n_rows", *[F.kll_sketch_get_quantile_double("temps", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
