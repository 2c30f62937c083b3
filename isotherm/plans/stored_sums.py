"""The every-reading monthly report kept current from stored sums."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.aggregate import counted_groups, measure_sums, rollup_sums, weighted_mean
from isotherm.operators.catalog import DEFAULT_COUNTRY, filter_stations
from isotherm.operators.join import join_readings
from isotherm.operators.measures import with_measures, with_month
from isotherm.operators.report import with_month_name

_SCHEMA = "station_id string, month string, n_rows bigint, sum_weight double, sum_total double, delivery int, file_rank int"


class StoredSums:
    """Sums per readings file, station and month under ``root``.

    Each delivery is written beside the earlier ones, in a folder named by
    its number; a file's sums are those of its latest delivery.  One writer
    at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _stored(self) -> DataFrame:
        try:
            return self.spark.read.schema(_SCHEMA).parquet(self.root)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], _SCHEMA)
            raise

    def add(self, readings: DataFrame) -> None:
        """Store the sums of the files in ``readings``; they replace earlier sums of the same files."""
        # Groups without a counted reading are stored too, so that they replace earlier ones.
        sums = measure_sums(with_measures(with_month(readings)), ["file_rank", "station_id", "month"])
        latest = self._stored().agg(F.max("delivery")).first()[0] or 0
        numbered = sums.withColumn("delivery", F.lit(latest + 1)).hint("rebalance", "file_rank")
        numbered.write.mode("append").partitionBy("delivery", "file_rank").parquet(self.root)

    def current(self) -> DataFrame:
        """Sums of every file's latest delivery."""
        stored = self._stored()
        latest = stored.groupBy("file_rank").agg(F.max("delivery").alias("delivery"))
        return stored.join(latest, ["file_rank", "delivery"], "left_semi")

    def report(self, stations: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
        """The every-reading monthly report from the stored sums and a catalog."""
        per_station = counted_groups(rollup_sums(self.current(), ["station_id", "month"]))
        sums = rollup_sums(join_readings(filter_stations(stations, country), per_station), ["state", "month"])
        return with_month_name(sums.select("state", "month", weighted_mean().alias("avg_temp")))
