"""Spark session settings for the report jobs, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and switches a join
# to broadcast once a side is measured small at run time.  Shuffles start
# from many partitions and are coalesced to about 128 MB each, so the same
# settings suit a small sample and a very large delivery; raise
# ``initialPartitionNum`` when one shuffle carries more than about 500 GB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4096",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "isotherm", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Fallback folders of local sessions that have no shared folder configured.
_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``.

    Tables that cut lineage or persist state between runs live under it,
    so every executor and a restarted driver see them.  Only a local-mode
    session without the setting gets a fresh temporary folder (the same
    one for every call in that session), which also becomes its checkpoint
    folder; on a cluster the setting is required.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if path:
        return path
    if not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    app = context.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="isotherm-checkpoints-")
        context.setCheckpointDir(_LOCAL_FALLBACK[app])
    return _LOCAL_FALLBACK[app]


def kept(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and held in the shared folder, partitions as they are; a lost executor changes nothing."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()
