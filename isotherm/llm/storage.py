"""Intermediate results that survive the loss of executors."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from isotherm.session import shared_dir


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the cluster's shared folder, so later steps don't depend on executors.

    Spark deletes shuffle files when the driver's garbage collector finds
    that nothing uses them any more, which may not happen for a whole job of
    many small steps.  So it is asked to look after every step.
    """
    shared_dir(rows.sparkSession)
    # `rows` may live on in the caller; the query made here, which holds the shuffles, does not.
    found = rows.select("*").checkpoint()
    # Python's handles on Spark's objects are freed first, since these live as long as they do.
    gc.collect()
    rows.sparkSession.sparkContext._jvm.System.gc()
    return found
