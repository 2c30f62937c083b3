"""Numbering the rows of a table too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.session import kept

# monotonically_increasing_id() holds the partition above these bits and the row's place in it below.
_PLACE_BITS = 33


def number_rows(rows: DataFrame, *order: Column | str, name: str = "seq") -> DataFrame:
    """``rows`` sorted by ``order`` over all partitions, with their number from 1 in the first column.

    The rows are dealt to ranges of ``order``, sorted there and kept in the
    session's shared folder, so that a lost executor can't shuffle them
    anew.  A range's first number follows from the row counts of those
    before it; only these counts, one per partition, reach the driver.
    Partitions stay in order: written to files, each holds a range of its
    own.  Rows that ``order`` doesn't tell apart share a range and are
    numbered in any order, so it should leave no ties.
    """
    ranged = kept(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    part = F.spark_partition_id().alias("_part")
    place = F.monotonically_increasing_id().bitwiseAND((1 << _PLACE_BITS) - 1).alias("_place")
    placed = ranged.select("*", part, place)
    first, starts = 1, []
    for row in sorted(placed.groupBy("_part").count().collect()):
        starts.append((row["_part"], first))
        first += row["count"]
    starts = rows.sparkSession.createDataFrame(starts, "_part int, _first long")
    return placed.join(F.broadcast(starts), "_part").select((F.col("_first") + F.col("_place")).alias(name), *rows.columns)
