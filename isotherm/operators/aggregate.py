"""Observation-weighted means as additive sums.

A group's weighted mean is ``sum(temp * obs_count) / sum(obs_count)``,
dividing by 1 instead when the weights sum to zero, so all-zero weights
give ``0.0`` and weights that cancel give the plain weighted sum.  NaN
in any row makes its group NaN.

Sums are additive, so they are first built per station and then joined
to the catalog and summed again per report key.  That keeps the join at
one row per station and key instead of one per reading, and the partial
aggregation before the first shuffle collapses a hot station on the map
side.

Rows whose measures do not parse are not filtered out; they add nothing
to the conditional sums and counts, and groups left with no counted row
are dropped after the last aggregation.  With no row filter in the
readings branch, the parsing stays in the projection that feeds the
aggregation, where each text is parsed once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM_COLUMNS = ("n_rows", "sum_weight", "sum_total")


def measure_sums(measured: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``n_rows``, ``sum_weight`` and ``sum_total`` per key over the rows whose measures parsed.

    ``measured`` carries ``obs_count`` and ``total_temp`` with nulls for
    rows that do not count; a group of such rows only gets ``n_rows = 0``.
    """
    counted = F.col("total_temp").isNotNull()
    return measured.groupBy(*keys).agg(
        F.count("total_temp").alias("n_rows"),
        F.sum(F.when(counted, F.col("obs_count"))).alias("sum_weight"),
        F.sum("total_temp").alias("sum_total"),
    )


def counted_groups(sums: DataFrame) -> DataFrame:
    """Groups with at least one counted row."""
    return sums.filter(F.col("n_rows") > 0)


def rollup_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up partial sums to coarser ``keys``."""
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])


def weighted_mean(sum_total: Column | str = "sum_total", sum_weight: Column | str = "sum_weight") -> Column:
    """The weighted mean of a group from its sums, with the zero-weight rule."""
    total = F.col(sum_total) if isinstance(sum_total, str) else sum_total
    weight = F.col(sum_weight) if isinstance(sum_weight, str) else sum_weight
    return total / F.when(weight == 0, F.lit(1.0)).otherwise(weight)
