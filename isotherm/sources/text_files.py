"""Text files as line tables.

``read_text_lines`` turns an ordered list of text files into the line
table layout the ingestion functions take: ``file_rank``, ``file_name``,
``line_no`` and ``line``.  Text files carry no row index, so ``line_no``
is an ordering key rather than a count: the struct of the split's start
offset and ``monotonically_increasing_id()``, both taken on the scan.
Within one split the id grows line by line, and splits of one file are
ordered by their start offset, so the key orders lines exactly as the
file does, whatever the split size.  Both parts are recomputed
identically when a task is retried.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _one_slash(uri: Column) -> Column:
    """Spark reports local files as ``file:///`` in one place and ``file:/`` in another."""
    return F.regexp_replace(uri, "^file:/+", "file:/")


def _reported_path(spark: SparkSession, path: str) -> str:
    """The one file that ``path`` names, as Spark reports it."""
    files = spark.read.text(path).inputFiles()
    if len(files) != 1 or os.path.basename(unquote(files[0])) != os.path.basename(path.rstrip("/")):
        raise ValueError(f"{path} is not a single file; the files it stands for are not in the list")
    return files[0]


def read_text_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``paths`` in the given order; a file's rank is its 1-based position.

    Each path must name one file (expand folders to a sorted list first); a
    folder or pattern is refused.  All files are read by one scan, which is
    joined to the list of reported paths and ranks.
    """
    if not paths:
        raise ValueError("no text files given")
    listed = [(_reported_path(spark, path), rank) for rank, path in enumerate(paths, start=1)]
    ranks = spark.createDataFrame(listed, "path string, file_rank int").select(_one_slash(F.col("path")).alias("_path"), "file_rank")
    # The line key is taken on the scan, before the join can move rows.
    distinct = {reported: path for (reported, _), path in zip(listed, paths, strict=True)}
    lines = spark.read.text(list(distinct.values())).select(
        _one_slash(F.col("_metadata.file_path")).alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.struct(
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
        ).alias("line_no"),
        F.col("value").alias("line"),
    )
    # One short row per listed file: as small as the list the caller passed in.
    return lines.join(F.broadcast(ranks), "_path").select("file_rank", "file_name", "line_no", "line")
