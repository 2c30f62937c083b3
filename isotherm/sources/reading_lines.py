"""Raw readings text: one row per line of a readings file.

Input layout (``reading_lines``): ``file_rank``, ``file_name``, ``line_no``
(any orderable position of the line in its file) and ``line``.  The file
manifest (``reading_files``) says which ranks the yearly job reads.

A data line is split on runs of white space after its trailing white
space is removed; tokens 0-4 are station id, wban, date, temperature and
observation count.  A data line with fewer than five tokens or a date
shorter than six characters is malformed and makes ingestion fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.text import contains_token, whitespace_tokens

# Readings header lines carry this token somewhere (e.g. the column title STN).
HEADER_TOKEN = "STN"

READING_FIELDS = ("station_id", "wban", "date_raw", "temp_raw", "count_raw")


def drop_header_lines(lines: DataFrame, token: str = HEADER_TOKEN, line_col: str = "line") -> DataFrame:
    """Drop every line containing ``token`` anywhere, repeated headers included."""
    return lines.filter(~contains_token(line_col, token))


# Tokens 0-4 are read; the sixth element of a split limited to six parts
# holds the rest of the line.
_SPLIT_LIMIT = len(READING_FIELDS) + 1

# Five tokens or more, the third with six characters or more; equal to no error from reading_line_error.
WELL_FORMED = r"^\S*+\s++\S++\s++\S{6,}+\s++\S++\s++\S"


def reading_line_error(line: Column | str = "line") -> Column:
    """Why a non-header line breaks the layout: 'short', 'short_date', or null when fine."""
    tokens = whitespace_tokens(line, _SPLIT_LIMIT)
    return (
        F.when(F.size(tokens) < 5, F.lit("short"))
        .when(F.length(F.get(tokens, 2)) < 6, F.lit("short_date"))
    )


def reading_line_errors(lines: DataFrame) -> DataFrame:
    """Every data line of every file that would make the yearly job fail."""
    return (
        drop_header_lines(lines)
        .select("file_rank", "file_name", "line_no", "line", reading_line_error("line").alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def reading_file_line_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: lines, header lines, malformed lines, data lines, and whether it is registered.

    Lines are counted per (rank, name) with a hash aggregation, partial on
    the map side, so a file of any size costs one row per map task; the
    tiny result is then reduced to one row per rank.
    """
    is_header = contains_token("line", HEADER_TOKEN)
    is_bad = ~is_header & reading_line_error("line").isNotNull()
    per_name = lines.groupBy("file_rank", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_header).alias("n_header"),
        F.count_if(is_bad).alias("n_malformed"),
    )
    counts = per_name.groupBy("file_rank").agg(
        F.min("file_name").alias("file_name"),
        *[F.sum(c).alias(c) for c in ("n_lines", "n_header", "n_malformed")],
    )
    manifest = files.select("file_rank", "registered")
    return counts.join(manifest, "file_rank", "left").select(
        "file_rank",
        "file_name",
        "registered",
        "n_lines",
        "n_header",
        "n_malformed",
        (F.col("n_lines") - F.col("n_header") - F.col("n_malformed")).alias("n_data"),
    )


def scan_readings(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Registered readings files as five text fields per data line.

    Only ranks whose manifest row is registered are read; header lines
    give no row; a malformed data line fails the query.  ``file_rank`` and
    ``line_no`` are kept so the input order survives.

    The layout check is a filter on every line of a registered file, so it
    runs whatever columns are read afterwards.  It names the manifest
    column, which keeps it behind the join: lines of files that are not
    read are never checked.  The fields cannot be null, so no later test
    for null repeats the split.
    """
    registered = files.filter(F.col("registered")).select("file_rank", F.col("registered").alias("_registered"))
    joined = lines.filter(~contains_token("line", HEADER_TOKEN)).join(registered, "file_rank")
    failure = F.raise_error(
        F.concat(
            F.lit("malformed readings line ("),
            reading_line_error("line"),
            F.lit(") in file rank "),
            F.col("file_rank").cast("string"),
            F.lit(" at line "),
            F.col("line_no").cast("string"),
            F.lit(": "),
            F.col("line"),
        )
    )
    whole = joined.filter(F.when(F.col("_registered") & F.col("line").rlike(WELL_FORMED), True).otherwise(failure))
    tokens = F.when(F.col("_registered"), whitespace_tokens("line", _SPLIT_LIMIT)).alias("_tokens")
    return whole.select(tokens, "file_rank", "line_no").select(
        *[F.coalesce(F.get("_tokens", i), F.lit("")).alias(name) for i, name in enumerate(READING_FIELDS)],
        "file_rank",
        "line_no",
    )
