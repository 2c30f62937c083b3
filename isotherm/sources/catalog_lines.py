"""Raw station catalog text: one row per catalog line.

Input layout (``station_lines``): ``line_no`` and ``line``.  Only the text
before the first tab is used.  It is split on every comma without
honouring quotes, so a quoted comma in a name shifts the later fields.
Fields 0, 1, 3 and 4 are station id, wban, country and state, with every
double quote deleted.  Header lines (containing ``USAF``) and lines with
fewer than five fields are skipped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.text import comma_fields, contains_token, text_before_tab

# Catalog header lines carry this token somewhere (the column title USAF).
CATALOG_HEADER_TOKEN = "USAF"

_FIELD_POSITIONS = (("station_id", 0), ("wban", 1), ("country", 3), ("state", 4))


def station_line_skip_reason(line: Column | str = "line") -> Column:
    """'header', 'short', or null for a line that ingestion keeps."""
    key = text_before_tab(line)
    return (
        F.when(contains_token(key, CATALOG_HEADER_TOKEN), F.lit("header"))
        .when(F.size(comma_fields(key)) < 5, F.lit("short"))
    )


def scan_stations(lines: DataFrame) -> DataFrame:
    """The catalog as the yearly job reads it: one row per surviving line."""
    fields = comma_fields(text_before_tab("line"))
    return lines.filter(station_line_skip_reason("line").isNull()).select(
        "line_no",
        *[F.translate(F.get(fields, i), '"', "").alias(name) for name, i in _FIELD_POSITIONS],
    )


def station_line_skips(lines: DataFrame) -> DataFrame:
    """The catalog lines ingestion drops, with the reason; the complement of scan_stations."""
    return lines.select("line_no", "line", station_line_skip_reason("line").alias("reason")).filter(
        F.col("reason").isNotNull()
    )
