"""The report's text sink."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report_text(lines: DataFrame, path: str) -> None:
    """Write ``line`` values to one text file under ``path``, in ``pos`` order.

    The output folder must not exist yet; an existing one is refused.  The
    report holds one line per group, so a single writing task is cheap; the
    lines are sorted inside that task rather than relying on the order of an
    earlier shuffle.
    """
    (
        lines.select("pos", "line")
        .repartition(1)
        .sortWithinPartitions("pos")
        .select("line")
        .write.mode("errorifexists")
        .text(path)
    )
