"""Month and year fields of the date text.

Dates are never parsed: the month is the two characters at positions 5-6
and the year the first four, so malformed dates pass through unchanged
until a month has to be named.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first, as the report prints them.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# The only month texts that can be named.
MONTH_TEXTS = tuple(f"{m:02d}" for m in range(1, 13))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(date_raw: Column | str) -> Column:
    """Characters 5-6 of the date text; shorter texts give a shorter month."""
    return F.substring(_col(date_raw), 5, 2)


def year_of(date_raw: Column | str) -> Column:
    """Characters 1-4 of the date text."""
    return F.substring(_col(date_raw), 1, 4)


def month_name(month: Column | str) -> Column:
    """English name of a month text '01'-'12'; any other text fails the query.

    The check is part of the projection, so it only fires for rows that
    reach the output.
    """
    m = _col(month)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(m.isin(*MONTH_TEXTS), F.get(names, m.cast("int") - 1)).otherwise(
        F.raise_error(F.concat(F.lit("month outside 01-12: '"), F.coalesce(m, F.lit("null")), F.lit("'")))
    )
