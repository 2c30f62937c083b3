"""Tokenising of raw readings and catalog lines.

The line layouts follow Java's ``String.split``: a run of separators
splits, a leading separator yields an empty first field, and trailing
empty fields are discarded.  Spark's ``split`` keeps trailing empty
fields, so the trailing separators are removed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
# Other Unicode spaces are ordinary characters.
WHITESPACE = r"[ \t\n\x0B\f\r]"
WHITESPACE_CHARS = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_token(line: Column | str, token: str) -> Column:
    """True when ``token`` occurs anywhere in the text (case-sensitive)."""
    return F.instr(_col(line), token) > 0


def strip_trailing_whitespace(line: Column | str) -> Column:
    """Remove trailing white space characters (a character-set trim, no regex)."""
    return F.rtrim(_col(line), F.lit(WHITESPACE_CHARS))


def strip_leading_zeros(text: Column | str) -> Column:
    """Remove zeros at the start; a text of zeros only becomes empty."""
    return F.ltrim(_col(text), F.lit("0"))


def whitespace_tokens(line: Column | str, limit: int = -1) -> Column:
    """Split on runs of white space the way Java's ``split("\\\\s+")`` does.

    With a positive ``limit`` the split stops after ``limit - 1`` cuts and the
    last element holds the rest of the line, which saves building strings
    for fields nobody reads.
    """
    return F.split(strip_trailing_whitespace(line), WHITESPACE + "+", limit)


def text_before_tab(line: Column | str) -> Column:
    """The text before the first tab, or the whole line when it has none."""
    return F.substring_index(_col(line), "\t", 1)


def comma_fields(text: Column | str) -> Column:
    """Split on every comma without honouring quotes; trailing empty fields go."""
    return F.split(F.regexp_replace(_col(text), r",+\z", ""), ",")
