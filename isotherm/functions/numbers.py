"""Reading measure texts as doubles.

A text is a number when, after trimming characters up to U+0020 on both
sides, it matches the floating-point literal grammar of
``java.lang.Double.valueOf``: an optionally signed decimal with optional
fraction and exponent and an optional ``d``/``f`` suffix, a hexadecimal
floating literal, or ``NaN`` / ``Infinity`` with an optional sign.

Spark's ``try_cast`` parses exactly that grammar but additionally accepts
``inf``, ``nan`` and ``infinity`` in any case.  Those extra forms all give
a non-finite value, so a finite result is accepted as it is, and only a
NaN or infinite result is screened with the grammar.  The common case
costs one cast and no regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"[0-9]+"
_EXP = r"[eE][+-]?" + _DIGITS
_HEX = r"[0-9a-fA-F]"
_DECIMAL = rf"({_DIGITS}\.?[0-9]*|\.{_DIGITS})({_EXP})?"
_HEX_FLOAT = rf"0[xX]({_HEX}+\.?|{_HEX}*\.{_HEX}+)[pP][+-]?{_DIGITS}"

# Whole-text pattern, surrounding control characters and spaces allowed.
NUMBER_PATTERN = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|(" + _DECIMAL + "|" + _HEX_FLOAT + r")[fFdD]?)[\x00-\x20]*\z"
)


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def parse_double(text: Column | str) -> Column:
    """The text as a double, or null when it is not a number."""
    c = F.col(text) if isinstance(text, str) else text
    value = c.try_cast("double")
    return F.when(_finite(value) | c.rlike(NUMBER_PATTERN), value)


def is_number(text: Column | str) -> Column:
    """True when the text reads as a double; false for null."""
    return parse_double(text).isNotNull()
