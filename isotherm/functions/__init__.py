"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
own functions, so it stays inside whole-stage code generation.
"""

from isotherm.functions.calendar import MONTH_NAMES, MONTH_TEXTS, month_name, month_of, year_of
from isotherm.functions.numbers import is_number, parse_double
from isotherm.functions.text import (
    comma_fields,
    contains_token,
    strip_trailing_whitespace,
    text_before_tab,
    whitespace_tokens,
)

__all__ = [
    "MONTH_NAMES",
    "MONTH_TEXTS",
    "comma_fields",
    "contains_token",
    "is_number",
    "month_name",
    "month_of",
    "parse_double",
    "strip_trailing_whitespace",
    "text_before_tab",
    "whitespace_tokens",
    "year_of",
]
