"""Rows that the tests of the training-data operators share."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts or (text, lang, source) rows."""

    def build(*rows):
        full = [(i, *(row if isinstance(row, tuple) else (row, "en", "web"))) for i, row in enumerate(rows)]
        return spark.createDataFrame([(*row, len(row[1] or "")) for row in full], SCHEMA)

    return build


@pytest.fixture()
def odd_documents(spark):
    """Null, empty, blank, repeated and very long texts, null ids and columns with names that operators use themselves."""
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (4, "one two"), (None, "no id here"), (5, "word " * 60_000), (6, "x" * 200_000)]
    rows = [(i, text, None, None, None, True, 1, "a") for i, text in rows]
    return spark.createDataFrame(rows, SCHEMA + ", kept boolean, line int, pattern string")
