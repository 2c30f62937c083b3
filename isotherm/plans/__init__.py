"""Composed plans: the monthly report, the yearly job, checks and folder jobs."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement ``<name>.sql`` kept beside the jobs as an independent statement of the result.

    It runs over views named after the tables and is used to test the
    Spark plans against another engine.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
