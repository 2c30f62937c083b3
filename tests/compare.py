"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import math

REL_TOL = 1e-9


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (3, "")
        return (1, value)
    if isinstance(value, bool):
        return (2, int(value))
    if isinstance(value, (int,)):
        return (1, float(value))
    return (2, str(value))


def _norm_row(row):
    return tuple(_key(v) for v in row)


def values_equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected, context: str = "") -> None:
    """Rows as tuples; order is ignored, floats compare within REL_TOL."""
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(r) for r in actual), key=_norm_row)
    e = sorted((tuple(r) for r in expected), key=_norm_row)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"{context}: row widths differ: {ra} vs {re_}"
        assert all(values_equal(x, y) for x, y in zip(ra, re_)), f"{context}: {ra} != {re_}"
