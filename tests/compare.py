"""Row-multiset comparison with a tolerance for floating values."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalize(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    """Compare two lists of tuples as multisets (floats within tolerance)."""
    a = sorted((tuple(normalize(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(normalize(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"widths differ: {ra} vs {re_}"
        for x, y in zip(ra, re_):
            assert same_value(x, y, rel, abs_tol), f"{ra}\n!=\n{re_}"
