"""Bag comparison of a Spark result with rows from a reference SQL run."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)) if x is not None else "", str(x)) for x in row)


def _close(a, b, rel, abs_tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_bag(actual, expected, rel=1e-9, abs_tol=1e-9, float_cols=None):
    """Rows equal as bags; floats compared with a relative tolerance.

    Rows are sorted on their non-float columns first so float noise does not
    change the pairing.
    """
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not actual:
        return

    def sort_key(r):
        fixed = [x for x in r if not isinstance(x, float)]
        floats = [x for x in r if isinstance(x, float)]
        return (_key(fixed), _key(floats))

    a_sorted = sorted(actual, key=sort_key)
    e_sorted = sorted(expected, key=sort_key)
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e), (a, e)
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(a, e)), f"{a} != {e}"
