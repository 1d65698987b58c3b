"""Helpers to compare a Spark result with a reference result as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def normalize_value(v, float_digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, float_digits)
    if isinstance(v, Decimal):
        return round(float(v), float_digits) if v == v else None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return round(float(v), float_digits)
    if hasattr(v, "item"):
        return normalize_value(v.item(), float_digits)
    return v


def normalize_rows(rows, float_digits: int = 9) -> Counter:
    return Counter(tuple(normalize_value(v, float_digits) for v in row) for row in rows)


def diff_rows(actual, expected, float_digits: int = 9, limit: int = 5) -> str:
    """Empty string when equal as multisets, else a short description of the difference."""
    a, e = normalize_rows(actual, float_digits), normalize_rows(expected, float_digits)
    if a == e:
        return ""
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    return (
        f"{sum(a.values())} rows vs {sum(e.values())} expected; "
        f"unexpected {extra}; missing {missing}"
    )
