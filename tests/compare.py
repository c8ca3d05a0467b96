"""Row-set comparison of a Spark result with a DuckDB result, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(value, digits: int):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return _norm(tuple(value), digits)
    return value


def normalise_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_rows, duck_rows, digits: int = 6):
    """Rows only in Spark and rows only in DuckDB (multisets), after rounding floats."""
    a = normalise_rows(spark_rows, digits)
    b = normalise_rows(duck_rows, digits)
    return a - b, b - a
