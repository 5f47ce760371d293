"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k, digits), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return norm(tuple(v), digits)
    return v


def rows_of(values) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in values), key=lambda t: json.dumps(t, default=str))
