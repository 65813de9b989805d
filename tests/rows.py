"""Helpers to compare result rows across engines."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def as_multiset(rows, columns=None, digits: int = 6) -> Counter:
    out = Counter()
    for r in rows:
        values = [r[c] for c in columns] if columns else list(r)
        out[tuple(norm(v, digits) for v in values)] += 1
    return out
