"""Comparing collected rows across Spark and DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math


def normalise(value):
    """Make a collected value comparable across Spark and DuckDB."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in records]


def as_multiset(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))
