"""Comparison of Spark results with reference rows as multisets of exact values."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return Decimal(repr(v)).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, reference_rows, limit: int = 5) -> str:
    """Empty when both are equal as multisets; otherwise a short description."""
    a, b = as_multiset(spark_rows), as_multiset(reference_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows={sum(a.values())} reference rows={sum(b.values())}\n"
        f"only in spark: {only_a}\nonly in reference: {only_b}"
    )


def same_order(spark_rows, reference_rows) -> bool:
    """True when both hold the same exact values in the same order."""
    return [tuple(_norm(v) for v in r) for r in spark_rows] == [
        tuple(_norm(v) for v in r) for r in reference_rows
    ]
