"""Order-free comparison of Spark results with DuckDB or Python results."""

from __future__ import annotations

import collections
import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (tuple, list)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, other_rows, label: str = "") -> None:
    a, b = bag(spark_rows), bag(other_rows)
    only_a, only_b = a - b, b - a
    assert not only_a and not only_b, (
        f"{label}: {sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:3]}; "
        f"{sum(only_b.values())} rows only in the reference, e.g. {list(only_b)[:3]}"
    )
