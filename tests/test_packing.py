"""Packed rows and records come back as they were, in few values."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tidewatch.streaming.packing import pack_records, pack_rows, unpack_records, unpack_rows


def test_rows_come_back_whole(spark):
    """Made-up rows with nulls, NaN, bytes, times and nested values."""
    time = datetime(2026, 3, 2, 7, 1, 2, 345678, tzinfo=timezone.utc)
    rows = [(i % 3, (i, None if i % 4 else "ü\n", [float("nan"), -0.0, None][i % 3], bytes([0, i]), time, (None, str(i)))) for i in range(50)]
    inner = "n: int, s: string, f: float, b: binary, t: timestamp, d: struct<id: int, msg: string>"
    df = spark.createDataFrame(rows, f"key int, row struct<{inner}>").coalesce(1)
    packed = pack_rows(df, ["key"])
    assert packed.count() == 3
    assert_same_rows(unpack_rows(packed, "row", df.select("row.*").schema).collect(), df.select("row.*").collect(), "rows")


@pytest.mark.parametrize("keys", [["id"], ["id", "day"]])
def test_a_key_arrives_in_one_value(spark, keys):
    df = spark.range(0, 9000, 1, 6).selectExpr("string(id % 7) AS id", "int(id % 2) AS day", "id AS seq", "float(id / 4) AS reading")
    record = np.dtype([("seq", "<i8"), ("timestamp", "<i8"), ("reading", "<f4")])
    packed = pack_records(df, keys, record)
    assert packed.count() == df.select(keys).distinct().count()
    schema = "id string, seq bigint, reading float, missing double"
    got = unpack_records(packed.selectExpr("*", "'a' AS outcome"), {"a": record}, schema)
    assert_same_rows(got.collect(), df.selectExpr("id", "seq", "reading", "double(null) AS missing").collect(), "records")
