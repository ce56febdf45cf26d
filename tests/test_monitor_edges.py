"""Hand-built inputs at the exact boundaries of the monitors and event-time audits."""

from __future__ import annotations

import pytest

from tidewatch.operators import eventtime

READINGS = "seq bigint, id string, reading float, timestamp bigint"


def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def test_lateness_audit_boundary(spark):
    rows = [(1, "a", 1.0, 100000), (2, "a", 1.0, 39000), (3, "a", 1.0, 40000), (4, "a", 1.0, 40001)]
    audited = eventtime.lateness_audit(readings(spark, rows), 60000).orderBy("seq").collect()
    assert [r.is_late for r in audited] == [False, True, True, False]
    assert [r.watermark for r in audited] == [None, 40000, 40000, 40000]


def test_lateness_audit_floor_at_zero(spark):
    rows = [(1, 7, 1000), (2, 7, 500)]
    df = spark.createDataFrame(rows, "seq bigint, id int, timestamp bigint")
    audited = eventtime.lateness_audit(df, 3500, floor_at_zero=True).orderBy("seq").collect()
    assert [r.watermark for r in audited] == [-3500, -2500]


def test_tumbling_window_offsets(spark):
    rows = [(1, "a", 1.0, 999), (2, "a", 2.0, 1000), (3, "a", 3.0, 10999), (4, "a", 4.0, 11000)]
    got = sorted((r.window_start, r.n) for r in eventtime.tumbling_window_stats(readings(spark, rows)).collect())
    assert got == [(-9000, 1), (1000, 2), (11000, 1)]


def _python_rising(rows, duration):
    """The sustained-rise state machine, row by row, per sensor in (timestamp, seq) order."""
    out = []
    by_id = {}
    for seq, id_, reading, ts in sorted(set(rows), key=lambda r: (r[3], r[0])):
        if reading is not None:
            by_id.setdefault(id_, []).append((ts, reading))
    for id_, points in by_id.items():
        previous, deadline = 0.0, None
        for ts, reading in points:
            if deadline is not None and deadline < ts:
                out.append((id_, deadline))
                deadline = None
            comparable = reading == reading and previous == previous
            if previous == 0.0 or (comparable and reading < previous):
                deadline = None
            elif comparable and reading > previous and deadline is None:
                deadline = ts + duration
            previous = reading
        if deadline is not None:
            out.append((id_, deadline))
    return sorted(out)
