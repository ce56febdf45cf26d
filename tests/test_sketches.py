"""Frequency moments: exact laws, and sketch estimates within their error bounds."""

from __future__ import annotations

from tests.conftest import duck
from tidewatch.operators import moments
from tidewatch.plans import events


def test_exact_moments_laws(spark, sf001):
    r = events.nested_event_frequency_moments(spark, sf001).collect()[0]
    assert r.f0 <= r.f1 <= r.f2
    assert r.f1 == duck(sf001).execute("SELECT count(DISTINCT seq) FROM nested_events").fetchone()[0]


def test_sketched_moments_within_bounds(spark, sf01):
    got = events.frequency_moments_approx(spark, sf01).collect()[0]
    f0, f1, f2 = duck(sf01).execute(
        "WITH c AS (SELECT id, count(*) AS c FROM (SELECT DISTINCT seq, id FROM sensor_readings) GROUP BY id) "
        "SELECT count(*), sum(c), sum(c * c) FROM c"
    ).fetchone()
    assert got.f1 == f1
    assert abs(got.f0 - f0) / f0 < 0.02
    assert abs(got.f2 - f2) / f2 < 0.10


def test_count_sketch_on_skewed_keys(spark):
    # One key holds a third of the rows, as a hot sensor might.
    rows = [("hot",)] * 30000 + [(f"k{i % 6000}",) for i in range(60000)]
    df = spark.createDataFrame(rows, "id string")
    got = moments.sketched_moments(df, "id").collect()[0]
    exact = 30000**2 + 6000 * 10**2
    assert got.f1 == 90000
    assert abs(got.f0 - 6001) / 6001 < 0.02
    assert abs(got.f2 - exact) / exact < 0.10


def test_distinct_sensors_per_hour_within_bounds(spark, sf01):
    got = {r.hour_start: r.sensors for r in events.distinct_sensors_per_hour_approx(spark, sf01).collect()}
    want = dict(
        duck(sf01).execute(
            "SELECT timestamp - timestamp % 3600000, count(DISTINCT id) FROM sensor_readings GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(want)
    within = sum(abs(got[h] - want[h]) / want[h] <= 0.05 for h in want)
    assert within >= 0.95 * len(want)
