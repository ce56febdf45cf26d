"""The bucketed ordered scan gives the same answers whatever the bucket size, so a hot key
can be split over many tasks without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tidewatch.operators.ordered import ScanSpec, ordered_scan, plan_buckets
from tidewatch.sources import read_table


def test_scan_columns_against_python(spark):
    rows = [(k, s, v) for k in ("a", "b") for s, v in enumerate([5, 3, 8, 1, 9, 2, 7, 7, 4, 6])]
    rows.append(("a", 3, 1))  # a copy of seq 3 of key "a"
    df = spark.createDataFrame(rows, "k string, seq bigint, v bigint")
    df = df.withColumn("odd", F.when(F.col("v") % 2 == 1, F.col("v")))
    spec = ScanSpec(
        prev={"p": "v"}, next={"n": "v"}, next_present={"x": "odd"}, sum_before={"s": "v"}, max_before={"m": "v"},
        position="pos", distinct_on="seq",
    )
    buckets = plan_buckets(df, "seq", rows_per_bucket=4)
    assert not buckets.single
    got = {(r.k, r.seq): (r.p, r.n, r.s, r.m, r.pos, r.x) for r in ordered_scan(df, ["k"], ["seq"], buckets, spec).collect()}
    vals = [5, 3, 8, 1, 9, 2, 7, 7, 4, 6]
    for k in ("a", "b"):
        for i, v in enumerate(vals):
            want = (
                vals[i - 1] if i else None,
                vals[i + 1] if i + 1 < len(vals) else None,
                sum(vals[:i]),
                max(vals[:i]) if i else None,
                i + 1,
                next((w for w in vals[i + 1 :] if w % 2 == 1), None),
            )
            assert got[(k, i)] == want
    assert len(got) == 20


def test_buckets_follow_the_distribution(spark):
    """Stray values at both ends, and a stretch a hundred times as dense, leave no bucket overfull."""
    busy = spark.range(60_000).selectExpr("1700000000000 + id * 10 as t")
    slow = spark.range(20_000).selectExpr("1700000600000 + id * 1000 as t")
    stray = spark.createDataFrame([(0,), (4 * 10**15,), (-(2**62),)], "t bigint")
    df = busy.union(slow).union(stray)
    buckets = plan_buckets(df, "t", rows_per_bucket=1000)
    sizes = df.groupBy(buckets.expr().alias("b")).agg(F.count("*").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi")).orderBy("b").collect()
    assert max(r.n for r in sizes) <= 2000
    assert all(a.hi < b.lo for a, b in zip(sizes, sizes[1:]))
