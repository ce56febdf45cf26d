from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tidewatch.llm import hard_negatives
from tidewatch.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, block string"


def brute_force(rows, is_anchor, k=5, percent=80, steps=256):
    """The same rules in plain Python."""
    kept = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(float(np.float32(x)) * steps) for x in vector]
        kept[vec_id] = min(kept.get(vec_id, (label, whole)), (label, whole))
    out = set()
    for a, (label, vector) in kept.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, m) for i, (m, v) in kept.items() if i != a and len(v) == len(vector))
        for p, positive, _ in [r for r in ranked if r[2] == label][:k]:
            fits = [(s, i) for s, i, m in ranked if m != label and percent * -p <= 100 * -s <= 100 * -p]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits[:k], 1)}
    return out


def mined(spark, rows, **options):
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, **options).collect()
    assert len(set(found)) == len(found)
    return {tuple(r) for r in found}


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 20)
    random = np.random.default_rng(1)
    centres = random.normal(size=(3, 11))
    rows = [(i, (centres[i % 3] + random.normal(size=11) * 0.8).tolist(), int(i * 7 % 4), "x", "y") for i in range(200)]
    want = brute_force(rows, lambda i: i % 5 == 0)
    assert mined(spark, rows) == want and len(want) > 300


def test_odd_rows(spark):
    """Nulls, NaN, repeated ids, ties, empty and large vectors, and vectors of another length."""
    rows = [(i, [1.0, float(i % 2)], i % 2, None, None) for i in range(12)]
    rows += [(5, [1.0, 1.0], 1, None, None), (5, [9.0, 9.0], 1, None, None), (20, [], 0, None, None), (21, [], 0, None, None)]
    rows += [(30, [1e6, -1e6], 0, None, None), (31, [1e6, -1e6], 0, None, None), (32, [1e6, -9e5], 1, None, None)]
    rows += [(40, [1.0, 2.0, 3.0], 1, None, None), (None, [1.0, 1.0], 1, None, None), (45, None, 1, None, None)]
    rows += [(50, [1.0, None], 1, None, None), (55, [1.0, math.nan], 1, None, None), (60, [math.inf, 1.0], 0, None, None), (65, [1.0, 1.0], None, None, None)]
    want = brute_force(rows, lambda i: i % 5 == 0)
    assert mined(spark, rows) == want and any(a == 30 for a, *_ in want)


def test_empty_table(spark):
    assert mined(spark, []) == set()
