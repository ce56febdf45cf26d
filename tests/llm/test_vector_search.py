"""Exact vector search against comparing every pair."""

from __future__ import annotations

import random

import pytest

from tidewatch.llm import vector_search
from tidewatch.llm.vector_search import LARGE, top_k

SCHEMA = "vec_id bigint, vector array<bigint>, score string"


def plain(vectors, queries, k):
    out = []
    for q, wanted in queries.items():
        scores = [(-sum(a * b for a, b in zip(v, wanted)), i) for i, v in vectors.items() if i != q and len(v) == len(wanted)]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [3, 1000])
def test_equals_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(vector_search, "VECTORS_PER_BLOCK", 40 * size)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", size)
    r = random.Random(size)
    vectors = {i: [r.randint(-900, 900) for _ in range(6)] for i in range(150)}
    vectors |= {i: list(vectors[i - 150]) for i in range(150, 170)}  # ties
    vectors |= {200: [1, 2], 201: [3, 4], 202: [0] * 6, 203: [LARGE] * 6, 204: [], 205: []}
    vectors |= {210: [2**33] * 6, 211: [LARGE + 1] * 6, 212: [-(2**40), *[0] * 5]}  # products beyond 32-bit numbers
    odd = [(300, None), (301, [1, None, 3, 4, 5, 6]), (None, [1] * 6)]
    rows = [(i, v, "x") for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows + rows[:9], SCHEMA).repartition(4)
    queries = {i: v for i, v in vectors.items() if i % 10 == 0}
    got = top_k(table, table.where("vec_id % 10 = 0"), 7).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == plain(vectors, queries, 7)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2], ""), (1, [3, 4], "")], SCHEMA)
    assert [tuple(r) for r in top_k(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 11)]
    assert top_k(table.limit(0), table).count() == 0 == top_k(table, table.limit(0)).count()
