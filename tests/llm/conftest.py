"""Helpers for small document tables built by the tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts; ids count from 0 unless (id, text) pairs are given."""

    def build(texts, **extra):
        pairs = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in pairs]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3)

    return build
