"""Repeated byte strings against counting every string of the minimum length."""

from __future__ import annotations

import collections
import random

import pytest

from tidewatch.llm import substring_dedup
from tidewatch.llm.substring_dedup import remove_repeats


def plain(texts, n):
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(r[i : i + n] for r in raw for i in range(len(r) - n + 1))
    out = []
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - n + 1):
            if seen[r[i : i + n]] > 1:
                gone[i : i + n] = [True] * n
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(r), sum(gone), spans, bytes(b for b, g in zip(r, gone) if not g)))
    return out


def made_up(seed):
    """Invented texts that share passages just below and above the minimum, with odd rows."""
    r = random.Random(seed)
    prose = lambda n: "".join(r.choice("abcdefg éß\n") for _ in range(n))
    shared = [prose(n) for n in (150, 190, 200, 201, 260, 900)]
    texts = [prose(r.randint(0, 90)) + r.choice(shared)[r.randint(0, 40) :] + prose(r.randint(0, 300)) for _ in range(60)]
    return [*texts, None, "", "x" * 1_500, "ab" * 400, shared[5] * 3, texts[0], "y" * 199, "z" * 200, "w" * 201]


@pytest.mark.parametrize("seed, hot, part", [(1, 12_000, 1 << 20), (2, 3, 1 << 20), (3, 12_000, 300)])
def test_equals_counting_every_string(documents, monkeypatch, seed, hot, part):
    monkeypatch.setattr(substring_dedup, "HOT", hot)
    monkeypatch.setattr(substring_dedup, "PART", part)
    texts = made_up(seed)
    rows = {r.doc_id: r for r in remove_repeats(documents(texts).withColumnsRenamed({"lang": "kept", "source": "_id", "n_chars": "_key"})).collect()}
    assert {"_id", "_key"} <= set(rows[0].asDict())
    got = [(rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) for i in range(len(texts))]
    assert got == plain(texts, 200)


def test_repeated_rows_and_empty_tables(documents):
    docs = documents(["q" * 50 + "".join(chr(97 + i * i % 26) + str(i) for i in range(90)), "short"])
    assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == {0: 0, 1: 0}
    twice = remove_repeats(docs.union(docs)).collect()
    assert len(twice) == 4 and all(r.n_removed == (r.n_bytes if r.doc_id == 0 else 0) for r in twice)
    assert remove_repeats(docs.limit(0)).count() == 0
