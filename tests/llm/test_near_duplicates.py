"""Near-duplicate groups against comparing all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from tidewatch.llm import near_duplicates as module
from tidewatch.llm.components import connected_components
from tidewatch.llm.near_duplicates import drop_near_duplicates, near_duplicates


def shingle_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def made_up(seed):
    """Invented texts with copies, near copies at all distances, shared passages and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeÉ") for _ in range(r.randint(1, 6)))
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(12):
        own = [word() for _ in range(r.choice([3, 20, 60, 150]))]
        for _ in range(r.randint(1, 12)):
            copy = list(own)
            for _ in range(r.randint(0, len(own) // 25 + 1)):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(own[:30] + passage))
        texts.append(" ".join(passage + own[: r.randint(0, 12)]).upper().replace("É", "É"))
    texts += [None, "", " \n", "a", "A", "a b", "x " * 5_000, "x " * 4_000, texts[0], texts[0] + "!"]
    r.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("seed, verify", [(1, 50), (2, 50), (3, 1_000_000)])
def test_equals_all_pairs(documents, monkeypatch, seed, verify):
    monkeypatch.setattr(module, "VERIFY", verify)  # the large cost makes prefixes long
    texts = made_up(seed)
    rows = near_duplicates(documents(texts.items())).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain(texts)
    assert len(rows) == len(texts)


def test_one_of_each_group_stays(documents):
    docs = documents([(4, "a b c"), (2, "a B c"), (9, None), (None, "z"), (7, "a b c d e f"), (2, "a b c")])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.where("text is not null").collect()) == [(0, "z"), (2, "a B c"), (2, "a b c"), (7, "a b c d e f")]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(200).selectExpr("(id * 37) % 211 as a", "((id + 1) * 37) % 211 as b")
    rows = connected_components(links).collect()
    assert len(rows) == 201 and len({r.component for r in rows}) == 1
