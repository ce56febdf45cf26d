from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidewatch.llm import quality_rules
from tidewatch.llm.quality_rules import rate_quality
from tidewatch.sources import read_table

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def plain_statistics(text: str | None) -> tuple:
    """The base columns, counted in plain Python."""
    text, word = text or "", re.compile("[^\x20\x09-\x0d]+")
    words = word.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if word.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_base_columns_equal_plain_counts(spark, sf0001, odd):
    for tables in (sf0001, odd):
        docs = read_table(spark, tables, "documents")
        want = Counter((r.doc_id, *plain_statistics(r.text)) for r in docs.collect())
        assert Counter(tuple(r) for r in rate_quality(docs).select("doc_id", *BASE).collect()) == want


def test_odd_texts(spark, documents):
    """Null, empty and blank texts, overlapping repetitions, repeated rows, clashing columns and a very long text."""
    texts = [None, "", " \n\t\x0b ", "a a a a", "a b c a b c", "x\nx\n\n\nx \r\nx", "ü# é* 😀|", "one", "    a", "w " * 300_000]
    docs = documents([*enumerate(texts), (3, texts[3])])
    docs = docs.selectExpr("*", "1 AS words", "2 AS distance", "3 AS start", "4 AS `group`")
    got = rate_quality(docs).select("doc_id", *BASE, "kept").collect()
    want = [(i, *plain_statistics(t)) for i, t in [*enumerate(texts), (3, texts[3])]]
    assert Counter(tuple(r)[:-1] for r in got) == Counter(want)
    assert not any(r.kept for r in got)


def test_empty_table(spark, documents):
    assert rate_quality(documents(["a"]).where("doc_id < 0")).count() == 0


def test_texts_unlike_their_group_are_rejected(spark, monkeypatch):
    """Two made-up groups with different habits: what is usual in one is an outlier in the other, however hot the group."""
    monkeypatch.setattr(quality_rules, "MIN_GROUP", 50)
    draw = random.Random(3)
    plain = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(60, 200)))
    coded = lambda: " ".join(f"<{w}>#" for w in plain().split())
    rows = [(i, plain(), "en", "prose") for i in range(150)] + [(200 + i, coded(), "en", "markup") for i in range(80)]
    rows += [(500, coded(), "en", "prose"), (501, plain(), "en", "markup"), (502, coded(), None, None)]
    rows += [(600 + i, coded(), "en", "prose") for i in range(30)]  # a sixth of the group is junk of one kind
    kept = {r.doc_id: r.kept for r in rate_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert sum(kept[i] for i in range(150)) >= 147 and sum(kept[200 + i] for i in range(80)) >= 78
    assert not kept[500] and not kept[501] and not any(kept[600 + i] for i in range(30))
    assert kept[502]  # alone in its group: fixed limits only


@pytest.mark.parametrize("quality", [0, 1])
def test_agrees_with_labels(spark, sf001, quality):
    """No label is used by the rules; most texts marked as junk go and most others stay."""
    rated = rate_quality(read_table(spark, sf001, "documents")).join(read_table(spark, sf001, "labels").where(f"quality = {quality}"), "doc_id")
    kept, rows = rated.where("kept").count(), rated.where("NOT base_failed").count()
    assert kept >= 0.95 * rows if quality else kept <= 0.1 * rows
