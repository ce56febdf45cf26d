"""Benchmark leaks against a plain search for every window."""

from __future__ import annotations

import random
import re

from tidewatch.llm.decontamination import drop_contaminated, find_leaks

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_leaks(texts, items, window=10):
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            for i in range(max(1, len(v) - window + 1) if v else 0):
                part = v[i : i + window]
                for s in range(len(w) - len(part) + 1):
                    if w[s : s + len(part)] == part:
                        hit |= set(range(s, s + len(part)))
                        found.add(item_id)
        out.append((len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return out


def corpus(seed):
    """Made-up word sequences with item passages, cut passages and odd rows."""
    r = random.Random(seed)
    vocabulary = ["ab", "É", "c3", "dd", "The", "of", "x"]
    sentence = lambda n: r.choice([" ", ", ", "-"]).join(r.choice(vocabulary) for _ in range(n))
    items = [(i, sentence(n)) for i, n in enumerate([3, 10, 14, 25, 1, 40])]
    items += [(6, None), (7, ""), (8, items[2][1]), (None, items[1][1]), (3, items[3][1]), (9, "?!")]
    texts = [sentence(r.randint(0, 60)) for _ in range(30)]
    texts += [f"{sentence(5)} {t.upper()} {sentence(4)} {t}" for _, t in items[:6]]
    texts += [" ".join(words(items[3][1])[:9]), None, "", " . ", items[5][1], items[5][1] * 300]
    return texts, items


def test_equals_plain_search(spark, documents):
    for seed, block in ((1, 1_000_000), (2, 10)):
        texts, items = corpus(seed)
        bench = spark.createDataFrame(items, "item_id bigint, text string")
        rows = find_leaks(documents(texts).withColumnRenamed("lang", "items"), bench, block_words=block).collect()
        got = {r.doc_id: (r.n_words, sum(h.length for h in r.hits), r["items"]) for r in rows}
        assert [got[i] for i in range(len(texts))] == plain_leaks(texts, items)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [r.hits for r in find_leaks(documents(["a b", None]), none).collect()] == [[], []]
    bench = spark.createDataFrame([(1, "one two three")], "item_id bigint, text string")
    assert find_leaks(documents(["a"]).limit(0), bench).count() == 0


def test_contaminated_documents_go(spark, documents):
    bench = spark.createDataFrame([(1, "one two three")], "item_id bigint, text string")
    docs = documents(["so one TWO three.", "one two", None])
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
