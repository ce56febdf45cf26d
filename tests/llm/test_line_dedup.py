"""Repeated runs of lines against a plain search over all windows of lines."""

from __future__ import annotations

import random

from tidewatch.llm.line_dedup import dedup_lines, drop_repeated_lines


def plain(texts, n=3, words=50):
    seen, out = {}, {}
    for i, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        full = [(k, x.strip(" ")) for k, x in enumerate(lines) if x.strip(" ")]
        gone = set()
        for k in range(len(full)):
            for size in range(1, min(n, len(full) - k) + 1):
                key = tuple(x for _, x in full[k : k + size])
                if size < n and len(" ".join(key).split()) < words:
                    continue
                if key in seen:
                    gone |= set(range(full[k][0], full[k + size - 1][0] + 1))
                seen.setdefault(key, i)
        out[i] = text if not gone else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return out


def test_equals_plain_search(documents):
    r = random.Random(4)
    texts = {i: "\n".join(r.choice(["a", "b ", " c", "d", "", "e" * i]) for _ in range(r.randint(0, 14))) for i in range(60)}
    texts |= {60: None, 61: "", 62: texts[5], 63: "x\ny\nz\n" * 3_000, 64: "one line", 65: "one line"}
    docs = documents(texts.items()).withColumnRenamed("lang", "removed_lines")
    rows = dedup_lines(docs.union(docs.where("doc_id < 5"))).collect()
    assert {r.doc_id: r.text for r in rows} == plain(texts)
    assert len(rows) == len(texts) + 5


def test_long_passages_on_few_lines(documents):
    r = random.Random(5)
    pool = [" ".join([f"{name}\t"] * n) for name, n in (("a", 50), ("b", 49), ("c", 30), ("d", 20), ("e", 19), ("f", 1), ("g", 70))]
    texts = {i: "\n".join(r.choice([*pool, "", f"own {i} {k}"]) for k in range(r.randint(1, 6))) for i in range(80)}
    texts |= {100: f"own 100\n{pool[0]}\nown 100, too", 101: pool[6], 102: pool[1], 103: f"{pool[2]}\n\n{pool[3]}", 104: f"{pool[2]}\n{pool[4]}"}
    found = {r.doc_id: r.text for r in dedup_lines(documents(texts.items())).collect()}
    assert found == plain(texts)
    assert found[100] == "own 100\nown 100, too" and found[101] == "" and found[102] == pool[1]


def test_emptied_documents_go(documents):
    docs = documents(["a\nb\nc", "a\nb\nc", None, "", "x\na\nb\nc"])
    kept = drop_repeated_lines(docs)
    assert kept.schema == docs.schema
    assert sorted((r.doc_id, r.text, r.n_chars) for r in kept.collect()) == [(0, "a\nb\nc", 5), (2, None, None), (3, "", 0), (4, "x", 1)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_columns_of_any_name(documents):
    docs = documents(["a\nb\nc", "x\na\nb\nc"]).withColumnsRenamed({"lang": "_id", "source": "_key"}).selectExpr("*", "1 as gone", "2 as lines", "3 as `a.b`", "4 as row")
    kept = drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r._id, r.gone, r.lines, r["a.b"], r.row) for r in kept.collect()) == [("a\nb\nc", "en", 1, 2, 3, 4), ("x", "en", 1, 2, 3, 4)]


def test_no_python_on_the_executors(documents):
    plan = dedup_lines(documents(["a"]))._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas", "Nested", "Cartesian"))
