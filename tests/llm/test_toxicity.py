"""The toxicity classifier: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidewatch.llm.toxicity import THRESHOLD, calibrate, drop_toxic, fit, score_toxicity


def made_up(n, seed):
    """Invented texts; those labelled toxic hold one or two of three made-up insults."""
    r = random.Random(seed)
    texts, labels = [], []
    for _ in range(n):
        words = ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 4))) for _ in range(r.randint(5, 80))]
        bad = r.random() < 0.2
        for _ in range(r.randint(1, 2) if bad else 0):
            words.insert(r.randint(0, len(words)), r.choice(["Zork", "zonk,", "ZWURB"]))
        texts.append(" ".join(words))
        labels.append(int(bad))
    return texts, labels


@pytest.fixture(scope="module")
def model(spark, documents):
    texts, labels = made_up(1200, 1)
    marks = spark.createDataFrame([*enumerate(labels), (5, None), (5, labels[5])], "doc_id bigint, toxic int")
    return fit(documents(texts), marks)


def test_held_out_accuracy(model, documents):
    texts, labels = made_up(600, 2)
    rows = {r.doc_id: r for r in score_toxicity(documents(texts), model).collect()}
    said = np.array([rows[i].score >= THRESHOLD for i in range(len(texts))])
    assert (said == np.array(labels)).mean() > 0.97


def test_only_the_text_counts(model, documents):
    texts = ["abc zork", None, "", "zork " * 40_000, "abc zork"]
    rows = {r.doc_id: r for r in score_toxicity(documents(texts).withColumnRenamed("source", "score"), model).collect()}
    assert rows[0].score == rows[4].score > 0.7 and rows[3].toxic
    assert rows[1].score == rows[2].score and 0 <= rows[1].score < 0.7
    kept = drop_toxic(documents(texts), model)
    assert kept.columns == documents(texts).columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_without_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = fit(documents(["a b"]), none)
    assert [0 <= r.score <= 1 for r in score_toxicity(documents(["a b", None]), model).collect()] == [True, True]
    assert score_toxicity(documents(["a"]).limit(0), model).count() == 0


def test_learns_from_all_documents_in_parts(spark, documents):
    """Each made-up insult below stands in one toxic document only; all of them count, however small the parts."""
    texts, labels = made_up(900, 3)
    rare = [f"rare{i} rare{i} plain words here" for i in range(100)]
    marks = spark.createDataFrame([*enumerate(labels + [1] * len(rare))], "doc_id bigint, toxic int")
    model = fit(documents(texts + rare), marks, part_documents=300)
    texts, labels = made_up(600, 4)
    rows = {r.doc_id: r for r in score_toxicity(documents(texts), model).collect()}
    said = np.array([rows[i].score >= THRESHOLD for i in range(len(texts))])
    assert (said == np.array(labels)).mean() > 0.95
    scores = [r.score for r in score_toxicity(documents([f"rare{i}" for i in range(100)] + [f"unknown{i}" for i in range(100)]), model).orderBy("doc_id").collect()]
    assert (np.array(scores[:100]) > np.median(scores[100:])).sum() > 75


def test_thresholds_by_language():
    scores = np.tile([0.2, 0.62, 0.9], 40)
    toxic = np.tile([0, 1, 1], 40)
    assert calibrate(scores, toxic, ["xx"] * 120) == {"xx": 0.6}
    assert calibrate(scores, toxic, ["xx"] * 20 + [None] * 100) == {}
