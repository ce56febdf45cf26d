"""The language model against counts in plain Python, and its coding round trip."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tidewatch.llm.elias_fano import EliasFano, encode
from tidewatch.llm.language_model import DISCOUNT, END, ORDER, STEPS, _probabilities, score_texts, train
from tidewatch.llm.textops import row_words, text_buffer


#: Most that the probability of one token can be off: each of the stored shares that make it up by half a step.
OFF = 2 ** ((ORDER - 1) / (2 * STEPS))


@pytest.mark.parametrize("bits", [1, 8, 20, 40, 64])
def test_elias_fano_round_trip(bits):
    r = np.random.default_rng(bits)
    values = np.unique(r.integers(0, 2**bits - 1, 5_000, np.uint64, endpoint=True))
    coded = EliasFano(encode(values))
    assert (coded.get(np.arange(len(values))) == values).all()
    first, second = coded.get_pairs(np.arange(len(values) - 1))
    assert (first == values[:-1]).all() and (second == values[1:]).all()
    others = r.integers(0, 2**bits - 1, 5_000, np.uint64, endpoint=True)
    asked = np.concatenate((values, others))
    expected = [int(np.searchsorted(values, x)) if x in set(values.tolist()) else -1 for x in asked.tolist()]
    assert coded.find(asked).tolist() == expected
    assert EliasFano(encode(values[:0])).find(values[:3]).tolist() == [-1] * len(values[:3])


def made_up(n, seed):
    """Invented texts in which the next word depends on the last one."""
    r, out = random.Random(seed), []
    for _ in range(n):
        words = [r.randrange(40)]
        for _ in range(r.randint(0, 60)):
            words.append((words[-1] * 7 + r.choice([1, 1, 1, 2, 5])) % 40 if r.random() < 0.9 else r.randrange(400))
        out.append(" ".join(f"W{w}" for w in words))
    return out


def test_scores(documents):
    texts = made_up(400, 1)
    model = train(documents(texts))
    counts = collections.Counter(w for t in texts for w in [*t.lower().split(), None])
    new = [*made_up(100, 2), None, "", "never seen", "w1 " * 3_000]
    rows = {r.doc_id: r for r in score_texts(documents(new).withColumnRenamed("lang", "score"), model).collect()}
    total, mass = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    assert (model.train_tokens, model.distinct) == (total, len(counts))
    for i, text in enumerate(new):
        tokens = [*(text or "").lower().split(), None]
        assert (rows[i].n_tokens, rows[i].n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[w] + 0.5) / mass) for w in tokens), rel_tol=1e-9)
    # Held-out text is much likelier to a model that knows what follows what.
    assert sum(rows[i].score for i in range(100)) > 0.75 * sum(rows[i].base_score for i in range(100))


def test_probabilities_add_up(documents):
    """After any context, all known tokens and one unknown word share a probability of 1."""
    texts = made_up(300, 3)
    model = train(documents(texts))
    words = sorted({w for t in texts for w in t.lower().split()})
    for context in [*words[:10], *(" ".join(t.split()[3:6]) for t in texts[:20])]:
        asked = [f"{context} {w}".strip() for w in [*words, "unknown"]]
        hashes, first = row_words(*text_buffer(pa.array([*asked, context])))
        tokens, first = np.insert(hashes, first[1:], END), first + np.arange(len(first))
        chance = _probabilities(model, tokens, first)[2]
        # The last text is the context alone: it adds the end token.
        assert 1 / OFF < chance[first[1:-1] - 2].sum() + chance[-1] < OFF


@pytest.mark.parametrize("part_size", [1 << 21, 200, 16])
def test_rare_runs_of_four_words_count(documents, part_size):
    """Scores equal a plain count of all runs of one to four words, those seen once included, but for the
    rounding of stored probabilities; into however many parts the model is cut."""
    texts = [*made_up(60, 5), "a b c d", "x b c e", None]
    grams, after = collections.Counter(), collections.defaultdict(collections.Counter)
    split = lambda text: [None] * 3 + (text or "").lower().split() + [None]
    for text in texts:
        tokens = split(text)
        for i in range(3, len(tokens)):
            grams[tokens[i]] += 1
            for n in (1, 2, 3):
                after[tuple(tokens[i - n : i])][tokens[i]] += 1

    def expected(text):
        tokens, total = split(text), 0.0
        for i in range(3, len(tokens)):
            p = (grams[tokens[i]] + 0.5) / (sum(grams.values()) + 0.5 * (len(grams) + 1))
            for n in (1, 2, 3):
                if seen := after.get(tuple(tokens[i - n : i])):
                    p = (max(seen[tokens[i]] - DISCOUNT, 0) + DISCOUNT * len(seen) * p) / sum(seen.values())
            total += math.log10(p)
        return total

    new = [*texts, *made_up(20, 6), "a b c e", "never a b c d"]
    rows = {r.doc_id: r.score for r in score_texts(documents(new), train(documents(texts), part_size)).collect()}
    length = [len((t or "").split()) + 1 for t in new]
    assert all(abs(rows[i] - expected(t)) < math.log10(OFF) * length[i] for i, t in enumerate(new))
    # Rounding goes both ways: on the whole it hardly shows.
    assert abs(sum(rows[i] - expected(t) for i, t in enumerate(new))) < 0.002 * sum(length)
    assert rows[new.index("a b c d")] > rows[new.index("a b c e")]


def test_empty_training_table(documents):
    model = train(documents(["a"]).limit(0))
    assert [r.n_known for r in score_texts(documents(["a b", None]), model).collect()] == [0, 0]
    assert score_texts(documents(["a"]).limit(0), model).count() == 0
