"""Score documents for toxicity with a small convolutional text classifier.

Words are hashed into a fixed table of embeddings. Filters of several widths slide over the
word sequence, each keeps its strongest response (max pooling), and a logistic layer turns the
responses into a score from 0 to 1. Tasks train in NumPy on parts of the labelled documents and
share what they learn; scoring reads every text whole. Only the text decides a score. Languages
differ in how often the classifier errs, so the threshold that rejects a document is calibrated
per language.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.llm.textops import ALPHANUMERIC, row_slices, row_words, text_buffer

#: A task learns from at most about this many documents and words.
PART_WORDS = 12_000_000
PART_DOCUMENTS = 20_000

#: Times that the documents are gone through, and how many of them parts learn apart before they share what they learned.
EPOCHS, EPOCHS_APART = 6, 2

#: Up to this many labels are sent to every task.
SENT_LABELS = 500_000

WIDTHS = (1, 2, 3)
BUCKETS = 1 << 18
DIMENSIONS = 8
FILTERS = 4

#: A document scoring at least this is toxic unless its language has a threshold of its own.
THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    """Trained classifier. It travels as embeddings and filters, a third of the size of the tables they give."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    thresholds: dict[str, float] = field(default_factory=dict)

    @cached_property
    def tables(self) -> list[list[np.ndarray]]:
        """Each bucket's part in the responses: ``tables[w][j]`` for place j of the filters of width w."""
        return [[np.ascontiguousarray(self.embedding @ part) for part in f] for f in self.filters]

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "tables"}

    def logits(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One value per row; row i owns the words from ``first[i]`` to ``first[i + 1]``."""
        pooled = [_pool(_respond(parts, buckets), first, len(parts))[0] for parts in self.tables]
        return np.maximum(np.hstack(pooled) + self.bias, 0) @ self.weights + self.intercept


def _respond(parts: list[np.ndarray], buckets: np.ndarray) -> np.ndarray:
    """Filter responses at every word; a filter reaching past the last word sees nothing there."""
    out = parts[0][buckets]
    for j in range(1, min(len(parts), len(buckets))):
        out[:-j] += parts[j][buckets[j:]]
    return out


def _pool(responses: np.ndarray, first: np.ndarray, width: int, places: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of each filter per row (rows too short: 0) and, if asked for, its place."""
    rows, filters = len(first) - 1, responses.shape[1]
    best, where = np.zeros((rows, filters), np.float32), np.full((rows, filters), -1, np.int64)
    valid = np.flatnonzero(np.diff(first) >= width)
    if not len(valid):
        return best, where
    # Positions whose filter would reach into the next row do not count.
    responses = responses.copy() if width > 1 else responses
    for back in range(1, width):
        ends = first[1:] - back
        responses[ends[ends >= 0]] = -np.inf
    filled = np.flatnonzero(np.diff(first) > 0)
    top = np.maximum.reduceat(responses, first[filled], axis=0)
    keep = np.isin(filled, valid)
    best[valid] = top[keep]
    if not places:
        return best, where
    owner = np.repeat(np.arange(rows), np.diff(first))
    for f in range(filters):
        hit = np.flatnonzero(responses[:, f] == best[owner, f])
        where[owner[hit[::-1]], f] = hit[::-1]
    where[np.diff(first) < width] = -1
    return best, where


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)


def _begin(counts: np.ndarray, rows: np.ndarray, random: np.random.Generator) -> tuple[list[np.ndarray], float]:
    """Weights to start from, with what the steps keep beside them, and the intercept.

    ``counts[label, bucket]`` is the number of documents with a word of the bucket, ``rows[label]`` that of all documents.
    The first embedding dimension starts as the bucket's log odds between the two classes, so
    telling words stand out from the first step on; all other weights start small and random.
    """
    share = (rows[1] + 0.5) / (rows.sum() + 1)
    embedding = random.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    filters = [random.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    bias, weights = np.zeros(len(WIDTHS) * FILTERS, np.float32), np.full(len(WIDTHS) * FILTERS, 0.3, np.float32)
    if rows.min() > 0:
        toxic = rows[1] / rows.sum()
        shares = np.array([1 - toxic, toxic])[:, None]
        rate = (counts + 0.5 * shares) / (shares * rows.sum() + 1)
        support = counts.sum(0) / (counts.sum(0) + 3)
        embedding[:, 0] = support * np.log(rate[1] / rate[0])
        for f in filters:
            f[:, 0, :] = 0.5
    parameters = [embedding, *filters, bias, weights]
    squares = [np.zeros(BUCKETS, np.float32), *[np.zeros_like(p) for p in parameters[1:]]]
    return parameters + squares, float(np.log(share / (1 - share)))


def _count(documents: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Documents by label and bucket."""
    counts = np.zeros((2, BUCKETS))
    for words, label in zip(documents, toxic):
        counts[int(label), np.unique(words)] += 1
    return counts


def _improve(
    state: list[np.ndarray], intercept: float, documents: list[np.ndarray], toxic: np.ndarray, epochs: range, random: np.random.Generator, batch: int = 64
) -> float:
    """Go through the documents once for each of ``epochs``, of :data:`EPOCHS`; changes ``state``, returns the new intercept."""
    parameters, (squares, *moments) = state[: len(state) // 2], state[len(state) // 2 :]
    positive, negative = np.flatnonzero(toxic == 1), np.flatnonzero(toxic == 0)
    if not len(positive) or not len(negative):
        return intercept
    for epoch in epochs:
        rate_now = 0.05 * (1 - epoch / EPOCHS) + 0.002
        order = random.permutation(len(documents))
        for begin in range(0, len(order), batch):
            chosen = order[begin : begin + batch]
            # Some toxic rows join every batch, since few documents are toxic.
            chosen = np.concatenate((chosen, random.choice(positive, max(1, batch // 8)), random.choice(negative, 1)))
            intercept = _step(parameters, moments, squares, intercept, [documents[i] for i in chosen], toxic[chosen], rate_now)
    return intercept


def _model(state: list[np.ndarray], intercept: float) -> ToxicityModel:
    embedding, *filters, bias, weights = state[: len(state) // 2]
    return ToxicityModel(embedding, filters, bias, weights, intercept)


def train(documents: list[np.ndarray], toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Train on word buckets per document and 0/1 labels.

    Without both classes the model scores every text by the share of toxic labels.
    """
    random = np.random.default_rng(seed)
    state, intercept = _begin(_count(documents, toxic), np.bincount(toxic, minlength=2), random)
    return _model(state, _improve(state, intercept, documents, toxic, range(EPOCHS), random))


def _step(parameters, moments, squares, intercept, documents, labels, rate) -> float:
    """One gradient step with per-weight step sizes; returns the new intercept."""
    embedding, *filters, bias, weights = parameters
    first = np.concatenate(([0], np.cumsum([len(d) for d in documents])))
    words = np.concatenate(documents)
    used, local = np.unique(words, return_inverse=True)
    vectors = embedding[used]
    pooled, places = [], []
    for f in filters:
        best, where = _pool(_respond([vectors @ part for part in f], local), first, len(f), places=True)
        pooled.append(best)
        places.append(where)
    inner = np.hstack(pooled) + bias
    active = np.maximum(inner, 0)
    logit = active @ weights + intercept
    error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels).astype(np.float32) / len(labels)
    back = np.outer(error, weights) * (inner > 0)
    gradients = [np.zeros_like(f) for f in filters] + [back.sum(0), active.T @ error + 1e-4 * weights]
    spread = np.zeros_like(vectors)
    for k, (f, where) in enumerate(zip(filters, places)):
        part = back[:, k * FILTERS : (k + 1) * FILTERS]
        for c in range(FILTERS):
            rows = np.flatnonzero((where[:, c] >= 0) & (part[:, c] != 0))
            for j in range(len(f)):
                at = local[where[rows, c] + j]
                gradients[k][j, :, c] += part[rows, c] @ vectors[at]
                np.add.at(spread, at, part[rows, c, None] * f[j, :, c])
    for p, m, g in zip(parameters[1:], moments, gradients):
        m += g * g
        p -= rate * g / (np.sqrt(m) + 1e-6)
    touched = np.flatnonzero(np.any(spread != 0, axis=1))
    squares[used[touched]] += (spread[touched] ** 2).mean(1)
    embedding[used[touched]] -= rate * spread[touched] / (np.sqrt(squares[used[touched]])[:, None] + 1e-6)
    return intercept - rate * float(error.sum())


#: Thresholds to choose from, those nearest to the common one first.
GRID = sorted(np.arange(0.5, 0.951, 0.05).round(2).tolist(), key=lambda t: abs(t - THRESHOLD))


def _tally(scores: np.ndarray, toxic: np.ndarray, langs: list[str | None]) -> dict[str, np.ndarray]:
    """Per language: documents, toxic ones, then for each threshold those it finds and the toxic ones among them."""
    out, names = {}, np.array([x or "" for x in langs], object)
    for lang in sorted(set(names) - {""}):
        own = names == lang
        said = scores[own][:, None] >= np.array(GRID)
        out[lang] = np.concatenate(([own.sum(), toxic[own].sum()], said.sum(0), (said * toxic[own][:, None]).sum(0)))
    return out


def _thresholds(tallies: dict[str, np.ndarray], least: int = 50) -> dict[str, float]:
    out = {}
    for lang, (n, toxic, *found) in tallies.items():
        if n >= least and 0 < toxic < n:
            said, hits = np.array(found[: len(GRID)]), np.array(found[len(GRID) :])
            out[lang] = GRID[int(np.argmax(2 * hits / (toxic + said)))]
    return out


def calibrate(scores: np.ndarray, toxic: np.ndarray, langs: list[str | None], least: int = 50) -> dict[str, float]:
    """Per language, the threshold from 0.5 to 0.95 with the best F1 on the given documents.

    Ties go to the threshold nearest to the common one. Languages with fewer than ``least``
    documents, or without both classes, keep the common threshold.
    """
    return _thresholds(_tally(scores, toxic, langs), least)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word buckets in place of the text in the first column, for a few megabytes of texts at a time."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(0))
        for a, b in row_slices(offsets):
            words, first = row_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], ALPHANUMERIC)
            column = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(_buckets(words)))
            yield pa.RecordBatch.from_arrays([column, *batch.slice(a, b - a).columns[1:]], ["words", *batch.schema.names[1:]])


Part = tuple[list[np.ndarray], np.ndarray, list[str | None]]


def _read_part(batches: Iterator[pa.RecordBatch]) -> tuple[Part, Part]:
    """One task's rows ``words, lang, toxic``: those to learn from, and every fifth to calibrate with."""
    documents, langs, labels = [], [], []
    for batch in batches:
        words = batch.column(0)
        flat, first = words.values.to_numpy(), words.offsets.to_numpy()
        documents += [flat[a:b].copy() for a, b in zip(first, first[1:])]
        langs += batch.column(1).to_pylist()
        labels += batch.column(2).to_pylist()
    toxic, held = np.array(labels, np.int64), np.arange(len(documents)) % 5 == 4
    parts = [([documents[i] for i in np.flatnonzero(own)], toxic[own], [langs[i] for i in np.flatnonzero(own)]) for own in (~held, held)]
    return parts[0], parts[1]


def _tally_part(model: ToxicityModel, held: Part) -> dict[str, np.ndarray]:
    documents, toxic, langs = held
    if not documents:
        return {}
    ends = np.concatenate(([0], np.cumsum([len(d) for d in documents])))
    return _tally(_score(model, np.concatenate(documents).astype(np.int32), ends), toxic, langs)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trained model, pickled, from all rows in one task."""
    (documents, toxic, _), held = _read_part(batches)
    model = train(documents, toxic)
    model.thresholds = _thresholds(_tally_part(model, held))
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])


#: Numbers that all parts give are added up in pieces of this many, by many tasks.
PIECE = 1 << 16


def _combined(parts: DataFrame, numbers: Callable[[Part, int], np.ndarray], mean: bool) -> np.ndarray:
    """The sum of the ``numbers`` of each part or, with ``mean``, for each number the mean of those that are not 0."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learn, _ = _read_part(batches)
        if learn[0]:
            flat = numbers(learn, TaskContext.get().partitionId()).astype(np.float32)
            for i, at in enumerate(range(0, len(flat), PIECE)):
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([flat[at : at + PIECE].tobytes()], pa.binary())], ["piece", "numbers"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = given = 0
        for batch in batches:
            for packed in batch.column("numbers"):
                part = np.frombuffer(packed.as_buffer(), np.float32)
                total, given = total + part.astype(np.float64), given + (part != 0)
        total = total / np.maximum(given, 1) if mean else total
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["piece", "numbers"])

    schema = "piece int, numbers binary"
    rows = parts.mapInArrow(cut, schema).groupBy("piece").applyInArrow(add, schema).collect()
    return np.frombuffer(b"".join(r["numbers"] for r in sorted(rows, key=lambda r: r["piece"])), np.float32)


def _learn_together(parts: DataFrame, seed: int = 7) -> ToxicityModel:
    """Train on parts of the documents side by side.

    All start from the same weights. After every :data:`EPOCHS_APART` epochs, each weight moves by the mean of what the parts that
    changed it have learned.
    """
    context = parts.sparkSession.sparkContext

    def count(part: Part, _: int) -> np.ndarray:
        return np.concatenate([np.bincount(part[1], minlength=2), _count(part[0], part[1]).ravel()])

    counts = _combined(parts, count, mean=False).astype(np.float64)
    state, intercept = _begin(counts[2:].reshape(2, BUCKETS), counts[:2], np.random.default_rng(seed))
    for first in range(0, EPOCHS, EPOCHS_APART):
        sent = context.broadcast((state, intercept))

        def change(part: Part, number: int, first: int = first, sent=sent) -> np.ndarray:
            before, intercept = sent.value
            after = [a.copy() for a in before]
            moved = _improve(after, intercept, part[0], part[1], range(first, min(EPOCHS, first + EPOCHS_APART)), np.random.default_rng((seed, first, number)))
            return np.concatenate([*[(a - b).ravel() for a, b in zip(after, before)], [moved - intercept]])

        change_of = _combined(parts, change, mean=True)
        sent.destroy()
        ends = np.cumsum([a.size for a in state])
        state = [a + d.reshape(a.shape) for a, d in zip(state, np.split(change_of[:-1], ends[:-1]))]
        intercept += float(change_of[-1])
    model = _model(state, intercept)
    sent = context.broadcast(model)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _tally_part(sent.value, _read_part(batches)[1])
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([x.tolist() for x in found.values()], pa.list_(pa.int64()))], ["lang", "found"])

    sums = [F.sum(F.col("found")[i]) for i in range(2 + 2 * len(GRID))]
    rows = parts.mapInArrow(tally, "lang string, found array<bigint>").groupBy("lang").agg(F.array(*sums).alias("found")).collect()
    model.thresholds = _thresholds({r["lang"]: np.array(r["found"]) for r in rows})
    sent.destroy()
    return model


def fit(
    docs: DataFrame, labels: DataFrame, learn: Column | None = None,
    part_documents: int = PART_DOCUMENTS, part_words: int = PART_WORDS,
) -> ToxicityModel:
    """Train on all labelled documents (``labels``: ``doc_id``, ``toxic``), or on those that ``learn`` chooses.

    More than ``part_documents`` documents or about ``part_words`` words are learned from in parts of that size, side by side.
    One in five documents is kept from the weights and calibrates the thresholds. Null labels are left out.
    """
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("_toxic"))
    rows = docs.where(learn) if learn is not None else docs
    count, size = rows.select("doc_id", F.length("text").alias("_size")).join(marked, "doc_id").agg(F.count("*"), F.sum("_size")).first()
    # As long as the labels are few, they are sent to the texts, so that no text moves but theirs.
    marked = F.broadcast(marked) if count <= SENT_LABELS else marked
    chosen = rows.select("doc_id", "text", "lang").join(marked, "doc_id")
    chosen = chosen.select("text", "lang", F.col("_toxic").alias("toxic"), F.col("doc_id").cast("string").alias("id"), F.xxhash64("text").alias("key"))
    hashed = chosen.mapInArrow(_hashed, "words array<int>, lang string, toxic int, id string, key bigint")
    n = max(1, -(-count // part_documents), -(-(size or 0) // (6 * part_words)))
    if n == 1:
        # Tasks learn, so that the driver only ever holds the model.
        ordered = hashed.repartition(1).sortWithinPartitions("id", "key").select("words", "lang", "toxic")
        trained = ordered.mapInArrow(_learn, "model binary").first()
        return pickle.loads(trained["model"]) if trained else train([], np.zeros(0, np.int64))
    dealt = hashed.repartitionById(n, F.pmod(F.xxhash64("id", "key"), F.lit(n)).cast("int")).sortWithinPartitions("id", "key")
    parts = dealt.select("words", "lang", "toxic").persist(StorageLevel.DISK_ONLY)
    try:
        return _learn_together(parts)
    finally:
        parts.unpersist()


def _score(model: ToxicityModel, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.logits(buckets, first).astype(np.float64), -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic`` (score reaches the threshold of the row's ``lang``).

    Null and empty texts score what the classifier gives a text without words. Added columns
    replace any of the same name. Each row is scored on its own, so repeated rows score alike.
    """
    kept = [f for f in docs.schema if f.name not in ("score", "toxic")]
    docs = docs.select([F.col(f"`{f.name}`") for f in kept])
    held, text_at = docs.sparkSession.sparkContext.broadcast(model), [f.name for f in kept].index("text")
    lang_at = next((i for i, f in enumerate(kept) if f.name == "lang"), None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(text_at))
            for a, b in row_slices(offsets):
                words, first = row_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], ALPHANUMERIC)
                scores, rows = _score(held.value, _buckets(words), first), batch.slice(a, b - a)
                langs = rows.column(lang_at).to_pylist() if lang_at is not None else [None] * (b - a)
                limits = np.array([held.value.thresholds.get(x, THRESHOLD) for x in langs])
                added = [pa.array(scores), pa.array(scores >= limits)]
                yield pa.RecordBatch.from_arrays(rows.columns + added, [f.name for f in kept] + ["score", "toxic"])

    return docs.mapInArrow(score, StructType(kept + list(StructType.fromDDL("score double, toxic boolean"))))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that the classifier does not reject, columns unchanged."""
    row = F.struct([F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    scored = score_toxicity(docs.select("text", "lang", row), model)
    return scored.where(~F.col("toxic")).select("_row.*")
