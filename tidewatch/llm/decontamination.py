"""Find passages of benchmark items in documents: a prefix-filtered containment join.

An item is cut into windows of ``window`` consecutive words; a document that holds every word
of a window in order has leaked it. Since the whole window must be contained, one shingle is
a sufficient prefix: each window is looked up by its rarest shingle alone. A hit fixes where
the window would have to start, so length and position rule out most candidates before the
words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.llm.textops import ALPHANUMERIC, expand, join_words, row_slices, row_words, shingles, text_buffer

WINDOW = 10
SHINGLE = 5

#: Items are matched in blocks of about this many words, so that what a task holds of the
#: benchmark is bounded however large the benchmark is.
BLOCK_WORDS = 1_000_000

MATCH_COLUMNS = "n_words bigint, hits array<struct<start:bigint,length:bigint>>, items array<string>"


@dataclass
class WindowIndex:
    """Distinct item windows, sorted by the prefix shingle that looks them up."""

    words: np.ndarray  # (windows, window) word hashes, 0 beyond a short window's end
    length: np.ndarray
    size: np.ndarray  # words in the window's shingles
    key: np.ndarray  # the prefix shingle
    offset: np.ndarray  # its position in the window
    item_first: np.ndarray  # windows + 1 entries into item_ids
    item_ids: np.ndarray


def _window_table(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct windows as rows of word hashes, and the (window, item) pairs."""
    words, first = row_words(*text_buffer(texts), ALPHANUMERIC)
    counts = np.diff(first)
    owner, start = expand(np.where(counts > 0, np.maximum(counts - window + 1, 1), 0))
    at = first[owner] + start
    rows = np.zeros((len(at), window), np.uint64)
    for j in range(window):
        inside = start + j < counts[owner]
        rows[inside, j] = words[at[inside] + j]
    distinct, number = np.unique(rows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([number.ravel(), owner], 1), axis=0) if len(at) else np.zeros((0, 2), np.int64)
    return distinct, pairs[:, 0], pairs[:, 1]


def _window_shingles(rows: np.ndarray, shingle: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per position in a window: (position, windows that have it, shingle size, shingle)."""
    length = (rows != 0).sum(1)
    size = np.minimum(length, shingle)
    for position in range(rows.shape[1]):
        for k in np.unique(size):
            has = np.flatnonzero((size == k) & (position + k <= length))
            if len(has):
                part = rows[has, position : position + k]
                yield position, has, np.full(len(has), k), join_words(list(part.T))


def _count_shingles(docs: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each wanted shingle occurs in the corpus; the result is as long as ``wanted``."""
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {k: np.zeros(len(v), np.int64) for k, v in held.value.items()}
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for a, b in row_slices(offsets):
                words, first = row_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], ALPHANUMERIC)
                for k, keys in held.value.items():
                    _, which = _lookup(keys, _row_shingles(words, first, k)[0])
                    total[k] += np.bincount(which, minlength=len(keys))
        for k, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), k)), pa.array(seen), pa.array(counts[seen])], ["k", "i", "n"])

    out = {k: np.zeros(len(v), np.int64) for k, v in wanted.items()}
    found = docs.select("text").mapInArrow(count, "k bigint, i bigint, n bigint").groupBy("k", "i").agg(F.sum("n").alias("n"))
    for k, part in found.toPandas().groupby("k"):
        out[int(k)][part["i"].to_numpy()] = part["n"].to_numpy()
    return out


def _lookup(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``values`` that occur in the sorted, distinct ``keys``, and where."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # A bitmap over 16 bits of the hash dismisses most values without a search.
    may = np.zeros(1 << 16, bool)
    may[(keys & np.uint64(0xFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(may[(values & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(keys, values[maybe]), len(keys) - 1)
    equal = keys[at] == values[maybe]
    return maybe[equal], at[equal]


def _row_shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that lie within one row, and the index of their first word."""
    all_of = shingles(words, size)
    inside = np.ones(len(all_of), bool)
    for back in range(1, size):
        ends = first[1:-1] - back
        inside[ends[(ends >= 0) & (ends < len(all_of))]] = False
    at = np.flatnonzero(inside)
    return all_of[at], at


def build_index(docs: DataFrame, ids: list[str | None], texts: pa.Array, window: int, shingle: int) -> WindowIndex:
    """Index item windows by their rarest shingle in ``docs``."""
    rows, window_of, item_of = _window_table(texts, window)
    parts = list(_window_shingles(rows, shingle))
    wanted = {int(k): np.unique(np.concatenate([h[s == k] for _, _, s, h in parts])) for k in {int(s[0]) for _, _, s, _ in parts}}
    counts = _count_shingles(docs, wanted) if wanted else {}
    best = np.full(len(rows), np.iinfo(np.int64).max)
    key, offset = np.zeros(len(rows), np.uint64), np.zeros(len(rows), np.int64)
    for position, has, size, hashes in parts:
        k = int(size[0])
        rarity = counts[k][np.searchsorted(wanted[k], hashes)]
        better = rarity < best[has]
        best[has[better]], key[has[better]], offset[has[better]] = rarity[better], hashes[better], position
    length = (rows != 0).sum(1)
    order = np.argsort(key, kind="stable")
    rank = np.empty(len(rows), np.int64)
    rank[order] = np.arange(len(rows))
    by_window = np.argsort(rank[window_of], kind="stable")
    item_first = np.searchsorted(rank[window_of][by_window], np.arange(len(rows) + 1))
    return WindowIndex(
        rows[order], length[order], np.minimum(length, shingle)[order], key[order], offset[order], item_first,
        np.array(ids, object)[item_of[by_window]],
    )


def match_rows(index: WindowIndex, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list, list]:
    """Per row: number of words, maximal runs of hit words, and the items they come from."""
    words, first = row_words(data, offsets, ALPHANUMERIC)
    n = len(first) - 1
    starts, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k in np.unique(index.size):
        own = np.flatnonzero(index.size == k)
        keys, begin = np.unique(index.key[own], return_index=True)
        values, at = _row_shingles(words, first, int(k))
        found, where = _lookup(keys, values)
        owner, number = expand(np.diff(np.append(begin, len(own)))[where])
        candidate = own[begin[where][owner] + number]
        start = at[found][owner] - index.offset[candidate]
        row = np.searchsorted(first, at[found][owner], "right") - 1
        fits = (start >= first[row]) & (start + index.length[candidate] <= first[row + 1])
        start, candidate = start[fits], candidate[fits]
        for j in range(index.words.shape[1]):
            beyond = j >= index.length[candidate]
            same = beyond | (words[np.minimum(start + j, len(words) - 1)] == index.words[candidate, j])
            start, candidate = start[same], candidate[same]
        starts.append(start)
        which.append(candidate)
    start, candidate = np.concatenate(starts), np.concatenate(which)
    hits, items = [[] for _ in range(n)], [[] for _ in range(n)]
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + index.length[candidate], -1)
    hit = np.cumsum(depth[:-1]) > 0
    edges = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    begins, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    for b, e in zip(begins, stops):  # a run may go on into the next row
        row = int(np.searchsorted(first, b, "right")) - 1
        while b < e:
            stop = min(e, int(first[row + 1]))
            if stop > b:
                hits[row].append({"start": int(b - first[row]), "length": int(stop - b)})
            b, row = stop, row + 1
    rows = np.searchsorted(first, start, "right") - 1
    for row, c in np.unique(np.stack([rows, candidate], 1), axis=0):
        items[row].extend(index.item_ids[index.item_first[c] : index.item_first[c + 1]])
    return np.diff(first), hits, [sorted({x for x in found if x is not None}) for found in items]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Every row of ``docs`` with the benchmark passages found in its ``text``.

    ``benchmark`` has ``item_id`` and ``text``. Added columns (which replace any of the same
    name): ``n_words``, ``hits`` (maximal runs of leaked words as start and length in words)
    and ``items`` (ids, as strings, of items with an occurring window, sorted).

    Words are letters and digits in lower case (A to Z only). An item with fewer words than
    ``window`` is one window; an item without words matches nothing. Null and empty texts have
    no words. Items with equal texts are all reported; an item without an id marks words but is
    not listed. Repeated documents are matched each on its own.

    The benchmark is matched in blocks of about ``block_words`` words, so memory does not
    depend on its size; each block reads the documents twice, to count and to match.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").dropDuplicates()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // (6 * block_words)))
    out = docs.drop("n_words", "hits", "items")
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toPandas()
        index = build_index(docs, [x if isinstance(x, str) else None for x in part["item_id"]], pa.array(part["text"], pa.string()), window, shingle)
        out = _with_matches(out, index, merge=number > 0)
    return out


def _with_matches(docs: DataFrame, index: WindowIndex, merge: bool) -> DataFrame:
    """Add the matches of one block of items, or merge them with those of earlier blocks."""
    held = docs.sparkSession.sparkContext.broadcast(index)
    kept = [f for f in docs.schema if f.name not in ("n_words", "hits", "items")]
    text_at = [f.name for f in docs.schema].index("text")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(text_at))
            for a, b in row_slices(offsets):
                counts, hits, items = match_rows(held.value, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                rows = batch.slice(a, b - a)
                if merge:
                    hits = [_union(x, y) for x, y in zip(hits, rows.column("hits").to_pylist())]
                    items = [sorted({*x, *y}) for x, y in zip(items, rows.column("items").to_pylist())]
                spans = pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
                added = [pa.array(counts, pa.int64()), spans, pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(rows.columns[: len(kept)] + added, [f.name for f in kept] + ["n_words", "hits", "items"])

    schema = StructType(kept + list(StructType.fromDDL(MATCH_COLUMNS)))
    return docs.mapInArrow(match, schema)


def _union(x: list[dict], y: list[dict]) -> list[dict]:
    """Maximal runs covered by either list of runs."""
    out: list[dict] = []
    for run in sorted(x + y, key=lambda r: r["start"]):
        if out and run["start"] <= out[-1]["start"] + out[-1]["length"]:
            out[-1]["length"] = max(out[-1]["length"], run["start"] + run["length"] - out[-1]["start"])
        else:
            out.append(dict(run))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, columns unchanged."""
    found = find_leaks(docs.select("text", F.struct("*").alias("_row")), benchmark)
    return found.where(F.size("hits") == 0).select("_row.*")
