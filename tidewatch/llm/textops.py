"""Vectorized text helpers for tasks: words and hashes straight from Arrow text buffers.

All functions work on the UTF-8 bytes of a batch of texts, so a word costs a few array
operations and no Python object. Work is done in blocks of about a megabyte, which keeps the
temporary arrays small however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
SLICE = 8 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

#: Bytes of words separated by white space: everything but space and the bytes 9 to 13.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of letters and digits; any byte of a non-ASCII character counts.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("A") : ord("Z") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP = _powers(_MULTIPLIER, BLOCK + 1)
_DOWN = _powers(_INVERSE, BLOCK + 1)
_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _FOLDED[ord("a") : ord("z") + 1]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return values[at[0] : at[-1]], at - at[0]


def row_slices(offsets: np.ndarray, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes; a longer row stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of ``inside`` bytes, and each row's first word.

    A word never crosses rows. The third array has n + 1 entries: row i owns the words from
    ``first[i]`` to ``first[i + 1]``.
    """
    member = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], member[:-1])) if len(data) else member
    after = np.concatenate((member[1:], [False])) if len(data) else member
    starts = np.flatnonzero(member & (~before | edge[:-1]))
    ends = np.flatnonzero(member & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; ``fold`` ignores the case of A to Z.

    Spans must be in order and must not overlap. Equal bytes give equal hashes wherever they
    stand: a running sum of byte values times powers of an odd number is read at both ends of
    a span and shifted back to position 0.
    """
    table = _FOLDED if fold else _EXACT
    out = np.zeros(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        base = int(starts[k])
        last = int(np.searchsorted(ends, base + BLOCK, "right"))
        if last <= k:  # one span longer than a block
            total, at, factor = 0, base, 1
            while at < ends[k]:
                part = data[at : min(at + BLOCK, int(ends[k]))]
                total = (total + int((table[part] * _UP[: len(part)]).sum(dtype=np.uint64)) * factor) % (1 << 64)
                factor = factor * pow(_MULTIPLIER, len(part), 1 << 64) % (1 << 64)
                at += len(part)
            out[k] = total
            k += 1
            continue
        part = data[base : int(ends[last - 1])]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(table[part] * _UP[: len(part)], out=sums[1:])
        s = starts[k:last] - base
        out[k:last] = (sums[ends[k:last] - base] - sums[s]) * _DOWN[s]
        k = last
    return mix(out + (ends - starts).astype(np.uint64))


def row_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Case-folded hash of every word, and each row's first word (n + 1 entries)."""
    starts, ends, first = spans(data, offsets, inside)
    return hash_spans(data, starts, ends, fold=True), first


def join_words(columns: list[np.ndarray]) -> np.ndarray:
    """Hash of the word sequence that each row of ``columns`` spells."""
    total, factor = np.zeros(len(columns[0]), np.uint64), 1
    for column in columns:
        factor = factor * _MULTIPLIER % (1 << 64)
        total += column * np.uint64(factor)
    return mix(total)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words (fewer words: none)."""
    n = len(words) - size + 1
    return join_words([words[j : j + n] for j in range(size)]) if n > 0 else np.zeros(0, np.uint64)


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts[i]`` copies of i: i itself and the copy's number from 0."""
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return owner, np.arange(len(owner)) - first[owner]
