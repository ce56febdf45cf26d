"""Elias-Fano coding of sorted 64-bit numbers, searched in batches without decoding.

A number's low bytes are stored as they are; its high part is written in unary, so that the n-th one in
a bit sequence tells the high part of the n-th number. Arrays may be memory-mapped.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MASKS = {s: np.uint64((1 << s) - 1) for s in (32, 16, 8, 4, 2, 1)}


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays that stand for sorted, distinct or repeated, unsigned numbers."""
    n = len(values)
    base = values[0] if n else np.uint64(0)
    rest = values - base
    last = int(rest[-1]) if n else 0
    width = min(7, -(-max(0, ((last + 1) // max(n, 1)).bit_length() - 1) // 8))
    high = (rest >> np.uint64(8 * width)).astype(np.int64)
    bits = np.zeros(-(-(n + (int(high[-1]) if n else 0) + 2) // 64) * 64, np.uint8)
    bits[high + np.arange(n)] = 1
    words = np.packbits(bits, bitorder="little").view("<u8")
    ones = np.cumsum(np.bitwise_count(words), dtype=np.int64)
    lows = rest.astype("<u8").view(np.uint8).reshape(n, 8)[:, :width]
    return {"head": np.array([base, values[-1] if n else 0, n], np.uint64), "lows": np.ascontiguousarray(lows), "bits": words, "ones": ones - np.bitwise_count(words)}


def bisect(value_at: Callable[[np.ndarray], np.ndarray], low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in its own range [low, high) of increasing values, or -1."""
    out = np.full(len(low), -1, np.int64)
    inside = np.flatnonzero(low < high)
    low, high, wanted = low[inside], high[inside], wanted[inside]
    active = np.flatnonzero(high - low > 1)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        beyond = value_at(middle) > wanted[active]
        high[active[beyond]] = middle[beyond]
        low[active[~beyond]] = middle[~beyond]
        active = active[high[active] - low[active] > 1]
    hit = np.flatnonzero(value_at(low) == wanted)
    out[inside[hit]] = low[hit]
    return out


class EliasFano:
    """Batch access to the arrays made by :func:`encode`."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.base, self.last, self.n = (int(x) for x in parts["head"])
        self.lows, self.bits, self.ones = parts["lows"], parts["bits"], parts["ones"]
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones
        self.shift = np.uint64(8 * self.lows.shape[1])

    def _select(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """Position of the k-th (from 0) one or zero."""
        before = self.ones if ones else self.zeros
        word = np.searchsorted(before, k, "right") - 1
        rest, bits = k - before[word], self.bits[word] if ones else ~self.bits[word]
        at = word * 64
        for size, mask in _MASKS.items():
            count = np.bitwise_count(bits & mask)
            beyond = rest >= count
            rest = rest - np.where(beyond, count, 0)
            bits = np.where(beyond, bits >> np.uint64(size), bits)
            at += np.where(beyond, size, 0)
        return at

    def _low(self, i: np.ndarray) -> np.ndarray:
        out = np.zeros(len(i), np.uint64)
        for j, column in enumerate(self.lows[i].T):
            out |= column.astype(np.uint64) << np.uint64(8 * j)
        return out

    def get(self, i: np.ndarray) -> np.ndarray:
        """The i-th numbers."""
        high = (self._select(i, True) - i).astype(np.uint64)
        return ((high << self.shift) | self._low(i)) + np.uint64(self.base)

    def get_pairs(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The i-th numbers and those after them."""
        at = self._select(i, True)
        # The next one mostly stands in the same 64 bits.
        rest = (self.bits[at >> 6] >> (at & 63).astype(np.uint64)) >> np.uint64(1)
        after = at + 1 + np.bitwise_count((rest & (~rest + np.uint64(1))) - np.uint64(1))
        far = np.flatnonzero(rest == 0)
        after[far] = self._select(i[far] + 1, True)
        first, second = (((x - k).astype(np.uint64) << self.shift) + np.uint64(self.base) for x, k in ((at, i), (after, i + 1)))
        return (first + self._low(i), second + self._low(i + 1)) if self.lows.shape[1] else (first, second)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1."""
        out = np.full(len(values), -1, np.int64)
        near = np.flatnonzero((values >= np.uint64(self.base)) & (values <= np.uint64(self.last))) if self.n else np.zeros(0, np.int64)
        rest = values[near] - np.uint64(self.base)
        high = (rest >> self.shift).astype(np.int64)
        first = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0)
        last = self._select(high, False) - high
        out[near] = bisect(self._low, first, last, rest & np.uint64((1 << int(self.shift)) - 1))
        return out
