"""Repeated strings of a minimum length, found on a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

from tidewatch.llm.textops import expand


def _sorted_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every suffix, sorted by at least ``depth`` bytes (the text is read in a circle), and
    each suffix's first eight bytes as a number."""
    n = len(text)
    key = np.zeros(n, np.uint64)
    for j in range(8):
        key = key << np.uint64(8) | np.roll(text, -j)
    order = np.argsort(key)
    eight = key[order]
    first = np.concatenate(([True], eight[1:] != eight[:-1]))
    group = np.maximum.accumulate(np.where(first, np.arange(n), 0))  # each suffix's group starts here
    rank = np.empty(n, np.int64)
    rank[order] = group
    done, tied = 8, np.flatnonzero(~first | ~np.append(first[1:], True))
    while done < depth and len(tied):
        # Only suffixes that still share a group are sorted again, by the rank of what follows.
        at = order[tied]
        key = group[tied] << 32 | rank[(at + done) % n]
        again = np.argsort(key)
        at, key = at[again], key[again]
        first = np.concatenate(([True], key[1:] != key[:-1]))
        order[tied] = at
        group[tied] = np.maximum.accumulate(np.where(first, tied, 0))
        rank[at] = group[tied]
        tied = tied[~first | ~np.append(first[1:], True)]
        done *= 2
    return order, eight


def long_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes, and whether each shares ``length`` bytes with the one before it.

    Intervals of suffixes with a common prefix are extended to the left, one byte per step and
    all intervals of a step at once. An interval that ends where no border was known settles
    that the suffixes there share exactly as many bytes as steps were made; only such intervals go on. After
    ``length`` steps the borders still open are the long ones. The first eight steps are read off
    the sorted first bytes.
    """
    n = len(text)
    order, eight = _sorted_suffixes(text, length + 1)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)
    step[by_byte] = np.arange(n)
    same = before[by_byte][1:] == before[by_byte][:-1]
    earlier, later = np.full(n, -1), np.full(n, n)  # nearest suffixes with the same byte before them
    earlier[by_byte[1:][same]] = by_byte[:-1][same]
    later[by_byte[:-1][same]] = by_byte[1:][same]
    differ = eight[1:] ^ eight[:-1]
    open_border = np.concatenate(([False], differ == 0, [False]))
    low = np.flatnonzero(np.concatenate(([True], differ != 0)))
    high = np.append(low[1:], n) - 1
    latest = np.append((differ > 0) & (differ < 256), False)[high]  # borders after seven common bytes
    low, high = low[latest], high[latest]
    for _ in range(8, length):
        if not len(low):
            break
        owner, number = expand(high - low + 1)
        at = low[owner] + number
        new_low = np.sort(step[at[earlier[at] < low[owner]]])
        new_high = np.sort(step[at[later[at] > high[owner]]])
        fresh = open_border[new_high + 1]
        low, high = new_low[fresh], new_high[fresh]
        open_border[high + 1] = False
    return order, open_border[:n]


def repeated_starts(passages: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """Per passage, for each of its strings of ``length`` bytes, whether it occurs again.

    ``copies`` says how often each (distinct) passage occurs itself.
    """
    sizes = np.array([len(p) + 1 for p in passages])
    text = np.frombuffer(b"\xff".join(passages) + b"\xff", np.uint8)  # no UTF-8 text has this byte
    order, long = long_prefixes(text, length)
    again = np.zeros(len(text), bool)
    again[order] = long | np.append(long[1:], False)
    first = np.cumsum(sizes) - sizes
    return [again[f : f + s - length] | (c > 1) for f, s, c in zip(first, sizes, copies)]
