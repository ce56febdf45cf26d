"""Token ids of many texts, encoding each distinct piece of text once.

A text is cut where the tokenizer would cut it in any case: before a space or line break between
words, and between a letter and the punctuation after it. Encoding such pieces one by one gives
the same ids as encoding the whole text, and most pieces are words seen before. Each Python
worker keeps the ids of the pieces it has met, up to a fixed number.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from tidewatch.llm.textops import expand, hash_spans, row_slices

#: Distinct pieces a worker remembers before it starts afresh (about 40 bytes each).
MAX_PIECES = 2_000_000
#: Bytes of text encoded at a time; bounds the temporary arrays.
TEXT_SLICE = 2 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in ",.;:!?()|"]] = True

_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """Encodes with one tokenizer file, without adding special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
        self.tokenizer = Tokenizer.from_file(path)
        self.folds = self._ids(["The"]) == self._ids(["tHE"])
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.keys, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows on end, and each row's first position (n + 1 entries)."""
        parts, firsts, total = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)], 0
        for a, b in row_slices(offsets, TEXT_SLICE):
            ids, first = self._encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            parts.append(ids)
            firsts.append(first[1:] + total)
            total += len(ids)
        return np.concatenate(parts), np.concatenate(firsts)

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        special = b"<|" in data.tobytes()  # a special token may stand here: keep it in one piece
        starts, row_first = pieces(data, offsets, words_only=special)
        ends = np.append(starts[1:], len(data))
        hashes = hash_spans(data, starts, ends, fold=self.folds and not special)
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        where = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[where] != distinct) if len(self.keys) else np.arange(len(distinct))
        if len(new):
            if len(self.keys) and len(self.keys) + len(new) > MAX_PIECES:
                self._forget()
                new = np.arange(len(distinct))
            texts = [data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace") for i in at[new]]
            found = self._ids(texts)
            self.slot = np.append(self.slot, len(self.first) - 1 + np.arange(len(new)))
            self.first = np.append(self.first, self.first[-1] + np.cumsum([len(x) for x in found]))
            self.ids = np.append(self.ids, np.array([i for x in found for i in x], np.uint32))
            keys = np.append(self.keys, distinct[new])
            order = np.argsort(keys, kind="stable")
            self.keys, self.slot = keys[order], self.slot[order]
            where = np.searchsorted(self.keys, distinct)
        slot = self.slot[where][which]
        lengths = self.first[slot + 1] - self.first[slot]
        owner, number = expand(lengths)
        ids = self.ids[self.first[slot][owner] + number]
        return ids, np.concatenate(([0], np.cumsum(lengths)))[row_first]


def pieces(data: np.ndarray, offsets: np.ndarray, words_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start of every piece, and each row's first piece (n + 1 entries)."""
    blank = _BLANK[data]
    single = np.zeros(len(data), bool)  # a space or line break between two other characters
    single[1:-1] = ~blank[:-2] & ~blank[2:] & ((data[1:-1] == 32) | (data[1:-1] == 10))
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    single[edge] = single[edge - 1] = False
    cut = single.copy()
    if not words_only:
        # After a line break only ASCII is sure not to go on with white space.
        cut[1:] |= (_LETTER[data[:-1]] & _MARK[data[1:]]) | (single[:-1] & (data[:-1] == 10) & (data[1:] < 128))
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, offsets)


def encoder(path: str) -> Encoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def append_token(ids: np.ndarray, first: np.ndarray, token: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``token`` at the end of every row."""
    return np.insert(ids, first[1:], token), first + np.arange(len(first))
