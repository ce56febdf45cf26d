"""Find licence texts in documents by patience alignment.

Words that occur once in both the text and a licence template are anchors; the longest run of
anchors in the same order is kept, and the gaps between them are aligned in the same way, where
more words are unique. The share of the template's words that found a partner is its coverage,
so reworded, cut or reflowed licences are found too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.llm.license_templates import TEMPLATES
from tidewatch.llm.textops import ALPHANUMERIC, row_slices, row_words, text_buffer

#: Least share of a template's words.
COVERAGE = 0.85

#: Numbers of list items, which some copies of a licence have and others lack.
_ITEMS = frozenset(row_words(*text_buffer(pa.array(["1 2 3 4 a b c d"])), ALPHANUMERIC)[0].tolist())

MATCHES = "licenses array<struct<license:string,first_word:bigint,last_word:bigint,coverage:double>>"


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Pairs of equal words, in order in both sequences."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        counts, wanted = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if counts[w] == 1 and wanted[w] == 1}
        anchors = _longest_rise([(place[w], j) for j, w in enumerate(template[c:d], c) if w in place])
        for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)]) if anchors else ():
            gaps.append((i + 1, k, j + 1, m))
        pairs += anchors
    return sorted(pairs)


def _longest_rise(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence with rising first members."""
    tops: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for n, (i, _) in enumerate(points):
        k = bisect_left(tops, i)
        back.append(piles[k - 1] if k else -1)
        tops[k:], piles[k:] = [i, *tops[k + 1 :]], [n, *piles[k + 1 :]]
    out, n = [], piles[-1] if piles else -1
    while n >= 0:
        out.append(points[n])
        n = back[n]
    return out[::-1]


class Template:
    """A licence template and the words by which candidates are found.

    A match can lack a few words at most, so it holds at least one of any larger set of the template's
    words; the longest words serve, being rare elsewhere. Words in braces must all be there, side by side, so
    one of them is enough to find candidates; only where they have no number of their own may the number of a list item stand between them.
    """

    def __init__(self, name: str, text: str, coverage: float):
        self.name, self.coverage = name, coverage
        data, offsets = text_buffer(pa.array([text]))
        self.words = row_words(data, offsets, ALPHANUMERIC)[0].tolist()
        lengths = [len(w) for w in "".join(c if ALPHANUMERIC[ord(c)] else " " for c in text).split()]
        self.fixed, at = [], 0
        for k, part in enumerate(re.split("[{}]", text)):
            n = len(re.findall("[0-9A-Za-z]+", part))
            if k % 2:
                self.fixed.append((at, at + n, frozenset() if re.search("[0-9]", part) else _ITEMS))
            at += n
        spare = int((1 - coverage) * len(self.words) + 1e-9) + 1
        told = [i for first, last, _ in self.fixed for i in range(first, last)]
        self.needed = {self.words[i] for i in told}
        order = sorted(told or range(len(self.words)), key=lambda i: -lengths[i])
        self.keys = np.unique(np.array([self.words[i] for i in order[: 1 if told else spare]], np.uint64))

    def _told_apart(self, text: list[int], pairs: list[tuple[int, int]]) -> bool:
        place = {j: i for i, j in pairs}
        for first, last, between in self.fixed:
            at = [place.get(j, -1) for j in range(first, last)]
            if -1 in at or any(not between.issuperset(text[i + 1 : k]) for i, k in zip(at, at[1:])):
                return False
        return True

    def find(self, words: np.ndarray) -> Iterator[dict]:
        size, end = len(self.words), 0
        for at in np.flatnonzero(np.isin(words, self.keys)).tolist():
            if at < end:
                continue
            begin = max(end, at - size - size // 4)
            text = words[begin : at + size + size // 4 + 1].tolist()
            pairs = align(text, self.words)
            share = len(pairs) / size
            if share >= self.coverage and self._told_apart(text, pairs):
                end = begin + pairs[-1][0] + 1
                yield {"license": self.name, "first_word": begin + pairs[0][0], "last_word": end - 1, "coverage": share}


def _best(matches: list[dict]) -> list[dict]:
    """Matches in text order, without those that overlap a better or longer one."""
    rank = lambda m: (-m["coverage"], m["first_word"] - m["last_word"], m["first_word"], m["license"])
    out: list[dict] = []
    taken = np.zeros(max((m["last_word"] + 1 for m in matches), default=0), bool)
    for m in sorted(matches, key=rank):
        if not taken[m["first_word"] : m["last_word"] + 1].any():
            taken[m["first_word"] : m["last_word"] + 1] = True
            out.append(m)
    return sorted(out, key=lambda m: m["first_word"])


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """Add ``licenses`` (replacing a column of that name): every licence text found in ``text``.

    Each entry names the template, the first and last matched word (counted from 0; words are runs
    of letters and digits, compared in lower case) and the share of the template's words found. Repeated licences are
    each reported; where templates overlap, the one with the largest share stays. Null and empty texts have none.
    """
    kept = [f for f in docs.schema if f.name != "licenses"]
    docs = docs.select([F.col(f"`{f.name}`") for f in kept])
    text_at = [f.name for f in kept].index("text")
    own = [Template(name, text, coverage) for name, text in templates]
    keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t.keys for t in own)]))
    known = np.union1d(keys, np.array([w for t in own for w in t.needed], np.uint64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("coverage", pa.float64())]))
        for batch in batches:
            data, offsets = text_buffer(batch.column(text_at))
            for a, b in row_slices(offsets):
                words, first = row_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], ALPHANUMERIC)
                rows = np.unique(np.searchsorted(first, np.flatnonzero(np.isin(words, keys)), "right") - 1)
                found: list[list[dict]] = [[] for _ in range(b - a)]
                for row in rows.tolist():
                    text = words[first[row] : first[row + 1]]
                    held = set(text[np.isin(text, known)].tolist())
                    found[row] = _best([m for t in own if t.needed <= held and not held.isdisjoint(t.keys.tolist()) for m in t.find(text)])
                yield pa.RecordBatch.from_arrays(batch.slice(a, b - a).columns + [pa.array(found, kind)], [f.name for f in kept] + ["licenses"])

    return docs.mapInArrow(scan, StructType(kept + list(StructType.fromDDL(MATCHES))))
