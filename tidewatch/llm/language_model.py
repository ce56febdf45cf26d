"""Score texts with a language model of up to four words in a row, kept as an Elias-Fano trie.

A word's number is its place in the vocabulary, a sorted list of word hashes with their counts. Below it, each
level of the trie holds the words seen after each run of one, two or three words, however rare. A node has
its word's number, the quantised probability of the word after that run, and the quantised share that the
run leaves to shorter ones. Pointers to the successors are monotone and Elias-Fano coded. A query walks down
from a run's first word and searches among the successors of the node it stands on only.

Spark builds the trie in one shuffle, dealt by ranges of runs into parts of about equal size; each part is
one flat file in the shared work folder. A frequent run may reach over several parts. The few runs at the edges
of parts are added up and take precedence over what a single part knows. Tasks that score map the files
into memory, so neither building nor scoring holds the model whole.
"""

from __future__ import annotations

import json
import uuid
from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.llm.elias_fano import EliasFano, bisect, encode
from tidewatch.llm.textops import join_words, mix, row_slices, row_words, text_buffer
from tidewatch.llm.token_files import open_folder
from tidewatch.session import new_job_dir

#: The token that ends every text.
END = mix(np.array([0x656E64], np.uint64))[0]
#: Taken off every count, to be shared out among words not seen in the context.
DISCOUNT = 0.5
#: Most words in a row that are counted.
ORDER = 4
#: Runs in a part and words in a vocabulary file, about; memory of a task follows from it.
PART = 1 << 21
#: Beyond so many parts they grow instead, which bounds what the driver keeps of them.
PARTS = 1 << 20
#: Runs looked at for each part when choosing where parts begin.
SAMPLES = 16
#: Steps of stored probabilities for each halving.
STEPS = 8
#: Bytes of the model that a worker keeps in reach.
HELD = 1 << 28

#: Numbers that are no words: none (after a text's end), the place before a text, and a word not in the vocabulary.
NONE, START, UNKNOWN = 0, 1, (1 << 32) - 1
WORDS = 2

_SIGN = np.uint64(1 << 63)
_HALF, _LOW = np.uint64(32), np.uint64((1 << 32) - 1)


def _signed(x: np.ndarray) -> np.ndarray:
    """Unsigned numbers as signed ones in the same order."""
    return (x ^ _SIGN).view(np.int64)


def _sequences(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes with the end token after each text, and each text's first position."""
    data, offsets = text_buffer(column)
    for a, b in row_slices(offsets):
        words, first = row_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        yield np.insert(words, first[1:], END), first + np.arange(len(first))


def _runs(tokens: np.ndarray, first: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The four tokens from each position on, three places before each text included, and how many tokens follow there."""
    lengths = np.diff(first) + ORDER - 1
    padded = np.insert(tokens, np.repeat(first[:-1], ORDER - 1), START)
    left = np.repeat(np.cumsum(lengths), lengths) - 1 - np.arange(len(padded))
    padded = np.append(padded, np.zeros(ORDER - 1, np.uint64))
    return [np.where(left >= k, padded[k : k + len(left)], np.uint64(NONE)) for k in range(ORDER)], left


def _pair(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of four word numbers as two sortable numbers."""
    return runs[0] << _HALF | runs[1], runs[2] << _HALF | runs[3]


def _order(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """What sorts the pairs. Sorting each side's ranks as one number is faster than sorting by two keys."""
    key = np.zeros(len(a), np.uint64)
    for x in (a, b):
        order = np.argsort(x)
        rank = np.empty(len(x), np.uint64)
        rank[order] = np.cumsum(np.concatenate(([False], x[order[1:]] != x[order[:-1]]))[: len(x)], dtype=np.uint64)
        key = key << _HALF | rank
    return np.argsort(key)


def _combine(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct runs with their counts."""
    order = _order(a, b)
    a, b = a[order], b[order]
    new = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
    return a[new], b[new], np.add.reduceat(n[order], new)


def _narrow(x: np.ndarray) -> np.ndarray:
    """Whole numbers as rows of as few bytes as the largest needs."""
    width = max(1, -(-int(x.max()).bit_length() // 8)) if len(x) else 1
    return np.ascontiguousarray(x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])


def _wide(rows: np.ndarray) -> np.ndarray:
    out = np.zeros(len(rows), np.uint64)
    for j, column in enumerate(rows.T):
        out |= column.astype(np.uint64) << np.uint64(8 * j)
    return out


def _quantise(chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte for each probability, and what each byte stands for: the mean of its values."""
    code = np.clip(np.rint(-STEPS * np.log2(np.maximum(chance, 1e-300))), 0, 255).astype(np.uint8)
    n = np.bincount(code, minlength=256)
    return code, np.bincount(code, chance, 256) / np.maximum(n, 1)


def _save(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays to one flat file, each at a multiple of 8 bytes; returns its name."""
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    about, at, name = {}, 0, uuid.uuid4().hex
    for key, x in arrays.items():
        about[key] = (at, x.dtype.str, x.shape)
        at += -(-x.nbytes // 8) * 8
    head = json.dumps(about).encode()
    head += b" " * (-len(head) % 8)
    with store.open_output_stream(f"{path}/{name}") as file:
        file.write(np.uint64(len(head)).tobytes() + head)
        for x in arrays.values():
            file.write(x.tobytes() + bytes(-x.nbytes % 8))
    return name


_files: OrderedDict[str, tuple[dict, int]] = OrderedDict()


def _load(folder: str, name: str) -> dict:
    """A file's arrays, mapped into memory, or read where that is impossible. The longest unused files are let go."""
    key = f"{folder}/{name}"
    if key not in _files:
        store, path = open_folder(key)
        if isinstance(store, fs.LocalFileSystem):
            raw = np.asarray(np.memmap(path, np.uint8, "r"))
        else:
            with store.open_input_file(path) as source:
                raw = np.frombuffer(source.read(), np.uint8)
        begin = 8 + int(raw[:8].view(np.uint64)[0])
        parts: dict = {}
        for part, (at, kind, shape) in json.loads(raw[8:begin].tobytes()).items():
            size = int(np.prod(shape)) * np.dtype(kind).itemsize
            parts[part] = raw[begin + at : begin + at + size].view(kind).reshape(shape)
        for coded in {x.partition("-")[0] for x in parts if "-" in x}:
            parts[coded] = EliasFano({x: parts.pop(f"{coded}-{x}") for x in ("head", "lows", "bits", "ones")})
        _files[key] = parts, len(raw)
        while len(_files) > 1 and sum(size for _, size in _files.values()) > HELD:
            _files.popitem(last=False)
    _files.move_to_end(key)
    return _files[key][0]


def _coded(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    return {f"{name}-{k}": v for k, v in encode(values.astype(np.uint64)).items()}


def _levels(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> tuple[dict[str, np.ndarray], list[list[int]]]:
    """The trie of sorted distinct runs, and its nodes at both edges: depth, run, count, and how often and by how many words it was followed."""
    words = [a >> _HALF, a & _LOW, b >> _HALF, b & _LOW]
    new, starts, counts = np.zeros(len(a), bool), [], []
    new[0] = True
    for word in words:
        new[1:] |= word[1:] != word[:-1]
        starts.append(np.flatnonzero(new & (word != NONE)))
        counts.append(np.add.reduceat(np.where(word != NONE, n, 0), starts[-1]) if len(starts[-1]) else np.zeros(0, np.int64))
    arrays, edges = {"word1": _narrow(words[0][starts[0]])}, []
    for k in range(1, ORDER):
        word, count = words[k][starts[k]], counts[k]
        pointers = np.append(np.searchsorted(starts[k], starts[k - 1]), len(word))
        real = word != START
        seen, different = (np.diff(np.concatenate(([0], np.cumsum(x)))[pointers]) for x in (count * real, real))
        parent = np.repeat(np.arange(len(seen)), np.diff(pointers))
        own, own_values = _quantise(np.where(real, (count - DISCOUNT) / np.maximum(seen, 1)[parent], 1))
        rest, rest_values = _quantise(np.where(seen > 0, DISCOUNT * different / np.maximum(seen, 1), 1))
        arrays |= _coded(f"pointers{k}", pointers) | {f"word{k + 1}": _narrow(word)}
        arrays |= {f"own{k + 1}": own, f"own_values{k + 1}": own_values, f"rest{k}": rest, f"rest_values{k}": rest_values}
        for row in {0, len(a) - 1}:
            if words[k - 1][row] != NONE:
                i = int(np.searchsorted(starts[k - 1], row, "right")) - 1
                run = [int(w[row]) if j < k else 0 for j, w in enumerate(words)]
                edge = [k, *run, int(counts[k - 1][i]), int(seen[i]), int(different[i])]
                edges += [edge] if edge not in edges else []
    return arrays, edges


@dataclass
class LanguageModel:
    """Where a trained model lies, what its files hold, and the totals of its training text."""

    folder: str
    #: First word hash, number of words before it, and name of each vocabulary file.
    vocabulary: list[tuple[int, int, str]]
    train_tokens: int
    distinct: int
    #: The runs with which the second and later parts begin, and each part's file.
    splits: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    parts: dict[int, str] = field(default_factory=dict)
    #: Per depth, the runs at the edges of parts: sorted hashes, probability of the last word, and share left to shorter runs.
    edges: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    #: Per part, runs that others share: depth, run, and which part of its successors lies here.
    shared: dict[int, list[tuple[int, tuple[int, ...], float]]] = field(default_factory=dict)

    def part_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The part of each run: how many parts begin at it or before."""
        first, second = self.splits
        low, high = np.searchsorted(first, a), np.searchsorted(first, a, "right")
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            before = second[middle] <= b[open_]
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
            open_ = open_[low[open_] < high[open_]]
        return low

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word hash."""
        back, found = pd.factorize(tokens)
        order = np.argsort(found)
        asked = found[order]
        numbers, counts = np.full(len(asked), UNKNOWN, np.uint64), np.zeros(len(asked), np.int64)
        borders = np.searchsorted(asked, np.array([first for first, _, _ in self.vocabulary], np.uint64)).tolist() + [len(asked)]
        for (_, base, name), x, y in zip(self.vocabulary, borders, borders[1:]):
            if x < y:
                file = _load(self.folder, name)
                at = file["words"].find(asked[x:y])
                known = np.flatnonzero(at >= 0)
                numbers[x + known] = (at[known] + base + WORDS).astype(np.uint64)
                counts[x + known] = _wide(file["counts"][at[known]]).astype(np.int64)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return numbers[place[back]], counts[place[back]]


def _join_edges(rows: list[tuple[int, list[list[int]]]]) -> tuple[list, dict]:
    """Add up what the parts know of the runs at their edges (see :class:`LanguageModel`)."""
    total: dict[tuple[int, ...], list[int]] = {}
    for _, edges in rows:
        for depth, *run, n, seen, different in edges:
            held = total.setdefault((depth, *run), [0, 0, 0, 0])
            held[:] = [x + y for x, y in zip(held, (n, seen, different, 1))]
    above = lambda depth, run: (depth - 1, *(w if j < depth - 1 else 0 for j, w in enumerate(run)))
    for (depth, *run), (_, _, _, parts) in total.items():
        if parts > 1 and depth > 1 and run[depth - 1] != START:
            total[above(depth, run)][2] -= parts - 1  # one successor, though several parts count it
    found: list[list] = [[], [], []]
    for (depth, *run), (n, seen, different, _) in total.items():
        own = (n - DISCOUNT) / max(total[above(depth, run)][1], 1) if depth > 1 else 0.0
        found[depth - 1].append((run, own, DISCOUNT * different / seen if seen else 1.0))
    edges = []
    for depth, nodes in enumerate(found, 1):
        keys = join_words(list(np.array([run for run, _, _ in nodes], np.uint64).reshape(-1, ORDER).T[:depth]))
        order = np.argsort(keys)
        edges.append((keys[order], *(np.array([x[i] for x in nodes], np.float64)[order] for i in (1, 2))))
    shared = {
        part: [(depth, tuple(run), seen / total[depth, *run][1]) for depth, *run, _, seen, _ in own if seen < total[depth, *run][1]]
        for part, own in rows
    }
    return edges, shared


def train(docs: DataFrame, part_size: int = PART) -> LanguageModel:
    """Count all runs of one to four words of all ``text`` in ``docs``, and write the trie.

    Words are split at white space and lower-cased (A to Z). Null and empty texts are an end token alone; repeated rows
    count each. Words are told apart by 64-bit hashes; there may be four billion different ones.
    ``part_size`` is about how many runs a task handles at a time.
    """
    spark, folder = docs.sparkSession, new_job_dir(docs.sparkSession, "language_model")
    files, texts = f"{folder}/trie", docs.select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(tokens, return_counts=True) for tokens, _ in _sequences(batch.column(0))]
            if found:
                words, at = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(_signed(words)), pa.array(n)], ["word", "n"])

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in _with_end(batches):
            if held and (batch is None or sum(map(len, held)) >= PART):
                words, n = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
                name = _save(files, _coded("words", words.view(np.uint64) ^ _SIGN) | {"counts": _narrow(n)})
                yield pa.RecordBatch.from_pydict({"first": words[:1], "name": [name], "n": [int(n.sum())], "words": [len(n)]})
                held = []
            held += [batch] if batch is not None and len(batch) else []

    words = texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    ordered = words.repartitionByRange("word").sortWithinPartitions("word")
    ordered.mapInArrow(write_words, "first bigint, name string, n bigint, words bigint").write.parquet(f"{folder}/vocabulary")
    listed = spark.read.parquet(f"{folder}/vocabulary").orderBy("first").collect()  # one row for each two million words or task
    before = np.cumsum([0, *(r["words"] for r in listed)]).tolist()
    if before[-1] >= UNKNOWN - WORDS:
        raise ValueError(f"{before[-1]} different words are more than the trie can number")
    model = LanguageModel(files, [(r["first"] + (1 << 63), k, r["name"]) for r, k in zip(listed, before)], sum(r["n"] for r in listed), before[-1])

    part_size = max(part_size, model.train_tokens // PARTS)
    step = max(1, part_size // SAMPLES)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, first in _sequences(batch.column(0)):
                runs, left = _runs(tokens, first)
                at = np.flatnonzero(left > 0)[int(mix(tokens.sum(keepdims=True))[0] % np.uint64(step)) :: step]
                numbers = [np.where(x[at] > START, model.look_up(x[at])[0], x[at]) for x in runs]
                yield pa.RecordBatch.from_arrays([pa.array(_signed(x)) for x in _pair(numbers)], ["a", "b"])

    table = texts.mapInArrow(sample, "a bigint, b bigint").toArrow()  # 16 rows for each part
    a, b = (table[c].to_numpy().view(np.uint64) ^ _SIGN for c in ("a", "b"))
    chosen = np.lexsort((b, a))[SAMPLES::SAMPLES]
    model.splits = _combine(a[chosen], b[chosen], chosen)[:2] if len(chosen) else (a[:0], b[:0])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, first in _sequences(batch.column(0)):
                runs, left = _runs(model.look_up(tokens)[0], first)
                a, b = (x[left > 0] for x in _pair(runs))
                a, b, n = _combine(a, b, np.ones(len(a), np.int64))
                parts, begins = np.unique(model.part_of(a, b), return_index=True)
                blocks = [_pack(a[x:y], b[x:y], n[x:y]) for x, y in zip(begins, [*begins[1:], len(a)])]
                yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(blocks, pa.binary())], ["part", "block"])

    def write_part(part: int, held: list[tuple]) -> pa.RecordBatch:
        arrays, edges = _levels(*_combine(*map(np.concatenate, zip(*held))))
        return pa.RecordBatch.from_pydict({"part": [part], "name": [_save(files, arrays)], "edges": pa.array([edges], pa.list_(pa.list_(pa.int64())))})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for part, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                if held and part != current:
                    yield write_part(current, held)
                    held = []
                current = part
                held.append(_unpack(block.as_py()))
                if sum(len(x[0]) for x in held[1:]) > 2 * part_size:  # copies melt together
                    held = [_combine(*map(np.concatenate, zip(*held)))]
        if held:
            yield write_part(current, held)

    dealt = texts.mapInArrow(deal, "part bigint, block binary").repartition("part").sortWithinPartitions("part")
    dealt.mapInArrow(write, "part bigint, name string, edges array<array<bigint>>").write.parquet(f"{folder}/parts")
    rows = spark.read.parquet(f"{folder}/parts").collect()  # one row for each part
    model.parts = {r["part"]: r["name"] for r in rows}
    model.edges, model.shared = _join_edges([(r["part"], r["edges"]) for r in rows])
    return model


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _pack(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> bytes:
    """Sorted runs as bytes of equal weight side by side, most of which repeat."""
    planes = [_narrow(x).T for x in (a >> _HALF, a & _LOW, b >> _HALF, b & _LOW, n)]
    return bytes(len(p) for p in planes) + b"".join(p.tobytes() for p in planes)


def _unpack(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    widths = list(block[: ORDER + 1])
    planes = np.frombuffer(block, np.uint8, offset=ORDER + 1).reshape(sum(widths), -1)
    *runs, n = (_wide(x.T) for x in np.split(planes, np.cumsum(widths)[:-1]))
    return *_pair(runs), n.astype(np.int64)


def _walk(model: LanguageModel, runs: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each run and depth, the probability of the last word, and the share left to shorter runs (not seen: 0 and 1)."""
    a, b = _pair(runs)
    order = _order(a, b)
    a, b = a[order], b[order]
    own, rest = ([np.empty(len(a)) for _ in range(ORDER)] for _ in range(2))
    parts, begins = np.unique(model.part_of(a, b), return_index=True)
    for part, x, y in zip(parts.tolist(), begins, [*begins[1:], len(a)]):
        file = _load(model.folder, model.parts[part]) if part in model.parts else None
        words = [a[x:y] >> _HALF, a[x:y] & _LOW, b[x:y] >> _HALF, b[x:y] & _LOW]
        new, group = np.zeros(y - x, bool), np.zeros(y - x, np.int64)
        new[0] = True
        node = np.zeros(0, np.int64)
        for depth in range(1, ORDER + 1):
            # Runs that begin alike are looked up once.
            new[1:] |= words[depth - 1][1:] != words[depth - 1][:-1]
            at, above = np.flatnonzero(new), group
            group = np.cumsum(new) - 1
            run = [w[at] for w in words[:depth]]
            if file is None:
                node = np.full(len(at), -1, np.int64)
            elif depth == 1:
                first = _wide(file["word1"])
                node = np.minimum(np.searchsorted(first, run[0]), len(first) - 1)
                node[first[node] != run[0]] = -1
            else:
                low, high = np.zeros((2, len(node)), np.int64)
                known = np.flatnonzero(node >= 0)
                low[known], high[known] = file[f"pointers{depth - 1}"].get_pairs(node[known])
                node = bisect(lambda i, w=file[f"word{depth}"]: _wide(w.take(i, axis=0)), low[above[at]], high[above[at]], run[-1])
            known = np.flatnonzero(node >= 0)
            chance, left = np.zeros(len(at)), np.ones(len(at))
            if depth > 1 and len(known):
                chance[known] = file[f"own_values{depth}"][file[f"own{depth}"][node[known]]]
            if depth < ORDER and len(known):
                left[known] = file[f"rest_values{depth}"][file[f"rest{depth}"][node[known]]]
            for _, other, share in (s for s in model.shared.get(part, []) if s[0] == depth - 1):
                chance[np.logical_and.reduce([w == v for w, v in zip(run[:-1], other)])] *= share
            if depth < ORDER and len(model.edges[depth - 1][0]):
                keys, chances, shares = model.edges[depth - 1]
                wanted = join_words(run)
                place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                hit = np.flatnonzero(keys[place] == wanted)
                chance[hit], left[hit] = chances[place[hit]], shares[place[hit]]
            own[depth - 1][order[x:y]], rest[depth - 1][order[x:y]] = chance[group], left[group]
    return own, rest


def _probabilities(model: LanguageModel, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: its count, its probability by counts alone, and by the model."""
    numbers, counts = model.look_up(tokens)
    base = (counts + 0.5) / (model.train_tokens + 0.5 * (model.distinct + 1))
    runs, left = _runs(numbers, first)
    own, rest = _walk(model, runs)
    text = np.ones(len(left), bool)  # all but the places before each text
    text[(first[:-1] + (ORDER - 1) * np.arange(len(first) - 1))[:, None] + np.arange(ORDER - 1)] = False
    chance = np.ones(len(left))
    chance[text] = base
    for depth in range(1, ORDER):
        begin = np.flatnonzero(left >= depth)
        chance[begin + depth] = own[depth][begin] + rest[depth - 1][begin] * chance[begin + depth]
    return counts, base, chance[text]


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens, n_known, base_score, score`` (replacing columns of these names) to each row.

    ``base_score`` is the log10 probability of the text's tokens by their counts alone, ``score`` by
    the model. Tokens are the words and one end, which is all that null and empty texts have.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]
    kept = [f for f in docs.schema if f.name not in names]
    docs = docs.select([F.col(f"`{f.name}`") for f in kept])
    text_at = [f.name for f in kept].index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for tokens, first in _sequences(batch.column(text_at)):
                counts, base, chance = _probabilities(model, tokens, first)
                sums = [np.add.reduceat(x, first[:-1]) for x in ((counts > 0).astype(np.int64), np.log10(base), np.log10(chance))]
                rows = batch.slice(row, len(first) - 1)
                row += len(first) - 1
                yield pa.RecordBatch.from_arrays(rows.columns + [pa.array(np.diff(first)), *map(pa.array, sums)], [f.name for f in kept] + names)

    return docs.mapInArrow(score, StructType(kept + list(StructType.fromDDL("n_tokens bigint, n_known bigint, base_score double, score double"))))
