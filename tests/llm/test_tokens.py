"""Token ids, token files and packed sequences against encoding each text whole."""

from __future__ import annotations

import os
import random
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidewatch.llm.packing import checksums, hilbert_key, pack
from tidewatch.llm.textops import text_buffer
from tidewatch.llm.token_files import read_token_files, write_token_files
from tidewatch.llm.tokens import Encoder
from tidewatch.session import new_job_dir

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up(n=300, seed=3):
    """Invented texts that mix words with blanks, marks and special tokens in odd places."""
    r = random.Random(seed)
    parts = ["the", " Of", " ", "  ", "\n", "\n\n", "\t", "don't", "it's,", "Éa", "ñ.", " ", "　", "́", "'", "...", "7", "123", "x,y", "中文"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 40))) for _ in range(n)]
    texts += ["a<|endoftext|>b", " <|endoftext|> c, <|ENDOFTEXT|>", "<|startoftext|>,x", None, "", " ", "word " * 30_000, "x" * 3_000, texts[0]]
    return texts


def whole(name, texts):
    tokenizer = Tokenizer.from_file(path(name))
    return [tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_like_whole_texts(name):
    texts = made_up()
    own = Encoder(path(name))
    for part in (texts[:100], texts, texts[::-1]):  # also with pieces already known
        ids, first = own.encode(*text_buffer(pa.array(part, pa.string())))
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == whole(name, part)


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_token_files_round_trip(spark, documents):
    texts = made_up(60)
    folder = f"{new_job_dir(spark, 'token-files-test')}/{uuid.uuid4().hex}"
    rows = [*enumerate(texts)] + [(None, "no id"), (7, "the same id")]
    write_token_files(documents(rows), path(FILES[1]), folder, end_token=1)
    got = sorted(read_token_files(spark, folder, batch=7).collect(), key=lambda r: r.start)
    expected, start = [], 0
    for (i, _), ids in sorted(zip(rows, whole(FILES[1], [t for _, t in rows])), key=lambda x: (x[0][0] is not None, x[0][0] or 0, x[0][1] or "")):
        expected.append((i, start, len(ids) + 1, checksum(ids + [1])))
        start += len(ids) + 1
    assert [tuple(r) for r in got] == expected


def test_packing_places_every_id_once(documents):
    texts = made_up(80)
    docs = documents(texts)
    pieces = checksums(pack(docs.union(docs.where("doc_id = 3")), path(FILES[0]), length=64)).collect()
    ids = [x + [0] for x in whole(FILES[0], texts)]
    assert all(p.ids_crc32 == checksum(ids[p.doc_id][p.start : p.start + p.length]) for p in pieces)
    assert all(p.doc_tokens == len(ids[p.doc_id]) for p in pieces)
    covered = sorted((p.doc_id, p.start, p.length) for p in pieces if p.doc_id != 3)
    assert sum(n for _, _, n in covered) == sum(len(x) for i, x in enumerate(ids) if i != 3)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(n == 64 for s, n in sequences.items() if s < len(sequences) - 1)


def test_empty_tables(spark, documents):
    none = documents(["a"]).limit(0)
    assert pack(none, path(FILES[0])).count() == 0
    folder = f"{new_job_dir(spark, 'token-files-test')}/{uuid.uuid4().hex}"
    write_token_files(none, path(FILES[1]), folder, end_token=1)
    assert read_token_files(spark, folder).count() == 0


def test_hilbert_neighbours():
    """The curve visits every cell once and always steps to a cell next to the last one."""
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    key = hilbert_key(cells, bits=3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(1) == 1).all()
