"""Pack documents into fixed-length token sequences with related documents side by side.

A document's vector counts its hashed tokens. A random projection takes it to a few dimensions, and a
Hilbert curve through them gives each document one number, such that near numbers mean similar
documents. Documents are laid end to end in that order and cut every ``length`` tokens, so only
the last sequence of all is ever short.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.textops import mix, row_slices, text_buffer
from tidewatch.llm.tokens import append_token, encoder
from tidewatch.session import new_job_dir

LENGTH = 1024
DIMENSIONS = 3
#: Cells per dimension are 2 ** BITS.
BITS = 10


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of integer points, one row each.

    Works from the coarsest bit down: each bit's quadrant is turned so that the curve inside it
    begins where the previous quadrant's ended; the bits in Gray code order are the position.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit) & 1
    return key


def _directions(tokens: int) -> np.ndarray:
    """A random sign per token and dimension, the same in every task."""
    signs = mix(np.arange(1, tokens + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.stack([(signs >> np.uint64(20 + d)) & np.uint64(1) for d in range(DIMENSIONS)], 1).astype(np.float32) * 2 - 1


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_token: int = 0) -> DataFrame:
    """Pieces of all documents, each in its place in a sequence.

    Returns ``doc_id, start`` (the document's ids before the piece), ``length, ids`` (unsigned, 2 or
    4 bytes each), ``id_width, doc_tokens, sequence_id, offset``. Every document ends with ``end_token``;
    null and empty texts consist of it alone. Pieces fill a sequence from 0 without gaps, and every
    sequence but the last holds exactly ``length`` ids. Rows that repeat an id, or have none, are
    packed each on its own. An empty table gives no pieces.

    Texts are encoded once; the ids go to the session's shared work folder.
    """
    spark, folder = docs.sparkSession, new_job_dir(docs.sparkSession, "packing")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        size = max(own.tokenizer.get_vocab_size(), end_token + 1)
        signs, kind = _directions(size), np.dtype("<u2" if size <= 1 << 16 else "<u4")
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for a, b in row_slices(offsets):  # a batch can hold several very long texts
                ids, first = append_token(*own.encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]), end_token)
                counts = np.diff(first)
                sums = np.stack([np.add.reduceat(signs[ids, d], first[:-1]) for d in range(DIMENSIONS)], 1) / counts[:, None]
                raw = ids.astype(kind).tobytes()
                blobs = [raw[i:j] for i, j in zip(first[:-1] * kind.itemsize, first[1:] * kind.itemsize)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a), pa.array(counts),
                     pa.array(list(sums.astype(np.float64)), pa.list_(pa.float64())),
                     pa.array(blobs, pa.binary()), pa.array(np.full(len(counts), kind.itemsize, np.int32))],
                    ["doc_id", "row", "doc_tokens", "point", "ids", "id_width"],
                )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
    shape = "doc_id bigint, row bigint, doc_tokens bigint, point array<double>, ids binary, id_width int"
    rows.mapInArrow(encode, shape).write.parquet(f"{folder}/ids")
    table = spark.read.parquet(f"{folder}/ids")

    points = [F.col("point")[d] for d in range(DIMENSIONS)]
    spread = table.agg(*[f(p) for p in points for f in (F.mean, F.stddev_pop)]).first()
    centre = np.array([spread[2 * d] or 0.0 for d in range(DIMENSIONS)])
    scale = np.array([spread[2 * d + 1] or 1.0 for d in range(DIMENSIONS)])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                at = np.asarray(batch.column(2).flatten()).reshape(-1, DIMENSIONS)
                share = 1 / (1 + np.exp(-1.7 * np.clip((at - centre) / scale, -20, 20)))  # about even cells
                key = hilbert_key(np.minimum((share * (1 << BITS)).astype(np.int64), (1 << BITS) - 1))
                yield pa.RecordBatch.from_arrays([pa.array(key), batch.column(0), batch.column(1)], ["key", "row", "doc_tokens"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            counts = np.asarray(batch.column(2))
            at = total + np.cumsum(counts) - counts
            total += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), part, np.int32)), batch.column(1), batch.column(2), pa.array(at)], ["part", "row", "n", "at"]
            )

    curve = table.select("row", "doc_tokens", "point").mapInArrow(keys, "key bigint, row bigint, doc_tokens bigint")
    along = curve.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    along.mapInArrow(place, "part int, row bigint, n bigint, at bigint").write.parquet(f"{folder}/order")
    order = spark.read.parquet(f"{folder}/order")
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = order.groupBy("part").agg(F.sum("n").alias("n")).select("part", before.alias("base"))  # one row per range
    placed = order.join(F.broadcast(bases), "part").select("row", (F.col("base") + F.col("at")).alias("at"))

    found = table.select("doc_id", "row", "doc_tokens", "ids", "id_width").join(placed, "row")
    cut = F.expr(f"sequence(at div {length}, (at + doc_tokens - 1) div {length})")

    def piece(sequence: Column) -> Column:
        begin = F.greatest(F.col("at"), sequence * length)
        start, size = begin - F.col("at"), F.least(F.col("at") + F.col("doc_tokens"), (sequence + 1) * length) - begin
        first, width = (start * F.col("id_width") + 1).cast("int"), (size * F.col("id_width")).cast("int")
        return F.struct(
            start.alias("start"), size.alias("length"), F.col("ids").substr(first, width).alias("ids"),
            sequence.alias("sequence_id"), (begin % length).alias("offset"),
        )

    # Ids are cut before the pieces become rows, so that no row carries a whole document.
    pieces = found.select("doc_id", "doc_tokens", "id_width", F.explode(F.transform(cut, piece)).alias("p"))
    return pieces.select("doc_id", "p.start", "p.length", "p.ids", "id_width", "doc_tokens", "p.sequence_id", "p.offset")


def checksums(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("id_width").to_pylist()
            sums = [zlib.crc32(np.frombuffer(x, f"<u{w}").astype("<u4")) for x, w in zip(batch.column("ids").to_pylist(), widths)]
            columns = {"doc_id": 0, "start": 0, "length": 0, "ids_crc32": pa.array(sums, pa.int64()), "doc_tokens": 0, "sequence_id": 0, "offset": 0}
            yield pa.RecordBatch.from_arrays([batch.column(k) if isinstance(v, int) else v for k, v in columns.items()], list(columns))

    shape = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return pieces.mapInArrow(check, shape)
