"""Rows packed by key for stateful operators.

A stateful operator in Python pays for every row that it is handed, so rows of a key travel together as one binary value:
as an Arrow stream where whole rows must come through unchanged, or as fixed-width records where a few numbers suffice.
"""

from __future__ import annotations

import sys

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StructField, StructType

# Executors run this module's code; ship it with the pickled functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A task packs about this many bytes of rows at a time.
BYTES = 64 << 20


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size >= BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _by_key(table: pa.Table, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings rows of equal ``keys`` together, and where each key's rows begin in it (and the end)."""
    codes = np.zeros(len(table), np.int64)
    for key in keys:
        column = table[key].combine_chunks().dictionary_encode(null_encoding="encode")
        codes = codes * len(column.dictionary) + column.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    return order, np.concatenate([[0], np.flatnonzero(np.diff(codes[order])) + 1, [len(order)]])


def _pack(df: DataFrame, keys: list[str], values: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Array]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            order, starts = _by_key(table, keys)
            heads = table.select(keys).take(order[starts[:-1]]).combine_chunks()
            columns = [heads[key].combine_chunks() for key in keys]
            yield pa.RecordBatch.from_arrays([*columns, values(table, order, starts)], [*keys, "packed"])

    return df.mapInArrow(run, StructType([*[df.schema[key] for key in keys], StructField("packed", BinaryType())]))


def pack_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``packed``, an Arrow stream of the other columns (:func:`read_rows`)."""
    others = [c for c in df.columns if c not in keys]

    def streams(table: pa.Table, order: np.ndarray, starts: np.ndarray) -> pa.Array:
        rows = table.select(others).combine_chunks().take(order).combine_chunks().to_batches()
        rows = rows[0] if len(rows) == 1 else pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        return pa.array([write_rows(rows.slice(a, b - a)) for a, b in zip(starts.tolist(), starts[1:].tolist())], pa.binary())

    return _pack(df, keys, streams)


def write_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def read_rows(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()


def unpack_rows(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """The rows packed in ``df``, of which the struct ``column`` holds those of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("packed"):
                yield pa.RecordBatch.from_struct_array(read_rows(packed.as_buffer()).column(column))

    return df.select("packed").mapInArrow(run, schema)


def pack_records(df: DataFrame, keys: list[str], record: np.dtype) -> DataFrame:
    """``keys`` and ``packed``, records of the number columns that ``record`` names; these must not be null.

    Fields without a column are 0. Rows of a key are brought to one task first, so that few values hold them all.
    """
    names = [name for name in record.names if name in df.columns]

    def records(table: pa.Table, order: np.ndarray, starts: np.ndarray) -> pa.Array:
        rows = np.zeros(len(table), record)
        for name in names:
            rows[name] = table[name].to_numpy()
        offsets = pa.py_buffer((starts * record.itemsize).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, offsets, pa.py_buffer(rows[order].tobytes())])

    return _pack(df.select(*keys, *names).repartition(*keys), keys, records)


def unpack_records(df: DataFrame, records: dict[str, np.dtype], schema: str) -> DataFrame:
    """One row for each record in ``packed``, of the kind that ``records`` names for the row's ``outcome``.

    ``schema`` may have further columns of ``df``, which are repeated, and those of other kinds of record, which are null.
    """
    schema = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for outcome, record in records.items():
                own = batch.filter(pc.equal(batch.column("outcome"), outcome))
                packed = own.column("packed")
                rows = np.frombuffer(b"".join(packed.to_pylist()), record)
                if not len(rows):
                    continue
                owner = np.repeat(np.arange(len(own)), pc.binary_length(packed).to_numpy() // record.itemsize)
                columns = [
                    pa.array(np.ascontiguousarray(rows[field.name])) if field.name in record.names
                    else own.column(field.name).take(pa.array(owner)) if field.name in own.schema.names
                    else pa.nulls(len(rows), to_arrow_type(field.dataType))
                    for field in schema
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return df.mapInArrow(run, schema)
