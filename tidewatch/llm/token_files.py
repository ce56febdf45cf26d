"""Token ids as flat binary files that training code can map into memory.

A dataset is a folder of shards. Each shard has three flat little-endian files: ``.ids`` (unsigned
integers, as narrow as the vocabulary allows), ``.starts`` (64-bit: for each document the number
of ids before it in the whole dataset, and one closing entry) and ``.docs`` (64-bit document ids).
``manifest`` is a Parquet table naming the shards in order.

Tasks write ids without knowing what comes before them; prefix sums over the shards' sizes then
give each shard its base. A retried task writes files of its own, and only those of the attempt
that counted are in the manifest.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.textops import text_buffer
from tidewatch.llm.tokens import append_token, encoder

NO_ID = -(1 << 63)
MANIFEST = "shard string, width bigint, documents bigint, tokens bigint"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as path or URI, and its path there."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_token: int) -> DataFrame:
    """Encode ``text`` of all ``docs`` in ascending ``doc_id`` order into a new dataset; returns its manifest.

    ``end_token`` closes every document. Null and empty texts have that token alone. Null ids come first and
    are stored as the smallest 64-bit integer; rows with equal ids are ordered by text and each
    kept. ``folder`` must be storage that all executors share.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, name = encoder(tokenizer), f"shard-{uuid.uuid4().hex}"
        kind = np.dtype("<u2" if max(encode.tokenizer.get_vocab_size(), end_token + 1) <= 1 << 16 else "<u4")
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        documents, tokens, first_id = 0, 0, None
        with (
            store.open_output_stream(f"{path}/{name}.ids") as ids_file,
            store.open_output_stream(f"{path}/{name}.lengths") as lengths_file,
            store.open_output_stream(f"{path}/{name}.docs") as docs_file,
        ):
            for batch in batches:
                ids, first = append_token(*encode.encode(*text_buffer(batch.column(1))), end_token)
                ids_file.write(ids.astype(kind).tobytes())
                lengths_file.write(np.diff(first).astype("<i8").tobytes())
                names = np.asarray(batch.column(0).fill_null(NO_ID)).astype("<i8")
                docs_file.write(names.tobytes())
                if first_id is None and len(names):
                    first_id = int(names[0])
                documents, tokens = documents + len(names), tokens + len(ids)
        if documents:
            yield pa.RecordBatch.from_pylist(
                [{"part": TaskContext.get().partitionId(), "shard": name, "width": kind.itemsize, "documents": documents, "tokens": tokens}]
            )

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "part bigint, " + MANIFEST).write.parquet(f"{folder}/written")
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = spark.read.parquet(f"{folder}/written").withColumn("base", before)  # one row per shard

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['shard']}.lengths") as file:
                    lengths = np.frombuffer(file.read(), "<i8")
                starts = row["base"] + np.concatenate(([0], np.cumsum(lengths)))
                with store.open_output_stream(f"{path}/{row['shard']}.starts") as file:
                    file.write(starts.astype("<i8").tobytes())
            yield batch

    spread = shards.repartition(max(1, shards.count()), "shard")
    spread.mapInArrow(close, spread.schema).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, batch: int = 10_000) -> DataFrame:
    """Documents of a dataset: ``doc_id, start`` (ids of all documents before), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shards in batches:
            for row in shards.to_pylist():
                shard = Shard(folder, row["shard"], row["width"])
                for a in range(0, len(shard.docs), batch):
                    names = shard.docs[a : a + batch]
                    starts = shard.starts[a : a + batch + 1]
                    sums = [zlib.crc32(shard.ids_of(i).astype("<u4")) for i in range(a, a + len(names))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, mask=names == NO_ID), pa.array(starts[:-1]), pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    manifest = spark.read.parquet(f"{folder}/manifest").select("shard", "width")
    parts = manifest.repartition(max(1, manifest.count()), "shard")
    return parts.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


class Shard:
    """One shard's arrays, mapped into memory where its files are local or on a shared mount."""

    def __init__(self, folder: str, name: str, width: int):
        store, path = open_folder(folder)

        def load(ending: str, kind: str) -> np.ndarray:
            file = f"{path}/{name}.{ending}"
            if isinstance(store, fs.LocalFileSystem):
                return np.memmap(file, kind, "r")
            with store.open_input_file(file) as source:
                return np.frombuffer(source.read(), kind)

        self.ids, self.starts, self.docs = load("ids", f"<u{width}"), load("starts", "<i8"), load("docs", "<i8")

    def ids_of(self, i: int) -> np.ndarray:
        """Ids of the shard's i-th document, its end token included."""
        return self.ids[self.starts[i] - self.starts[0] : self.starts[i + 1] - self.starts[0]]
