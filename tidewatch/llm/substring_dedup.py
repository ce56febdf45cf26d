"""Remove strings of a minimum length that occur more than once in a corpus of any size.

No task can sort all suffixes, so the corpus is first cut into passages that can be compared on
their own. Each string of ``length`` bytes elects the 32-byte piece of it with the smallest hash; equal
strings elect the same piece. Strings next to each other that elect the same piece make a
passage, and passages of one piece are compared with each other only. Pieces that occur once
need no comparison at all. The comparison builds a Burrows-Wheeler transform of the passages
and derives their common prefixes up to ``length``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.llm.bwt import repeated_starts
from tidewatch.llm.textops import mix, text_buffer
from tidewatch.session import new_job_dir

LENGTH = 200
PIECE = 32
#: Bytes of a text looked at together.
PART = 1 << 20
#: Bytes of passages compared in one go, about.
GROUP_BYTES = 1 << 20
#: A piece with more distinct passages than this is not compared in one task; its strings are counted one by one.
HOT = 12_000
BITMAP = 1 << 27
#: Passages that a task remembers to have sent.
REMEMBERED = 500_000

_HIGH = np.uint64(0xFFFFFFFF00000000)


def passages(text: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash of the elected piece, first string and number of strings of every passage."""
    for begin in range(0, len(text) - length + 1, PART):
        part = text[begin : begin + PART + length - 1]
        eight = part.astype(np.uint64)
        for width in (1, 2, 4):
            eight = eight[:-width] | eight[width:] << np.uint64(8 * width)
        n = len(part) - PIECE + 1
        total = np.zeros(n, np.uint64)
        for j, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)):
            total += eight[8 * j : 8 * j + n] * np.uint64(factor)
            total ^= total >> np.uint64(29)
        pieces = mix(total)
        least, width, wanted = pieces & _HIGH | np.arange(n, dtype=np.uint64), 1, length - PIECE + 1
        while width < wanted:
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        elected = (least & ~_HIGH).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], elected[1:] != elected[:-1])))
        yield pieces[elected[first]], begin + first, np.diff(np.append(first, len(elected)))


def _bitmap(pieces: DataFrame) -> np.ndarray:
    """A bitmap of hashes, of fixed size; chance hits only cause needless comparisons."""
    spot = F.col("piece").bitwiseAND(BITMAP - 1)
    bits = pieces.select(F.shiftright(spot, 3).alias("byte"), F.expr("shiftleft(1, cast(piece & 7 as int))").alias("bit"))
    table, out = bits.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow(), np.zeros(BITMAP >> 3, np.uint8)
    out[table["byte"].to_numpy()] = table["bits"].to_numpy()
    return out


def _runs(flags: np.ndarray, length: int) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return [{"first": int(a), "last": int(b) + length - 1} for a, b in zip(edges[::2], edges[1::2])]


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with every byte removed that lies in a string of ``length`` bytes occurring elsewhere.

    Strings are compared as UTF-8 bytes, never across documents; occurrences may overlap or lie in one
    document, and all of them go, judged on the texts as they came in. Adds ``kept`` (the remaining bytes,
    binary: a character may be cut), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs), which replace
    columns of these names. Null and empty texts have 0 bytes. Repeated rows are occurrences
    like any others.
    """
    spark, folder = docs.sparkSession, new_job_dir(docs.sparkSession, "substring_dedup")
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*added)
    # The input row travels as one value, so that its columns can have any name.
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("_id"), F.xxhash64("text").alias("_key"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            found = [p for a, b in zip(offsets, offsets[1:]) for p, _, _ in passages(data[a:b], length)]
            keys, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["piece", "n"])

    pieces = docs.select("text").mapInArrow(count, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
    wanted = spark.sparkContext.broadcast(_bitmap(pieces.where("n > 1")))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[bytes] = set()  # a passage's bytes seldom leave a task twice
        for batch in batches:
            if len(sent) > REMEMBERED:
                sent.clear()
            data, offsets = text_buffer(batch.column(2))
            out: list[list] = [[], [], [], [], [], []]
            for row, (a, b) in enumerate(zip(offsets, offsets[1:])):
                for piece, first, n in passages(data[a:b], length):
                    spot = (piece & np.uint64(BITMAP - 1)).astype(np.int64)
                    for i in np.flatnonzero(wanted.value[spot >> 3] >> (spot & 7) & 1):
                        begin = int(first[i])
                        passage = data[a + begin : a + begin + int(n[i]) + length - 1].tobytes()
                        name = hashlib.blake2b(passage, digest_size=16).digest()
                        for column, x in zip(out, (row, int(piece[i : i + 1].view(np.int64)[0]), name, begin, None if name in sent else passage)):
                            column.append(x)
                        sent.add(name)
            own = pa.array(out[0], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(own), batch.column(1).take(own), pa.array(out[1], pa.int64()), pa.array(out[2], pa.binary()),
                 pa.array(out[3], pa.int64()), pa.array(out[4], pa.binary())],
                ["_id", "_key", "piece", "name", "begin", "passage"],
            )

    shape = "_id bigint, _key bigint, piece bigint, name binary, begin bigint, passage binary"
    rows.select("_id", "_key", "row.text").mapInArrow(collect, shape).write.option("compression", "zstd").parquet(f"{folder}/passages")
    met = spark.read.parquet(f"{folder}/passages")
    names = met.groupBy("piece", "name").agg(F.count("*").alias("copies"), F.max(F.length("passage")).alias("size"))
    names.write.parquet(f"{folder}/names")
    names = spark.read.parquet(f"{folder}/names")
    groups = names.groupBy("piece").agg(F.count("*").alias("n"), F.sum("copies").alias("copies"), F.sum("size").alias("bytes"))
    groups = groups.where("copies > 1")

    # A piece with a single passage settles it: every string of that passage occurs as often as the passage itself.
    runs = "name binary, runs array<struct<first:bigint,last:bigint>>"
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("first"), F.col("size").cast("bigint").alias("last")))
    single = names.where("copies > 1").join(groups.where("n = 1").select("piece"), "piece").select("name", whole.alias("runs"))

    # Bytes move only for pieces with several different passages.
    differing = groups.where("n > 1").select("piece", "n")
    met.where("passage IS NOT NULL").join(differing, "piece").groupBy("piece", "name").agg(
        F.first("n").alias("n"), F.first("passage").alias("passage")
    ).join(names.select("piece", "name", "copies"), ["piece", "name"]).write.option("compression", "zstd").parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    size = differing.where(f"n <= {HOT}").join(groups.select("piece", "bytes"), "piece").agg(F.sum("bytes")).first()[0] or 0
    parts = max(1, size // GROUP_BYTES)

    def compare(table: pa.Table) -> pa.Table:
        flags = repeated_starts(table["passage"].to_pylist(), table["copies"].to_numpy(), length)
        return pa.table({"name": table["name"], "runs": pa.array([_runs(f, length) for f in flags], pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))})

    part = F.pmod(F.xxhash64("piece"), F.lit(parts)).alias("part")
    compared = distinct.where(f"n <= {HOT}").select(part, "name", "copies", "passage").groupBy("part").applyInArrow(compare, runs)
    found = single.union(compared)

    # Pieces with very many different passages: count each string of theirs, whoever holds it.
    hot = distinct.where(f"n > {HOT}")
    strings = hot.select("name", "copies", F.posexplode(F.expr(f"transform(sequence(1, length(passage) - {length - 1}), i -> sha1(substring(passage, i, {length})))")).alias("at", "string"))
    again = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    alone = strings.join(again, "string").groupBy("name").agg(F.collect_list(F.struct(F.col("at").cast("bigint").alias("first"), (F.col("at") + length).cast("bigint").alias("last"))).alias("runs"))

    covered = met.select("_id", "_key", "name", "begin").join(found.union(alone).where(F.size("runs") > 0), "name")
    absolute = F.transform("runs", lambda r: F.struct((r["first"] + F.col("begin")).alias("first"), (r["last"] + F.col("begin")).alias("last")))
    gone = covered.select("_id", "_key", F.explode(absolute).alias("run")).groupBy("_id", "_key").agg(F.collect_set("run").alias("_runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(pc.struct_field(batch.column(0), "text"))
            out: list[list] = [[], [], [], []]
            for a, b, spans in zip(offsets, offsets[1:], batch.column(1)):
                keep = np.ones(b - a, bool)
                for run in spans.as_py() or []:
                    keep[run["first"] : run["last"]] = False
                edges = np.diff(np.concatenate(([1], keep.view(np.int8))))
                for column, x in zip(out, (data[a:b][keep].tobytes(), int(b - a), int((~keep).sum()), int((edges == -1).sum()))):
                    column.append(x)
            columns = [pa.array(out[0], pa.binary()), *(pa.array(x, pa.int64()) for x in out[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["row", *added])

    joined = rows.join(gone, ["_id", "_key"], "left").select("row", "_runs")
    counts = StructType.fromDDL("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    return joined.mapInArrow(cut, StructType([joined.schema["row"], *counts])).select("row.*", *added)
