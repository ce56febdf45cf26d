"""Near-duplicate documents: a Jaccard self-join of word shingles with adaptive prefixes.

Shingles are put in one global order, rare ones first. Two sets that share enough also share a token
in their first few, so only these prefixes are compared. A prefix that is longer by k - 1 tokens
must share k of them: documents whose prefixes hold frequent shingles take longer prefixes and
are compared only with documents that match several times.

Documents with equal sets are one node of the link graph. Large groups of near copies are joined
first, by comparing each node with a hub that shares its smallest hashes: as many comparisons
as members. The prefix join then considers every pair that still lies in different components,
so no link is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.textops import mix, row_slices, row_words, shingles, text_buffer
from tidewatch.session import new_job_dir

SHINGLE = 5
#: Least Jaccard similarity in percent.
PERCENT = 75
#: Counters of the frequency estimate; what is broadcast is one byte for each.
COUNTERS = 1 << 22
#: Parts in which the counters of all tasks are added up.
PARTS = 64
#: Longest extension of a prefix, and the cost of verifying a pair in tokens read.
LEVELS = 4
VERIFY = 50
#: Smallest shingle hashes of a set that look for its hubs, and how many hubs it is compared with.
SAMPLE = 8
HUBS = 2

#: Bits of the bitmap that selects the sets to compare (2 ** 26 bits: 8 MB).
BITMAP = 1 << 26

_LOW = np.uint64(56)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Per row, its distinct shingles as sorted 56-bit hashes."""
    for a, b in row_slices(offsets):
        words, first = row_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        for i in range(b - a):
            own = words[first[i] : first[i + 1]]
            yield np.unique(shingles(own, min(SHINGLE, len(own))) >> np.uint64(8)) if len(own) else own


def node_of(tokens: np.ndarray) -> int:
    """A set's identity: a hash of its members in any order (no members: 0)."""
    return int((mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))).astype(np.int64)) if len(tokens) else 0


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node and set size of every document; each task's last rows have its shingle counts in parts."""
    counts, names = np.zeros(COUNTERS, np.uint32), ["doc_id", "node", "n_shingles", "sample", "part", "counts"]
    for batch in batches:
        nodes, sizes, samples = [], [], []
        for tokens in shingle_sets(*text_buffer(batch.column(1))):
            nodes.append(node_of(tokens))
            sizes.append(len(tokens))
            samples.append(np.sort(mix(tokens))[:SAMPLE].astype(np.int64))
            np.add.at(counts, (tokens & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(samples, pa.list_(pa.int64())), pa.nulls(len(nodes), pa.int32()), pa.nulls(len(nodes), pa.binary())], names
        )
    packed = pa.array([_pack(x) for x in np.split(counts, PARTS)])
    nothing = [pa.nulls(PARTS, t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))]
    yield pa.RecordBatch.from_arrays([*nothing, pa.array(np.arange(PARTS, dtype=np.int32)), packed], names)


def _pack(counts: np.ndarray) -> bytes:
    """Compress counters, most of which are small or 0."""
    return zlib.compress(counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(raw), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _frequency_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part, the binary logarithm of each counter's sum over all tasks, rounded up, and the sum of them all."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            totals[part] = totals.get(part, 0) + _unpack(counts.as_py()).astype(np.float64)
    classes = [np.ceil(np.log2(np.maximum(x, 1))).astype(np.uint8).tobytes() for x in totals.values()]
    columns = [pa.array(totals, pa.int32()), pa.array(classes, pa.binary()), pa.array([x.sum() for x in totals.values()], pa.float64())]
    yield pa.RecordBatch.from_arrays(columns, ["part", "classes", "total"])


def _needed(size: int) -> int:
    """Shingles that a partner must share with a set of this size at least."""
    return -(-PERCENT * size // 100)


def _prefix(tokens: np.ndarray, classes: np.ndarray, background: float) -> tuple[np.ndarray, int]:
    """A set's prefix, rare shingles first, and how many matches in it make a candidate.

    The estimate charges every level its postings and, since each candidate uses up as many
    of them as matches are required, the verification of postings / level pairs.
    """
    rank = classes[(tokens & np.uint64(COUNTERS - 1)).astype(np.int64)]
    order = np.argsort((rank.astype(np.uint64) << _LOW) | tokens)
    base, most = len(tokens) - _needed(len(tokens)), min(LEVELS, _needed(len(tokens)))
    cost = np.cumsum(np.maximum(np.exp2(rank[order[: base + most]].astype(np.float64)) - background, 1))[base:]
    level = int(np.argmin(cost * (1 + VERIFY / np.arange(1, most + 1)))) + 1
    return tokens[order[: base + level]], level


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep tokens that several nodes have, from rows sorted by token and node."""
    held: pa.Table | None = None  # the first row of a token that may go on in the next batch
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        token, node = table["token"].to_numpy(), table["node"].to_numpy()
        begins = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
        group = np.cumsum(np.concatenate(([0], token[1:] != token[:-1])))
        least = node[begins][group]
        fresh = np.concatenate(([True], (token[1:] != token[:-1]) | (node[1:] != node[:-1])))
        several = np.maximum.reduceat(node != least, begins)[group]
        keep = fresh & several
        last = begins[-1]
        if held is not None and held["sent"][0].as_py() and token[0] == held["token"][0].as_py():
            keep[0] = False  # it went out with the previous batch
        out = table.filter(pa.array(keep)).drop_columns(["sent"])
        yield from out.to_batches()
        sent = bool(several[last]) or (last == 0 and bool(table["sent"][0].as_py()))
        held = table.slice(last, 1).set_column(table.schema.get_field_index("sent"), "sent", pa.array([sent]))


def _bitmap(nodes: DataFrame) -> np.ndarray:
    """A bitmap of hashed nodes. Its size is fixed; a chance hit only makes a set that nobody asks for."""
    spot = F.col("node").bitwiseAND(BITMAP - 1)
    pages = nodes.groupBy(F.shiftright(spot, 15).alias("page")).agg(F.bitmap_construct_agg(spot.bitwiseAND(32767)).alias("bits"))
    out = np.zeros((BITMAP >> 15, 4096), np.uint8)
    for page, bits in pages.collect():  # 2048 rows at most
        out[page] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate((x, y)), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            keep[i] = 100 * common >= PERCENT * (len(x) + len(y) - common)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are split at white space and compared in lower case (A to Z). A text with fewer than five
    words is one shingle. Documents are linked from 75 % Jaccard similarity on; ``component_id`` is the smallest
    ``doc_id`` that links lead to. Null and empty texts have no shingles and stand alone. Rows that
    repeat a ``doc_id`` each count as a document; a null id is never the smallest unless alone.
    """
    spark, folder = docs.sparkSession, new_job_dir(docs.sparkSession, "near_duplicates")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows.mapInArrow(_summarize, "doc_id bigint, node bigint, n_shingles bigint, sample array<bigint>, part int, counts binary").write.parquet(f"{folder}/nodes")
    summary = spark.read.parquet(f"{folder}/nodes")
    members = summary.where("n_shingles is not null").select("doc_id", "node", "n_shingles")
    counts = summary.where("part is not null").select("part", "counts").repartition("part")
    parts = sorted(counts.mapInArrow(_frequency_classes, "part int, classes binary, total double").collect())  # one byte per counter
    ranks = np.frombuffer(b"".join(bytes(x.classes) for x in parts), np.uint8)
    classes = spark.sparkContext.broadcast((ranks, 2 * sum(x.total for x in parts) / COUNTERS))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, background = classes.value
        seen: set[int] = set()  # copies within a task send their prefix once
        for batch in batches:
            parts, nodes, sizes, levels = [np.zeros(0, np.uint64)], [], [], []
            for tokens in shingle_sets(*text_buffer(batch.column(0))):
                node = node_of(tokens)
                if len(tokens) and node not in seen:
                    seen.add(node)
                    prefix, level = _prefix(tokens, ranks, background)
                    parts.append(prefix)
                    nodes.append(node)
                    sizes.append(len(tokens))
                    levels.append(level)
            lengths = np.array([len(p) for p in parts[1:]], np.int64)
            place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            size, level = np.repeat(np.array(sizes, np.int64), lengths), np.repeat(np.array(levels, np.int64), lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(parts).astype(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), lengths)),
                 pa.array(size << 34 | place << 3 | level), pa.array(np.zeros(len(size), bool))],
                ["token", "node", "about", "sent"],
            )

    shape = "token bigint, node bigint, about bigint, sent boolean"
    sorted_rows = rows.select("text").mapInArrow(prefixes, shape).repartition("token").sortWithinPartitions("token", "node")
    sorted_rows.mapInArrow(_shared, "token bigint, node bigint, about bigint").write.parquet(f"{folder}/shared")
    classes.destroy()
    shared = spark.read.parquet(f"{folder}/shared").selectExpr(
        "token", "node", "about >> 34 as size", "(about >> 3) & 2147483647 as place", "about & 7 as level"
    )

    def verify(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose sets are similar enough. Sets are made again, from the texts, for their nodes."""
        pairs.write.parquet(f"{folder}/{name}_pairs")
        pairs = spark.read.parquet(f"{folder}/{name}_pairs")
        wanted = spark.sparkContext.broadcast(_bitmap(pairs.select(F.explode(F.array("a", "b")).alias("node"))))

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sent: set[int] = set()
            for batch in batches:
                nodes, found = [], []
                for tokens in shingle_sets(*text_buffer(batch.column(0))):
                    node = node_of(tokens)
                    spot = node & (BITMAP - 1)
                    if len(tokens) and node not in sent and wanted.value[spot >> 3] >> (spot & 7) & 1:
                        sent.add(node)
                        nodes.append(node)
                        found.append(tokens.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(found, pa.binary())], ["node", "tokens"])

        rows.select("text").mapInArrow(sets, "node bigint, tokens binary").write.parquet(f"{folder}/{name}_sets")
        wanted.destroy()
        tokens = spark.read.parquet(f"{folder}/{name}_sets").dropDuplicates(["node"])
        both = pairs.join(tokens.toDF("a", "x"), "a").join(tokens.toDF("b", "y"), "b").select("a", "b", "x", "y")
        both.mapInArrow(_similar, "a bigint, b bigint").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = None
    samples = summary.where("n_shingles > 0").select("node", F.explode("sample").alias("token")).distinct()
    for turn in range(HUBS):
        # Nodes that a hub has taken in sit the next turn out.
        free = samples if links is None else samples.join(links.select(F.col("a").alias("node")).distinct(), "node", "left_anti")
        hubs = samples.groupBy("token").agg(F.min_by("node", F.xxhash64("node", F.lit(turn))).alias("hub"), F.count("*").alias("n")).where("n > 1")
        met = free.join(hubs.drop("n"), "token").where("node <> hub").groupBy("node", "hub").agg(F.count("*").alias("n"))
        best = met.where("n > 1").groupBy(F.col("node").alias("a")).agg(F.max_by("hub", F.struct("n", "hub")).alias("b"))
        found = verify(best, f"hubs_{turn}")
        links = found if links is None else links.union(found)
    groups = connected_components(links)

    placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    apart = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_rows = placed.join(apart.select("token"), "token")
    x = open_rows.toDF("token", *[f"{c}_x" for c in open_rows.columns[1:]])
    y = open_rows.toDF("token", *[f"{c}_y" for c in open_rows.columns[1:]])
    level = F.least("level_x", "level_y")
    # What the two sizes together ask for is more than either alone, so the prefixes shrink again.
    need = F.expr(f"({PERCENT} * (size_x + size_y) + {99 + PERCENT}) div {100 + PERCENT}")
    within = lambda s: F.col(f"place_{s}") < F.col(f"size_{s}") - need + level
    rest = F.least(F.col("size_x") - F.col("place_x"), F.col("size_y") - F.col("place_y"))
    fits = (F.col("component_x") < F.col("component_y")) & (F.least("size_x", "size_y") >= need)
    pairs = x.join(y, "token").where(fits & within("x") & within("y"))
    # Before its first common token a pair shares nothing, so that token must leave room for enough.
    pairs = pairs.groupBy(F.col("node_x").alias("a"), F.col("node_y").alias("b")).agg(
        F.count("*").alias("n"), F.first(level).alias("level"), F.max(rest).alias("rest"), F.first(need).alias("need")
    )
    second = verify(pairs.where("n >= level and rest >= need").select("a", "b"), "second")
    joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(second)
    final = connected_components(joined)

    named = members.join(final, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    out = named.join(least, "component", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", own.alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates (the one with the smallest id), columns unchanged.

    Rows that share the id that stays are one document and all stay; rows without an id stay too.
    """
    groups = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)
