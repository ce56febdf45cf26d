"""Hard negatives for contrastive training, scored by the method of the Four Russians.

A candidate's whole numbers are kept as bit planes: one byte holds a bit of eight neighbouring components. For an anchor, a
table of 256 entries per group of eight components holds the sum of every subset of them. An inner product is then a
lookup for each byte, and the planes' sums are shifted and added: exact, without a multiplication.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import new_job_dir

#: Candidates and anchors that one task compares at a time. Memory follows from these, not from the table.
CANDIDATES_PER_BLOCK = 16_384
ANCHORS_PER_BLOCK = 1_024

#: Candidates and anchors scored at once, so that tables and sums stay in the processor's cache.
_ROWS, _COLUMNS = 2_048, 64


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes ``[plane, group, row]`` of whole numbers in two's complement; the last plane is the sign."""
    rows, size = values.shape
    width = int(max(values.max(initial=0), ~values.min(initial=0))).bit_length() + 1
    padded = np.zeros((rows, -(-size // 8) * 8), np.int64)
    padded[:, :size] = values
    planes = [np.packbits((padded >> bit) & 1 != 0, axis=1, bitorder="little").T for bit in range(width)]
    return np.ascontiguousarray(np.stack(planes))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums ``[group, subset, anchor]`` over every subset of eight neighbouring components."""
    count, size = anchors.shape
    padded = np.zeros((count, -(-size // 8) * 8), np.int64)
    padded[:, :size] = anchors
    groups = padded.T.reshape(-1, 8, count)
    sums = np.zeros((len(groups), 256, count), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit : bit + 1]
    return sums


def scores(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products ``[row, anchor]``, exact wherever they fit 64 bits."""
    rows = planes.shape[2]
    out = np.zeros((rows, len(anchors)), np.int64)
    reach = int(np.abs(anchors).sum(axis=1, dtype=np.float64).max(initial=0)) << len(planes)
    for left in range(0, len(anchors), _COLUMNS):
        tables = subset_sums(anchors[left : left + _COLUMNS]).astype(np.int32 if reach < 2**31 else np.int64)
        for top in range(0, rows, _ROWS):
            part = planes[:, :, top : top + _ROWS]
            total = np.zeros((part.shape[2], tables.shape[2]), tables.dtype)
            found = np.empty_like(total)
            for plane in range(len(planes) - 1, -1, -1):
                total <<= 1
                for group, table in enumerate(tables):
                    np.take(table, part[plane, group], axis=0, out=found, mode="clip")
                    if plane == len(planes) - 1:
                        total -= found
                    else:
                        total += found
            out[top : top + _ROWS, left : left + _COLUMNS] = total
    return out


def _best(points: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest of ``points``, ties to the front."""
    if len(points) > k:
        least = np.partition(points, -k)[-k]
        above, equal = np.flatnonzero(points > least), np.flatnonzero(points == least)
        return np.concatenate([above, equal[: k - len(above)]])
    return np.arange(len(points))


def _matrix(column: pa.ChunkedArray, rows: np.ndarray, size: int) -> np.ndarray:
    values = column.take(pa.array(rows)).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.int64).reshape(len(rows), size)


def _compare(candidates: pa.Table, anchors: pa.Table, pick) -> pa.Table:
    """Rows ``(anchor_id, positive_id, positive_score, vec_id, score)`` that ``pick`` takes from a block of candidates.

    It is asked about an anchor and the candidates of one label at a time, in the order of their ids.
    """
    order = np.argsort(candidates["vec_id"].to_numpy(), kind="stable")
    ids, labels = candidates["vec_id"].to_numpy()[order], candidates["label"].to_numpy()[order]
    sizes, asked = candidates["size"].to_numpy()[order], anchors["size"].to_numpy()
    wanted_labels, found = anchors["label"].to_numpy(), []
    rows = anchors.drop_columns(["vector"]).to_pylist()
    for size in np.intersect1d(sizes, asked):
        alike = np.flatnonzero(sizes == size)
        for label in np.unique(labels[alike]):
            at = alike[labels[alike] == label]
            planes = bit_planes(_matrix(candidates["vector"], order[at], size))
            mine = np.flatnonzero((asked == size) & ((wanted_labels == label) == pick.same_label))
            points = scores(planes, _matrix(anchors["vector"], mine, size))
            for column, anchor in enumerate(mine):
                found += pick(rows[anchor], ids[at], points[:, column])
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
    return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(names)})


class _Positives:
    """The anchor's best candidates of its own label."""

    same_label = True

    def __init__(self, k: int):
        self.k = k

    def __call__(self, anchor: dict, ids: np.ndarray, points: np.ndarray) -> list[tuple]:
        others = np.flatnonzero(ids != anchor["anchor_id"])
        best = others[_best(points[others], self.k)]
        return [(anchor["anchor_id"], None, None, i, s) for i, s in zip(ids[best].tolist(), points[best].tolist())]


class _Negatives:
    """For each positive, the best candidates of other labels from ``percent`` of its score up to the score itself."""

    same_label = False

    def __init__(self, k: int, percent: int):
        self.k, self.percent = k, percent

    def __call__(self, anchor: dict, ids: np.ndarray, points: np.ndarray) -> list[tuple]:
        found = []
        for positive in anchor["positives"]:
            high = positive["score"]
            low = -(-self.percent * high // 100)
            band = np.flatnonzero((points >= low) & (points <= high))
            best = band[_best(points[band], self.k)]
            found += [(anchor["anchor_id"], positive["vec_id"], high, i, s) for i, s in zip(ids[best].tolist(), points[best].tolist())]
        return found


_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def _search(candidates: DataFrame, anchors: DataFrame, blocks: int, anchor_blocks: int, pick) -> DataFrame:
    """Compare every block of candidates with every block of anchors."""
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    left = candidates.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("anchor_block", numbers(anchor_blocks))
    right = anchors.withColumn("anchor_block", F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_blocks))).withColumn("block", numbers(blocks))
    keys = ["block", "anchor_block"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(lambda c, a: _compare(c, a, pick), _FOUND)


def _top(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each key; Spark cuts each task's rows to ``k`` before it moves them."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, steps: int = 256
) -> DataFrame:
    """Rows of other labels that score nearly as high for an anchor as its best rows of the same label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; a component x counts as ``floor(steps * x)``, and scores are
    inner products of these whole numbers. An anchor's positives are its ``positives`` best other rows of its label. For
    each, up to ``negatives`` best rows of other labels follow that score at least ``percent`` of the positive and no more
    than it. Ties go to the smaller ``vec_id``. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Left out: null ids, labels and vectors, and vectors with a null or non-finite component. Rows that repeat an id count
    once (smallest label, then smallest vector). Only vectors of equal length are compared. Other columns are ignored.
    An empty table gives an empty result. Scores must fit 64 bits.
    """
    spark, folder = vectors.sparkSession, new_job_dir(vectors.sparkSession, "hard_negatives")
    finite = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    usable = vectors.where(F.expr(f"vec_id IS NOT NULL AND label IS NOT NULL AND {finite}"))
    whole = F.expr(f"transform(embedding, x -> floor(cast(x AS double) * {int(steps)}))")
    once = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    once = once.select("vec_id", F.col("row.label").cast("bigint").alias("label"), F.col("row.embedding").alias("embedding"))
    once = once.select("vec_id", "label", F.size("embedding").cast("bigint").alias("size"), whole.alias("vector"))
    once.write.parquet(f"{folder}/vectors")
    candidates = spark.read.parquet(f"{folder}/vectors")
    anchors = spark.read.parquet(f"{folder}/vectors").where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    blocks = -(-candidates.count() // CANDIDATES_PER_BLOCK) or 1
    anchor_blocks = -(-anchors.count() // ANCHORS_PER_BLOCK) or 1

    near = _top(_search(candidates, anchors, blocks, anchor_blocks, _Positives(positives)), ["anchor_id"], positives)
    known = near.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = _search(candidates, anchors.join(known, "anchor_id"), blocks, anchor_blocks, _Negatives(negatives, percent))
    return _top(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
