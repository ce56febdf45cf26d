"""Exact k nearest vectors by inner product, with vector approximations.

Each vector is also kept as small cells: one signed byte per component and the cell width. For
any query the cells give a lower and an upper bound of the inner product. The scan reads cells
alone; exact vectors are read only where the upper bound reaches the k-th best lower bound, so
nothing that could belong to the result is passed over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task compares at a time. Memory follows from these, not from the table.
VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 1_024

#: Products of vectors with a component beyond this are added up as decimals, since their sum could leave 64 bits.
LARGE = 1 << 25


def _bounds(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Candidates of one block of vectors for one block of queries, with their bounds."""
    out = []
    ids, widths = vectors["vec_id"].to_numpy(), vectors["width"].to_numpy().astype(np.float64)
    cells = [np.frombuffer(x, np.int8) for x in vectors["cells"].to_pylist()]
    sizes = np.array([len(c) for c in cells])
    own = queries["vector"].to_pylist()
    query_ids, query_sizes = queries["query_id"].to_numpy(), np.array([len(q) for q in own])
    for size in np.intersect1d(sizes, query_sizes):
        at, asked = np.flatnonzero(sizes == size), np.flatnonzero(query_sizes == size)
        matrix = np.stack([cells[i] for i in at]).astype(np.float64) * widths[at, None]
        wanted = np.array([own[i] for i in asked], np.float64).reshape(len(asked), size)
        middle = wanted @ matrix.T
        slack = np.outer(np.abs(wanted).sum(1), np.where(widths[at] > 1, widths[at] / 2, 0)) + np.abs(middle) * 1e-12
        middle[query_ids[asked][:, None] == ids[at][None, :]] = -np.inf
        low, high = middle - slack, middle + slack
        least = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(asked), -np.inf)
        row, column = np.nonzero((high >= least[:, None]) & np.isfinite(low))
        out.append((query_ids[asked][row], ids[at][column], low[row, column], high[row, column]))
    columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2
    return pa.table(dict(zip(["query_id", "vec_id", "low", "high"], columns)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` (bigint) and ``vector`` (array<bigint>). Returns ``query_id, rank, vec_id,
    score``, ranks from 1, ties by smaller ``vec_id``; fewer rows if there are fewer vectors. A query
    never finds the vector of its own id.

    Left out: null ids, null vectors, and vectors with a null component. A score beyond 64 bits counts for the ranks but
    comes as null. Rows that repeat an id count once (their smallest vector). Only vectors of equal
    length are compared. Empty tables give an empty result.
    """
    usable = F.expr("vec_id is not null and forall(vector, x -> x is not null)")
    vectors = vectors.select("vec_id", "vector").where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = queries.select("vec_id", "vector").where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("wanted"))
    n_vectors, n_queries = vectors.count(), queries.count()
    blocks, query_blocks = -(-n_vectors // VECTORS_PER_BLOCK) or 1, -(-n_queries // QUERIES_PER_BLOCK) or 1

    largest = F.greatest(F.array_max(F.transform("vector", F.abs)), F.lit(1))
    cells = vectors.withColumn("width", F.ceil(largest / 127)).select(
        "vec_id", "width", F.expr("transform(vector, x -> cast(round(x / width) as tinyint))").alias("cells")
    )
    packed = F.unhex(F.array_join(F.transform("cells", lambda c: F.lpad(F.hex(c.cast("int").bitwiseAND(255)), 2, "0")), ""))
    left = cells.select(
        "vec_id", F.coalesce("width", F.lit(1)).alias("width"), packed.alias("cells"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
    )
    right = queries.select(
        "query_id", F.col("wanted").alias("vector"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"),
        F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int").alias("query_block"),
    )
    near = (
        left.groupBy("block", "query_block")
        .cogroup(right.groupBy("block", "query_block"))
        .applyInArrow(lambda v, q: _bounds(v, q, k), "query_id bigint, vec_id bigint, low double, high double")
    )
    # The blocks' candidates, a little over k for each, settle the bound over all blocks.
    best = Window.partitionBy("query_id").orderBy(F.desc("low"), "vec_id")
    least = F.min(F.when(F.col("place") <= k, F.col("low"))).over(Window.partitionBy("query_id"))
    read = near.withColumn("place", F.row_number().over(best)).withColumn("least", least).where("high >= least")
    scored = read.join(vectors, "vec_id").join(queries, "query_id")
    total = lambda kind: F.expr(f"aggregate(zip_with(vector, wanted, (x, y) -> cast(x as {kind}) * y), cast(0 as {kind}), (a, b) -> cast(a + b as {kind}))")
    small = F.expr(f"forall(vector, x -> x between -{LARGE} and {LARGE}) and forall(wanted, x -> x between -{LARGE} and {LARGE})")
    score = F.when(small, total("bigint").cast("decimal(38,0)")).otherwise(total("decimal(38,0)"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scored.select("query_id", "vec_id", score.alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("score").try_cast("bigint").alias("score"))
