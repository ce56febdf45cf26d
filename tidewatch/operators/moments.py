"""Frequency moments of a key column, exact and sketched.

For counts ``c_k`` of each key ``k``: ``F0`` is the number of distinct keys, ``F1`` the sum
of counts and ``F2`` the sum of squared counts (the "surprise number" of the key skew).

The sketched form keeps memory per task independent of the number of keys:

* ``F0`` with a DataSketches HyperLogLog sketch (``hll_sketch_agg``, 2^14 registers: a
  relative standard error of about 0.8%);
* ``F2`` with a count sketch (the fast AMS estimator): each key hashes to one of ``width``
  cells in each of ``depth`` rows and adds a +1/-1 sign; the sum of squared cell totals of
  a row estimates ``F2`` with a relative standard error of about ``sqrt(2 / width)``, and
  the median over the rows guards against an unlucky hash. The cell totals are an
  ordinary aggregate with at most ``depth * width`` groups, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_WIDTH = 1 << 14
SKETCH_DEPTH = 5


def exact_moments(df: DataFrame, key: str) -> DataFrame:
    """One row ``f0, f1, f2`` (bigint) from the rows of ``df`` (already free of copies)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return counts.agg(
        F.count(F.lit(1)).alias("f0"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("f1"),
        F.coalesce(F.sum(F.col("c") * F.col("c")), F.lit(0)).cast("long").alias("f2"),
    )


def sketched_moments(
    df: DataFrame,
    key: str,
    lg_registers: int = 14,
    width: int = SKETCH_WIDTH,
    depth: int = SKETCH_DEPTH,
) -> DataFrame:
    """One row ``f0`` (HLL estimate), ``f1`` (exact count), ``f2`` (count-sketch estimate)."""
    if width & (width - 1):
        raise ValueError("width must be a power of two")
    rows = df.select(F.col(key).alias("k"), F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    h = F.xxhash64(F.col("k"), F.col("row"))
    cells = rows.groupBy("row", h.bitwiseAND(F.lit(width - 1)).alias("cell")).agg(
        F.sum(F.when(h < 0, -1).otherwise(1)).alias("total")
    )
    per_row = cells.groupBy("row").agg(F.sum(F.col("total").cast("double") ** 2).alias("est"))
    f2 = per_row.agg(F.median("est").alias("f2"))
    f0 = F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_registers)).cast("double")
    f0f1 = df.agg(f0.alias("f0"), F.count(F.lit(1)).alias("f1"))
    # Both sides are single rows; stack them and take each column's only value.
    stacked = f0f1.select("f0", "f1", F.lit(None).cast("double").alias("f2")).unionByName(
        f2.select(F.lit(None).cast("double").alias("f0"), F.lit(None).cast("long").alias("f1"), "f2")
    )
    return stacked.agg(F.max("f0").alias("f0"), F.max("f1").alias("f1"), F.max("f2").alias("f2"))


def distinct_per_hour(df: DataFrame, key: str, ts: str = "timestamp", rsd: float = 0.02) -> DataFrame:
    """``hour_start, sensors``: HLL++ estimate of distinct ``key`` per UTC hour of ``ts``."""
    hour = (F.col(ts) - F.pmod(ts, F.lit(3_600_000))).alias("hour_start")
    return df.groupBy(hour).agg(F.approx_count_distinct(key, rsd).cast("double").alias("sensors"))
