"""Event time: lateness audits against a bounded-delay watermark, and tumbling windows.

The watermark of an input follows its arrival order (``seq``) over all keys together: for
each row it is the largest event time among *earlier arrivals* minus the delay. The table
form keeps every row and marks it, which is what a stream would see row by row. The running
maximum is computed with the bucketed scan: a maximum per ``seq`` range, a prefix maximum
over the (small) table of ranges, and a window inside each range - never one window over
the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.ordered import ScanSpec, ordered_scan, plan_buckets

HOUR_MS = 3_600_000


def lateness_audit(
    df: DataFrame,
    delay_ms: int,
    floor_at_zero: bool = False,
    rows_per_bucket: int | None = None,
    carried_max: int | None = None,
) -> DataFrame:
    """Add ``watermark`` and ``is_late`` to every distinct ``seq`` of ``df``.

    ``watermark`` is the largest ``timestamp`` among rows with a smaller ``seq`` minus
    ``delay_ms``; null for the first arrival. With ``floor_at_zero`` the largest time starts
    at 0, so the first arrival gets ``-delay_ms`` (a generator that seeds its maximum with
    0). ``is_late`` is ``timestamp <= watermark``, false when there is no watermark.
    ``carried_max`` is the largest event time of arrivals before ``df`` (a stream's
    earlier micro-batches).
    """
    buckets = plan_buckets(df, "seq", rows_per_bucket)
    s = ordered_scan(df, [], ["seq"], buckets, ScanSpec(max_before={"_seen": "timestamp"}, distinct_on="seq"))
    seen = F.col("_seen")
    if carried_max is not None:
        seen = F.greatest(seen, F.lit(int(carried_max)).cast("long"))
    if floor_at_zero:
        seen = F.greatest(F.coalesce(seen, F.lit(0)), F.lit(0))
    watermark = (seen - F.lit(delay_ms)).cast("long")
    out = s.withColumn("watermark", watermark).drop("_seen")
    return out.withColumn("is_late", F.coalesce(F.col("timestamp") <= F.col("watermark"), F.lit(False)))


def hourly_lateness(audited: DataFrame) -> DataFrame:
    """Per UTC hour of event time: rows, late rows and the worst lateness (watermark - timestamp)."""
    hour = (F.col("timestamp") - F.pmod("timestamp", F.lit(HOUR_MS))).alias("hour_start")
    lateness = F.when(F.col("is_late"), F.col("watermark") - F.col("timestamp"))
    return audited.groupBy(hour).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("is_late"), 1)).alias("n_late"),
        F.max(lateness).alias("max_lateness_ms"),
    )


def lateness_by_key(audited: DataFrame, key: str = "id") -> DataFrame:
    """Per key: rows, late rows, the share that is late and the worst lateness."""
    lateness = F.when(F.col("is_late"), F.col("watermark") - F.col("timestamp"))
    out = audited.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("is_late"), 1)).alias("n_late"),
        F.max(lateness).alias("max_lateness_ms"),
    )
    return out.withColumn("late_share", F.col("n_late") / F.col("n_rows"))


def window_start(ts: str, size_ms: int, offset_ms: int):
    """Start of the tumbling window holding ``ts``: ``offset + k * size`` from epoch 0."""
    c = F.col(ts)
    return c - F.pmod(c - F.lit(offset_ms), F.lit(size_ms))


def tumbling_window_stats(
    readings: DataFrame,
    size_ms: int = 10_000,
    offset_ms: int = 1_000,
) -> DataFrame:
    """Count, minimum and maximum reading per sensor and tumbling event-time window.

    Windows are ``[start, start + size)`` with ``start = offset + k * size``. Null and NaN
    readings are ignored; late rows count like others; copies of a ``seq`` count once.
    Copies are removed by a shuffle on ``seq`` (spread evenly whatever the sensor skew),
    after which the window aggregate combines map-side, so a hot sensor costs one partial
    row per task and window.
    """
    r = readings.where(F.col("reading").isNotNull() & ~F.isnan("reading")).select("seq", "id", "reading", "timestamp")
    r = r.dropDuplicates(["seq"])
    start = window_start("timestamp", size_ms, offset_ms)
    out = r.groupBy("id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading")
    )
    return out.select(
        "id", "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "n", "min_reading", "max_reading"
    )
