"""Tables that reports on sensor readings start from: cleaned readings, corrections, outliers and an hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.eventtime import HOUR_MS, lateness_audit, window_start


def _usable(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("reading").isNotNull() & ~F.isnan("reading"))


def trace_sensors(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings with the registered sensor that their id stands for, and its location.

    An id that isn't registered may be written with blanks around it or leading zeros: its plain form counts if that is
    registered. Of several entries of a sensor the latest counts. Ids are looked up once each, so that a busy sensor's
    readings meet one small table. Adds ``sensor_id, registered, location``.
    """
    entries = registry.groupBy("sensor_id").agg(F.max_by(F.struct("location"), "entry_id").alias("entry"))
    plain = F.regexp_replace(F.trim(F.col("id")), r"(?s)\A0+(?=.)", "")
    ids = readings.select("id").distinct().withColumn("plain", plain)
    exact = entries.select(F.col("sensor_id").alias("id"), F.col("entry").alias("exact"))
    similar = entries.select(F.col("sensor_id").alias("plain"), F.col("entry").alias("similar"))
    traced = ids.join(exact, "id", "left").join(similar, "plain", "left")
    entry = F.coalesce("exact", "similar")
    traced = traced.select(
        "id",
        F.when(F.col("exact").isNull() & F.col("similar").isNotNull(), F.col("plain")).otherwise(F.col("id")).alias("sensor_id"),
        entry.isNotNull().alias("registered"),
        entry["location"].alias("location"),
    )
    return readings.join(traced, "id")


def late_corrections(readings: DataFrame, size_ms: int = 10_000, offset_ms: int = 1_000, delay_ms: int = 1_000) -> DataFrame:
    """Windows that late readings belong to: the statistics published without them, and the right ones.

    A window was published once the watermark, ``delay_ms`` behind the latest event time of earlier arrivals, had reached its
    last millisecond. Output: ``id, window_start, published_n, published_min, published_max, n, min_reading, max_reading``.
    """
    rows = _usable(lateness_audit(readings.select("seq", "id", "reading", "timestamp"), delay_ms))
    start = window_start("timestamp", size_ms, offset_ms)
    rows = rows.select("id", "reading", start.alias("window_start"), F.coalesce(start + F.lit(size_ms - 1) > F.col("watermark"), F.lit(True)).alias("timely"))
    published = F.when(F.col("timely"), F.col("reading"))
    windows = rows.groupBy("id", "window_start").agg(
        F.count(published).alias("published_n"),
        F.min(published).alias("published_min"),
        F.max(published).alias("published_max"),
        F.count("reading").alias("n"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
    )
    return windows.where(F.col("n") > F.col("published_n"))


def unusual_readings(readings: DataFrame, limit: float = 10.0) -> DataFrame:
    """Readings more than ``limit`` from the median of their sensor at that UTC hour of the day.

    Medians come from counts of equal readings, which are combined before rows move. ``readings`` must be free of
    copies. Output: ``seq, id, timestamp, reading, usual, deviation``.
    """
    rows = _usable(readings).where(F.abs("reading") < F.lit(float("inf")))
    rows = rows.select("seq", "id", "timestamp", "reading", F.floor(F.pmod("timestamp", F.lit(24 * HOUR_MS)) / F.lit(HOUR_MS)).alias("hour"))
    counts = rows.groupBy("id", "hour", F.col("reading").cast("double").alias("value")).agg(F.count(F.lit(1)).alias("times"))
    usual = counts.groupBy("id", "hour").agg(F.percentile("value", 0.5, F.col("times")).alias("usual"))
    found = rows.join(usual, ["id", "hour"]).withColumn("deviation", F.col("reading").cast("double") - F.col("usual"))
    return found.where(F.abs("deviation") > F.lit(limit)).select("seq", "id", "timestamp", "reading", "usual", "deviation")


def hourly_series(readings: DataFrame) -> DataFrame:
    """Each sensor's last known reading at every hour in which any sensor reported, from its own first hour on.

    ``readings`` must be free of copies. A sensor's hours are aggregated first; only those rows are stretched over the hours
    that follow. Output: ``id, hour_start, readings, reading, reading_ts``.
    """
    hour = (F.col("timestamp") - F.pmod("timestamp", F.lit(HOUR_MS))).alias("hour_start")
    latest = F.max(F.struct("timestamp", "seq", "reading")).alias("latest")
    hours = _usable(readings).groupBy("id", hour).agg(F.count(F.lit(1)).alias("readings"), latest)
    # The latest reading by event time so far is that of the hour itself, so silent hours repeat the hour before.
    clock = hours.select("hour_start").distinct()
    clock = clock.withColumn("tick", F.row_number().over(Window.orderBy("hour_start")))
    ended = clock.agg((F.max("tick") + 1).alias("ended"))
    known = hours.join(clock, "hour_start").join(F.broadcast(ended))
    until = F.coalesce(F.lead("tick").over(Window.partitionBy("id").orderBy("tick")), F.col("ended"))
    stretched = known.withColumn("until", until).select(
        "id", "readings", "latest", F.col("tick").alias("from"), F.explode(F.sequence("tick", F.col("until") - 1)).alias("tick")
    )
    return stretched.join(clock, "tick").select(
        "id",
        "hour_start",
        F.when(F.col("tick") == F.col("from"), F.col("readings")).otherwise(F.lit(0)).cast("bigint").alias("readings"),
        "latest.reading",
        F.col("latest.timestamp").alias("reading_ts"),
    )
