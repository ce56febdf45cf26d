"""Message-bus readers.

In production the transport is Spark's Kafka source (``format("kafka")``), whose rows are
the envelope ``key, value, topic, partition, offset, timestamp, timestampType``. The same
envelope stored as Parquet (a captured topic, or a folder a producer job wrote) is read
with the identical schema, so every decoder works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.schemas import ENVELOPE


def read_bus(spark: SparkSession, source: str, topics: list[str] | None = None, **kafka: str) -> DataFrame:
    """Read envelope rows from a Kafka cluster (``kafka://host:port``) or a Parquet path.

    For Kafka, every offset from the earliest of each partition is read (a backfill).
    """
    if source.startswith("kafka://"):
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.removeprefix("kafka://"))
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
        )
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        for key, value in kafka.items():
            reader = reader.option(key, value)
        return reader.load()
    df = spark.read.schema(ENVELOPE).parquet(source)
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def stream_bus(
    spark: SparkSession,
    source: str,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    **kafka: str,
) -> DataFrame:
    """Read envelope rows as a stream from Kafka or from a folder of envelope files."""
    if source.startswith("kafka://"):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.removeprefix("kafka://"))
            .option("startingOffsets", "earliest")
        )
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        for key, value in kafka.items():
            reader = reader.option(key, value)
        return reader.load()
    if source.endswith(".parquet"):
        source = source[:-1] + "[t]"
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    df = reader.parquet(source)
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def read_forwarded(spark: SparkSession, source: str, topic: str) -> DataFrame:
    """Messages that another topic was forwarded from: ``partition, source_offset, key, value``, once each.

    Their position in that topic stands in the header ``source_offset``; Kafka may hold a message of a retried batch twice.
    """
    headers = "headers array<struct<key: string, value: binary>>"
    if source.startswith("kafka://"):
        rows = read_bus(spark, source, [topic], includeHeaders="true")
    else:
        rows = spark.read.schema(f"{ENVELOPE}, {headers}").parquet(f"{source.rstrip('/')}/{topic}")
    source_offset = F.filter("headers", lambda h: h["key"] == "source_offset")[0]["value"].cast("string").cast("long")
    return rows.select("partition", source_offset.alias("source_offset"), "key", "value").dropDuplicates(["partition", "source_offset"])


def messages(df: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """The messages of ``topics``, one row per (topic, partition, offset).

    A row read twice repeats its position and is equal in every column, so one copy is
    kept. Producer retries sit at new offsets and stay separate messages.
    """
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df.dropDuplicates(["topic", "partition", "offset"])
