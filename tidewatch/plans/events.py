"""Event-time and nested-event jobs: lateness audits, splits, exports and moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import eventtime, moments, transforms
from tidewatch.session import new_job_dir
from tidewatch.sinks import write_table
from tidewatch.sources import distinct_by, read_table


def lateness_audit_1s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor readings marked late against a 1 s watermark over earlier arrivals."""
    return eventtime.lateness_audit(read_table(spark, tables_dir, "sensor_readings"), 1_000)


def lateness_audit_3500ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example events marked late against a 3.5 s watermark whose maximum starts at 0."""
    return eventtime.lateness_audit(read_table(spark, tables_dir, "example_events"), 3_500, floor_at_zero=True)


def lateness_audit_60s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested events marked late against a 60 s watermark over earlier arrivals."""
    return eventtime.lateness_audit(read_table(spark, tables_dir, "nested_events"), 60_000)


def lateness_summary_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour: readings, late readings (1 s watermark) and the worst lateness."""
    audited = eventtime.lateness_audit(read_table(spark, tables_dir, "sensor_readings"), 1_000)
    return eventtime.hourly_lateness(audited)


def lateness_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: readings, late readings under the 1 s watermark, late share, worst lateness.

    Points at sensors whose clocks or links lag: their readings arrive behind the others'.
    """
    audited = eventtime.lateness_audit(read_table(spark, tables_dir, "sensor_readings"), 1_000)
    return eventtime.lateness_by_key(audited, "id")


def late_event_split(spark: SparkSession, tables_dir: str, delay_ms: int = 60_000) -> DataFrame:
    """Split nested events into an on-time table and a side table of late events.

    The on-time table has the events' own columns; the side table adds the watermark that each
    late event missed. Returns the side table.
    """
    out = new_job_dir(spark, "late_event_split")
    audited = eventtime.lateness_audit(read_table(spark, tables_dir, "nested_events"), delay_ms)
    write_table(audited.where(~F.col("is_late")).drop("is_late", "watermark"), f"{out}/on_time")
    write_table(audited.where("is_late").drop("is_late"), f"{out}/late")
    return spark.read.schema(audited.drop("is_late").schema).parquet(f"{out}/late")


def nested_description_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested events whose description id is above 0, copies once."""
    events = read_table(spark, tables_dir, "nested_events")
    return distinct_by(transforms.nested_description_filter(events), "seq")


def nested_events_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export nested events as JSON lines; returns ``seq, json``.

    The documents are written once as a table and exported from it as text, one document
    per line.
    """
    out = new_job_dir(spark, "nested_events_to_json")
    events = distinct_by(read_table(spark, tables_dir, "nested_events"), "seq")
    docs = write_table(transforms.events_to_json(events, ["id", "timestamp", "description"]), f"{out}/documents")
    table = spark.read.parquet(docs)
    table.select("json").write.mode("errorifexists").text(f"{out}/jsonl")
    return table


def nested_event_frequency_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact F0, F1, F2 of nested event source ids (copies once)."""
    events = distinct_by(read_table(spark, tables_dir, "nested_events").select("seq", "id"), "seq")
    return moments.exact_moments(events, "id")


def frequency_moments_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched F0 and F2 and exact F1 of sensor ids (copies once)."""
    readings = distinct_by(read_table(spark, tables_dir, "sensor_readings").select("seq", "id"), "seq")
    return moments.sketched_moments(readings, "id")


def distinct_sensors_per_hour_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sensors per UTC event hour."""
    return moments.distinct_per_hour(read_table(spark, tables_dir, "sensor_readings"), "id")
