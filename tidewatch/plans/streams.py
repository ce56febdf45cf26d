"""Stream jobs over the tables: each replays a table as a stream, runs it to the end of the
available input (``availableNow``) and returns what its sink committed.

In production the same job functions of :mod:`tidewatch.streaming.jobs` run on a Kafka or
landing-folder source with a processing-time trigger; the checkpoint folder makes every
restart resume where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.operators.monitors import rise_message
from tidewatch.schemas import SENSOR_AVRO_TOPIC, SENSOR_JSON_TOPIC, TICKS_TEXT_TOPIC
from tidewatch.session import new_job_dir
from tidewatch.sinks.tables import ACCEPTED, path_exists
from tidewatch.sources import stream_bus, stream_table, table_path
from tidewatch.sources.bus import read_forwarded
from tidewatch.streaming import jobs


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


#: Parquet that a micro-batch gives to each core. Every batch has a fixed cost for planning, workers and state, so many small
#: files are read together; what a batch holds in memory stays bounded however large the table is.
BATCH_BYTES_PER_CORE = 32 << 20


def _bytes_per_batch(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(tables_dir, name), name, max_bytes_per_trigger=_bytes_per_batch(spark))


def _bus_stream(spark: SparkSession, tables_dir: str, topics: list[str]) -> DataFrame:
    return stream_bus(spark, table_path(tables_dir, "bus_messages"), topics, max_bytes_per_trigger=_bytes_per_batch(spark))


def filter_nested_events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed nested events with description id above 0, printed as lines."""
    d = new_job_dir(spark, "filter_nested_events_stream")
    _run(jobs.filter_nested_events(_table_stream(spark, tables_dir, "nested_events"), f"{d}/out", f"{d}/checkpoint"))
    return spark.read.parquet(f"{d}/out")


def watermarked_readings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed readings with a 1 s event-time watermark, keyed by sensor, printed."""
    d = new_job_dir(spark, "watermarked_readings_stream")
    _run(jobs.watermarked_readings(_table_stream(spark, tables_dir, "sensor_readings"), f"{d}/out", f"{d}/checkpoint"))
    return spark.read.parquet(f"{d}/out")


def keyed_nested_events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed nested events keyed by source id, all printed, late ones included."""
    d = new_job_dir(spark, "keyed_nested_events_stream")
    _run(jobs.keyed_nested_events(_table_stream(spark, tables_dir, "nested_events"), f"{d}/out", f"{d}/checkpoint"))
    return spark.read.parquet(f"{d}/out")


def resumable_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested events ingested incrementally into a table."""
    d = new_job_dir(spark, "resumable_event_ingest")
    _run(jobs.ingest_events(_table_stream(spark, tables_dir, "nested_events"), f"{d}/table", f"{d}/checkpoint"))
    return spark.read.parquet(f"{d}/table")


def sensor_parquet_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed readings archived in hourly folders; returns the archive with its folder."""
    d = new_job_dir(spark, "sensor_parquet_archive")
    _run(jobs.archive_readings(_table_stream(spark, tables_dir, "sensor_readings"), f"{d}/archive", f"{d}/checkpoint"))
    schema = "seq bigint, id string, reading float, timestamp bigint, bucket string"
    return spark.read.schema(schema).parquet(f"{d}/archive")


def freezing_alarms_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed readings to a main sink and freezing alarms to a second; returns the alarms."""
    d = new_job_dir(spark, "freezing_alarms_stream")
    _run(
        jobs.freezing_alarms(
            _table_stream(spark, tables_dir, "sensor_readings"), f"{d}/readings", f"{d}/alarms", f"{d}/checkpoint"
        )
    )
    if not path_exists(spark, f"{d}/alarms"):
        return spark.createDataFrame([], "seq bigint, id string, alarm string")
    return spark.read.parquet(f"{d}/alarms").select("seq", "id", "alarm")


def lateness_audit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late flags against the running 1 s watermark, written beside the streamed readings."""
    d = new_job_dir(spark, "lateness_audit_stream")
    _run(jobs.lateness_flags(_table_stream(spark, tables_dir, "sensor_readings"), d, f"{d}/checkpoint"))
    schema = "seq bigint, id string, reading float, timestamp bigint, watermark bigint, is_late boolean"
    if not path_exists(spark, f"{d}/flags"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{d}/flags").select(*[c.split()[0] for c in schema.split(", ")])


def _fluctuations(spark: SparkSession, tables_dir: str, job: str, skip_first: bool) -> DataFrame:
    d = new_job_dir(spark, job)
    readings = _table_stream(spark, tables_dir, "sensor_readings")
    _run(jobs.fluctuation_alerts(readings, f"{d}/alerts", f"{d}/checkpoint", skip_first=skip_first))
    return jobs.read_fluctuation_alerts(spark, f"{d}/alerts")


def fluctuation_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fluctuation alerts with each sensor's readings kept as checkpointed state."""
    return _fluctuations(spark, tables_dir, "fluctuation_alert_stream", skip_first=False)


def fluctuation_skip_first_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed fluctuation alerts where a sensor's first reading never alerts."""
    return _fluctuations(spark, tables_dir, "fluctuation_skip_first_stream", skip_first=True)


def _to_the_end(spark: SparkSession, tables_dir: str, table: str, name: str, job: Callable[..., StreamingQuery]) -> DataFrame:
    """Results of an event-time job over a whole table: one run over its rows, one that ends the stream."""
    d = new_job_dir(spark, name)
    endings = f"{d}/endings"
    spark.createDataFrame([], "event_time timestamp").write.parquet(endings)
    _run(job(_table_stream(spark, tables_dir, table), f"{d}/out", f"{d}/checkpoint", endings=endings))
    jobs.end_stream(spark, endings)
    _run(job(_table_stream(spark, tables_dir, table), f"{d}/out", f"{d}/checkpoint", endings=endings))
    return spark.read.parquet(f"{d}/out").where(F.col("outcome") == ACCEPTED)


def rising_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sustained-rise alerts from event-time timers under a watermark."""
    alerts = _to_the_end(spark, tables_dir, "sensor_readings", "rising_alerts_stream", jobs.rising_alerts)
    return alerts.select("id", "alert_ts", rise_message(F.col("id")).alias("message"))


def idle_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime counts per source emitted by event-time timers after 60 quiet seconds."""
    return _to_the_end(spark, tables_dir, "nested_events", "idle_counts_stream", jobs.idle_counts).select("id", "num", "fired_at")


def tumbling_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor 10 s windows offset by 1 s, each emitted once the watermark passes."""
    windows = _to_the_end(spark, tables_dir, "sensor_readings", "tumbling_window_stream", jobs.tumbling_windows)
    return windows.select("id", "window_start", "window_end", "n", "min_reading", "max_reading")


def sensor_avro_consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed Avro sensor messages decoded to typed readings and printed."""
    d = new_job_dir(spark, "sensor_avro_consume")
    _run(jobs.consume_avro_readings(_bus_stream(spark, tables_dir, [SENSOR_AVRO_TOPIC]), f"{d}/out", f"{d}/checkpoint"))
    out = spark.read.parquet(f"{d}/out").where(F.col("outcome") == ACCEPTED)
    return out.select("partition", "offset", "id", "reading", "timestamp")


def avro_readings_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed Avro sensor messages archived as Parquet in hourly event-time folders."""
    d = new_job_dir(spark, "avro_readings_archive")
    _run(jobs.archive_avro_readings(_bus_stream(spark, tables_dir, [SENSOR_AVRO_TOPIC]), f"{d}/archive", f"{d}/checkpoint"))
    schema = (
        "topic string, partition int, offset bigint, bad_value binary, id string, reading float, timestamp bigint, "
        "outcome string, bucket string"
    )
    out = spark.read.schema(schema).parquet(f"{d}/archive").where(F.col("outcome") == ACCEPTED)
    return out.select("partition", "offset", "id", "reading", "timestamp", "bucket")


def routed_tick_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed integer texts printed and published to a partition by signed parity."""
    d = new_job_dir(spark, "routed_tick_publish")
    ticks = _bus_stream(spark, tables_dir, [TICKS_TEXT_TOPIC])
    _run(jobs.route_ticks(ticks, f"{d}/published", f"{d}/bus", f"{d}/checkpoint"))
    out = spark.read.parquet(f"{d}/published").where(F.col("outcome") == ACCEPTED)
    return out.select("partition", "offset", "value", F.col("target_partition").cast("int"))


def sensor_topic_to_avro(spark: SparkSession, tables_dir: str, topic: str = "plant.sensor.json.avro") -> DataFrame:
    """The JSON sensor topic published as Avro datums; returns what a reader of the new topic gets."""
    d = new_job_dir(spark, "sensor_topic_to_avro")
    readings = _bus_stream(spark, tables_dir, [SENSOR_JSON_TOPIC])
    _run(jobs.json_topic_to_avro(readings, f"{d}/quarantine", f"{d}/bus", f"{d}/checkpoint", topic))
    return read_forwarded(spark, f"{d}/bus", topic)


def sensor_publish_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings published with a stable key; returns what a reader keeps after dropping
    repeats by key, decoded."""
    d = new_job_dir(spark, "sensor_publish_exactly_once")
    _run(
        jobs.publish_readings_exactly_once(
            _table_stream(spark, tables_dir, "sensor_readings"), f"{d}/bus", f"{d}/checkpoint"
        )
    )
    return jobs.read_published_readings(spark, f"{d}/bus")
