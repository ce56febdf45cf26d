"""Message-bus jobs over the ``bus_messages`` table (the Kafka envelope) and publishing jobs.

Readers take every offset from the earliest of each partition. Rows read twice (equal in
topic, partition and offset) count once. Jobs that reject messages write the accepted rows
and a quarantine in one pass and return the accepted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import sensor_reading_line
from tidewatch.operators import messages as ops
from tidewatch.operators import monitors
from tidewatch.schemas import (
    SENSOR_AVRO_TOPIC,
    SENSOR_JSON_TOPIC,
    TICKS_TEXT_TOPIC,
    USER_AVRO_TOPIC,
)
from tidewatch.session import new_job_dir
from tidewatch.sinks import echo, publish, read_output, write_split, write_table
from tidewatch.sources import distinct_by, messages, read_bus, read_table
from tidewatch.sources.tables import table_path


def _bus(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    return messages(read_bus(spark, table_path(tables_dir, "bus_messages"), topics))


def _split(spark: SparkSession, df: DataFrame, ok, job: str, columns: list[str]) -> DataFrame:
    """Write ``df`` split by ``ok`` into output and quarantine; return the output ``columns``."""
    out = new_job_dir(spark, job)
    accepted, _ = write_split(df, ok, f"{out}/messages")
    return read_output(spark, accepted, df.schema).select(*columns)


def text_message_decode(spark: SparkSession, tables_dir: str, topic: str = TICKS_TEXT_TOPIC) -> DataFrame:
    """The messages of ``topic`` as UTF-8 text."""
    return ops.text_values(_bus(spark, tables_dir, [topic]))


def json_message_decode(spark: SparkSession, tables_dir: str, topic: str = SENSOR_JSON_TOPIC) -> DataFrame:
    """Key and value of each message parsed as schemaless JSON, with its position.

    Messages that are not JSON go to the quarantine.
    """
    docs = ops.json_documents(_bus(spark, tables_dir, [topic]))
    docs = docs.select(
        F.col("key_doc").alias("key"), F.col("value_doc").alias("value"), "metadata", "ok"
    )
    return _split(spark, docs, F.col("ok"), "json_message_decode", ["key", "value", "metadata"])


def avro_reading_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from bare Avro sensor datums; undecodable payloads are quarantined."""
    decoded = ops.avro_sensor_readings(_bus(spark, tables_dir, [SENSOR_AVRO_TOPIC]))
    decoded = decoded.select("topic", "partition", "offset", "value", "ok", "id", "reading", "timestamp")
    return _split(spark, decoded, F.col("ok"), "avro_reading_decode", ["partition", "offset", "id", "reading", "timestamp"])


def user_avro_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed users from bare Avro user datums; undecodable payloads are quarantined."""
    decoded = ops.avro_users(_bus(spark, tables_dir, [USER_AVRO_TOPIC]))
    decoded = decoded.select("topic", "partition", "offset", "value", "ok", "id", "name", "email")
    return _split(spark, decoded, F.col("ok"), "user_avro_decode", ["partition", "offset", "id", "name", "email"])


def user_profile_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table with each user's newest message applied; undecodable payloads are quarantined."""
    decoded = ops.avro_users(_bus(spark, tables_dir, [USER_AVRO_TOPIC]).withColumnRenamed("timestamp", "sent"))
    decoded = decoded.select("topic", "partition", "offset", "sent", "value", "ok", "id", "name", "email")
    columns = ["partition", "offset", "sent", "id", "name", "email"]
    good = _split(spark, decoded, F.col("ok"), "user_profile_sync", columns)
    table = write_table(ops.apply_profiles(read_table(spark, tables_dir, "user_records"), good), f"{new_job_dir(spark, 'user_profiles')}/users")
    return spark.read.parquet(table)


def sensor_alert_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every freezing and fluctuation alert in the history of the Avro sensor topic.

    Producer retries count once, at their smallest offset; undecodable payloads are quarantined.
    """
    decoded = ops.avro_sensor_readings(_bus(spark, tables_dir, [SENSOR_AVRO_TOPIC]).withColumnRenamed("timestamp", "sent"))
    decoded = decoded.select("topic", "partition", "offset", "sent", "key", "value", "ok", "id", "reading", "timestamp")
    good = _split(spark, decoded, F.col("ok"), "sensor_alert_backfill", ["partition", "offset", "sent", "key", "value", "id", "reading", "timestamp"])
    once = good.groupBy("partition", "key", "value").agg(F.min_by(F.struct("offset", "sent", "id", "reading", "timestamp"), "offset").alias("m"))
    table = write_table(monitors.message_alerts(once.select("partition", "m.*")), f"{new_job_dir(spark, 'sensor_alerts')}/alerts")
    return spark.read.parquet(table)


def typed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON sensor objects converted through their text to typed readings (nulls kept)."""
    fields = ops.json_sensor_fields(_bus(spark, tables_dir, [SENSOR_JSON_TOPIC]))
    return fields.where("is_object").select("partition", "offset", "id", "reading", "timestamp")


def sensor_replay_consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of the JSON sensor topic from the earliest offsets into typed readings.

    Messages that are not a JSON object with all three fields convertible are quarantined.
    """
    fields = ops.json_sensor_fields(_bus(spark, tables_dir, [SENSOR_JSON_TOPIC]))
    fields = fields.select("topic", "partition", "offset", "value", "ok", "id", "reading", "timestamp")
    return _split(spark, fields, F.col("ok"), "sensor_replay_consume", ["partition", "offset", "id", "reading", "timestamp"])


def unified_readings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed table from the Avro and JSON sensor topics; rejects go to the quarantine
    with a reason."""
    typed = ops.sensor_readings_from_bus(_bus(spark, tables_dir, [SENSOR_AVRO_TOPIC, SENSOR_JSON_TOPIC]))
    return _split(
        spark,
        typed,
        F.col("reason").isNull(),
        "unified_readings_ingest",
        ["topic", "partition", "offset", "id", "reading", "timestamp"],
    )


def tick_partition_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer text messages with their output partition; other texts are quarantined."""
    routed = ops.route_ticks(_bus(spark, tables_dir, [TICKS_TEXT_TOPIC]))
    routed = routed.select("topic", "partition", "offset", "value", "target_partition", "ok")
    return _split(spark, routed, F.col("ok"), "tick_partition_routing", ["partition", "offset", "value", "target_partition"])


def json_field_profile(spark: SparkSession, tables_dir: str, topic: str = SENSOR_JSON_TOPIC) -> DataFrame:
    """The fields of a schemaless JSON topic and their kinds; payloads that are no proper object are quarantined."""
    docs = ops.json_objects(_bus(spark, tables_dir, [topic])).select("topic", "partition", "offset", "timestamp", "value", "doc")
    good = _split(spark, docs, F.col("doc").isNotNull(), "json_field_profile", ["timestamp", "doc"])
    return ops.json_field_profile(good)


def message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages without rows read twice and without producer retries (earliest offset kept)."""
    return ops.drop_repeated_messages(read_bus(spark, table_path(tables_dir, "bus_messages")))


def bus_payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A status per message: its payload checked against its topic's format."""
    return ops.payload_status(_bus(spark, tables_dir))


def offset_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets missing inside each topic partition."""
    return ops.offset_gaps(read_bus(spark, table_path(tables_dir, "bus_messages")))


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, offset and time ranges, null keys, empty payloads, bytes."""
    return ops.partition_summary(read_bus(spark, table_path(tables_dir, "bus_messages")))


# --------------------------------------------------------------------------- publishing


def _distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, tables_dir, "sensor_readings"), "seq")


def avro_reading_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as a bare Avro datum; readings with a null field are quarantined."""
    encoded = ops.encode_readings(_distinct_readings(spark, tables_dir))
    return _split(spark, encoded, F.col("ok"), "avro_reading_encode", ["seq", "value"])


def user_avro_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user record as a bare Avro datum of the user schema."""
    return ops.encode_users(read_table(spark, tables_dir, "user_records")).select("id", "value")


def text_message_publish(spark: SparkSession, tables_dir: str, topic: str = "plant.readings.time") -> DataFrame:
    """Publish each reading's event time as a decimal text message with no key.

    The messages go to ``topic`` in a bus folder of this run; returns what was published.
    """
    out = new_job_dir(spark, "text_message_publish")
    readings = _distinct_readings(spark, tables_dir)
    msgs = ops.text_messages(readings.select("seq", F.col("timestamp").cast("string").alias("_text")), F.col("_text"))
    msgs = msgs.select("seq", F.lit(topic).alias("topic"), "key", "value")
    table = write_table(msgs, f"{out}/published")
    published = spark.read.parquet(table)
    publish(published, f"{out}/bus", topic)
    return published


def sensor_avro_publish(spark: SparkSession, tables_dir: str, topic: str = SENSOR_AVRO_TOPIC) -> DataFrame:
    """Publish each reading as a bare Avro datum with no key, printing each published reading.

    Readings that cannot be encoded (a null reading) are quarantined, never sent empty.
    """
    out = new_job_dir(spark, "sensor_avro_publish")
    encoded = ops.encode_readings(_distinct_readings(spark, tables_dir))
    encoded = encoded.select(
        "seq", "id", "reading", "timestamp", F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), "value", "ok"
    )
    accepted, _ = write_split(encoded, F.col("ok"), f"{out}/encoded", drop=["ok"])
    published = read_output(spark, accepted, encoded.drop("ok").schema)
    publish(echo(published.withColumn("line", sensor_reading_line()), "line").drop("line"), f"{out}/bus", topic)
    return published.select("seq", "topic", "key", "value")
