"""Stream jobs: sources, stateful operators and checkpointed sinks wired together.

Each job function takes a streaming DataFrame (from :mod:`tidewatch.sources`), an output
folder and a checkpoint folder, and returns the started :class:`StreamingQuery`. The file
sink commits each micro-batch together with the checkpoint, so a restarted query neither
loses nor repeats rows; ``foreachBatch`` sinks write one folder per batch id, so a
retried batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions import avro_batches
from tidewatch.functions.text import integer_text, nested_event_line, sensor_reading_line, signed_parity_partition, utf8_text
from tidewatch.operators import eventtime, messages
from tidewatch.operators.monitors import freezing_alarm_column
from tidewatch.sinks.bus import publish_batch, publish_in_order
from tidewatch.sinks.console import echo
from tidewatch.sinks.tables import ACCEPTED, QUARANTINED
from tidewatch.sources.bus import read_bus
from tidewatch.streaming.packing import pack_records, pack_rows, unpack_records, unpack_rows
from tidewatch.streaming.processors import (
    LATE,
    POINT,
    ROW,
    VERDICT,
    EventTimeProcessor,
    FirstArrivalProcessor,
    FluctuationProcessor,
    IdleCountProcessor,
    RisingProcessor,
    WindowProcessor,
)

FILES_PER_FOLDER = 2

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keyed state in RocksDB: spills to local disk; each commit uploads a changelog rather
    than a full snapshot."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # With a limit on bytes, Spark sums up all column buffers again for each row that it hands to Python, a third of the time of
    # these jobs. What a worker holds at once is bounded by the size of a micro-batch instead.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1))


#: Numbers are dealt to this many keys in runs of 1024, so that the newest ones are work for many tasks.
NUMBER_KEYS, NUMBER_RUN = 64, 1024


def drop_arrival_copies(stream: DataFrame, number: str = "seq", within: tuple[str, ...] = ()) -> DataFrame:
    """Drop rows received twice: rows equal in ``number`` (and in the columns ``within`` which it counts) are copies.

    New rows pass in whatever order they arrive, and a copy is known however late it comes. State keeps ranges of numbers
    (:class:`FirstArrivalProcessor`) instead of an entry for each row.
    """
    use_rocksdb(stream.sparkSession)
    run, length = F.floor(F.col(number) / F.lit(NUMBER_RUN)), F.lit(NUMBER_RUN)
    place = F.floor(run / F.lit(NUMBER_KEYS)) * length + F.pmod(F.col(number), length)
    rows = stream.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"within_{i}") for i, c in enumerate(within)],
        F.pmod(run, F.lit(NUMBER_KEYS)).alias("key"),
        place.alias("place"),
        F.struct(*stream.columns).alias("row"),
    )
    keys = [c for c in rows.columns if c not in ("place", "row")]
    first = pack_rows(rows, keys).groupBy(*keys).transformWithStateInPandas(FirstArrivalProcessor(), "packed binary", "Append", "None")
    return unpack_rows(first, "row", stream.schema)


def hour_folder(ts_ms: Column) -> Column:
    """``yyyy-MM-dd--HH`` of an epoch-millisecond time, in UTC whatever the session time zone."""
    day_ms = F.lit(86_400_000)
    day = F.date_from_unix_date(F.floor(ts_ms / day_ms).cast("int"))
    hour = (F.pmod(ts_ms, day_ms) / F.lit(3_600_000)).cast("int")
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))


def to_files(df: DataFrame, out: str, checkpoint: str, partition_by: list[str] | None = None, once: bool = True) -> StreamingQuery:
    """Start a Parquet file sink; with ``once`` it processes what is available and stops."""
    writer = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 second")
    return writer.start()


def _require_checkpoint(checkpoint: str | None) -> str:
    if not checkpoint:
        raise ValueError("a checkpoint folder is required: delivery is exactly-once only with a checkpoint")
    return checkpoint


# --------------------------------------------------------------------------- row streams


def filter_nested_events(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep events with ``description.id > 0``, print them as ``EventTest(...)`` lines."""
    kept = drop_arrival_copies(stream.where(F.col("description.id") > 0))
    lines = echo(kept.select("seq", nested_event_line().alias("line")), "line")
    return to_files(lines, out, checkpoint, once=once)


def watermarked_readings(stream: DataFrame, out: str, checkpoint: str, delay: str = "1 second", once: bool = True) -> StreamingQuery:
    """Assign event time and a ``delay`` watermark, key by sensor, print every reading.

    Nothing is dropped for lateness: copies are removed without regard to event time. Rows of a
    sensor are then brought together in one task.
    """
    timed = stream.withColumn("event_time", F.timestamp_millis("timestamp")).withWatermark("event_time", delay)
    keyed = drop_arrival_copies(timed.select("seq", "id", "reading", "timestamp")).repartition("id")
    lines = echo(keyed.select("seq", "id", sensor_reading_line().alias("line")), "line")
    return to_files(lines, out, checkpoint, once=once)


def keyed_nested_events(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Key nested events by source id and print every one, late ones included."""
    keyed = drop_arrival_copies(stream).repartition("id")
    lines = echo(keyed.select("seq", "id", nested_event_line().alias("line")), "line")
    return to_files(lines, out, checkpoint, once=once)


def ingest_events(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Incremental ingest into a table: the file source's offset log and the file sink's
    commit log advance together, so a restart resumes at the first uncommitted file."""
    return to_files(drop_arrival_copies(stream), out, checkpoint, once=once)


def to_hour_folders(rows: DataFrame, out: str, checkpoint: str, spread_by: list[str], partition_by: list[str], once: bool = True) -> StreamingQuery:
    """Write rows to folders by ``partition_by``; a batch's files are seen once the sink's log commits them.

    The rows of a folder are brought together first, so that a batch adds at most :data:`FILES_PER_FOLDER` files to it;
    ``spread_by`` deals them among those, as most rows of a live stream belong to the current hour.
    """
    part = F.pmod(F.xxhash64(*spread_by), F.lit(FILES_PER_FOLDER))
    return to_files(rows.repartition(*partition_by, part), out, checkpoint, partition_by=partition_by, once=once)


def _each_batch(rows: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str, once: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 second")
    return writer.start()


def archive_readings(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Parquet archive in one folder per UTC event hour (``bucket=yyyy-MM-dd--HH``)."""
    rows = drop_arrival_copies(stream).withColumn("bucket", hour_folder(F.col("timestamp")))
    return to_hour_folders(rows, out, checkpoint, ["seq"], ["bucket"], once)


def freezing_alarms(stream: DataFrame, main: str, alarms: str, checkpoint: str, limit: float = 32.0, once: bool = True) -> StreamingQuery:
    """One read, two sinks: every reading to ``main``, freezing alarms to ``alarms``.

    Each micro-batch is written to a folder named by its batch id in both sinks, so a
    retried batch overwrites exactly its own rows. Alarms are found in the batch as it stands in
    ``main``, so that no copy of it has to be held for them.
    """
    rows = drop_arrival_copies(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{main}/batch={batch_id}")
        written = batch.sparkSession.read.schema(batch.schema).parquet(f"{main}/batch={batch_id}")
        flagged = written.select("seq", "id", freezing_alarm_column(limit).alias("alarm")).where(F.col("alarm").isNotNull())
        flagged.write.mode("overwrite").parquet(f"{alarms}/batch={batch_id}")

    return _each_batch(rows, write_batch, checkpoint, once)


def lateness_flags(stream: DataFrame, out: str, checkpoint: str, delay_ms: int = 1000, once: bool = True) -> StreamingQuery:
    """Flag late readings against the running watermark while streaming.

    Each micro-batch is audited like the table form (largest event time among earlier
    arrivals, minus ``delay_ms``). The largest event time seen before the batch is kept
    in ``<out>/_state/batch=<id>`` and carried into the next batch, so flags do not depend
    on where batches start and end.
    """
    spark = stream.sparkSession
    rows = drop_arrival_copies(stream)
    state = f"{out}/_state"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The first batch has nothing before it; for any other, missing state is an error.
        carried = spark.read.parquet(f"{state}/batch={batch_id - 1}").first()["max_ts"] if batch_id else None
        batch = batch.persist()
        audited = eventtime.lateness_audit(batch, delay_ms, carried_max=carried)
        audited.write.mode("overwrite").parquet(f"{out}/flags/batch={batch_id}")
        seen = batch.agg(F.max("timestamp").alias("max_ts")).first()["max_ts"]
        best = max(x for x in (seen, carried) if x is not None) if (seen is not None or carried is not None) else None
        spark.createDataFrame([(best,)], "max_ts bigint").write.mode("overwrite").parquet(f"{state}/batch={batch_id}")
        batch.unpersist()

    return _each_batch(rows, write_batch, checkpoint, once)


# --------------------------------------------------------------------------- keyed state


#: Sensors are dealt to this many groups that share a state key. A checkpoint holds for one number of groups.
SENSOR_GROUPS = 1024


def _by_sensor_group(rows: DataFrame, record: np.dtype) -> GroupedData:
    """Rows packed by ``id`` as records, for an operator that keeps state for a group of sensors."""
    group = F.pmod(F.xxhash64("id"), F.lit(SENSOR_GROUPS)).alias("sensors")
    return pack_records(rows.select("*", group), ["sensors", "id"], record).groupBy("sensors")


def fluctuation_alerts(
    stream: DataFrame, out: str, checkpoint: str, threshold: float = 10.0, skip_first: bool = False, once: bool = True
) -> StreamingQuery:
    """Fluctuation alerts, exact for readings read in any order; :func:`read_fluctuation_alerts` reads the result.

    ``out`` is a log: a reading that arrives between two known ones can add, change or withdraw the alert of the later
    one, which is then printed and logged again with a larger ``revision``.
    """
    use_rocksdb(stream.sparkSession)
    readings = stream.where(F.col("reading").isNotNull()).select("seq", "id", "reading")
    packed = _by_sensor_group(readings, POINT).transformWithStateInPandas(
        FluctuationProcessor(threshold, skip_first), "id string, packed binary", "Append", "None"
    )
    schema = "seq bigint, id string, temperature float, changes float, revision bigint"
    verdicts = unpack_records(packed.withColumn("outcome", F.lit(ACCEPTED)), {ACCEPTED: VERDICT}, schema)
    verdicts = verdicts.withColumn("changes", F.when(~F.isnan("changes"), F.col("changes")))
    changes = F.coalesce(F.col("changes").cast("string"), F.lit("withdrawn"))
    line = F.format_string("TemperatureFluctuation(%s,%s,%s)", "id", "temperature", changes)
    return to_files(echo(verdicts.withColumn("line", line), "line").drop("line"), out, checkpoint, once=once)


def read_fluctuation_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that hold: the newest verdict on each reading, without those withdrawn."""
    verdict = F.max_by(F.struct("temperature", "changes"), "revision").alias("v")
    newest = spark.read.parquet(out).groupBy("seq", "id").agg(verdict)
    return newest.select("seq", "id", "v.*").where(F.col("changes").isNotNull())


_END_OF_TIME = "timestamp'9999-12-31 00:00:00'"


def end_stream(spark: SparkSession, endings: str) -> None:
    """Tell event-time jobs that listen to the folder ``endings`` that their input is complete.

    Their next run moves the watermark past every timer and open window, so the last results come out. Rows that are
    read after that are late.
    """
    spark.sql(f"SELECT {_END_OF_TIME} AS event_time").write.mode("append").parquet(endings)


def _on_event_time(stream: DataFrame, delay_ms: int, endings: str | None) -> DataFrame:
    """Rows of ``stream`` once each, under a watermark ``delay_ms`` behind the latest event time.

    The column that carries the watermark is dropped again: Spark would silently discard late rows by it, while the
    processors set them aside.
    """
    spark = stream.sparkSession
    use_rocksdb(spark)
    timed = stream.withColumn("event_time", F.timestamp_millis("timestamp"))
    if endings:
        signals = spark.readStream.schema("event_time timestamp").parquet(endings)
        timed = timed.unionByName(signals, allowMissingColumns=True)
    timed = timed.withWatermark("event_time", f"{int(delay_ms)} milliseconds")
    return drop_arrival_copies(timed.where(F.col("event_time") < F.expr(_END_OF_TIME)).drop("event_time"))


def _settle(rows: DataFrame, processor: EventTimeProcessor, schema: str) -> DataFrame:
    """Results and late rows of an event-time ``processor`` in the columns of ``schema``; those that a row lacks are null."""
    state = _by_sensor_group(rows, ROW)
    out = f"id {rows.schema['id'].dataType.simpleString()}, outcome string, packed binary"
    packed = state.transformWithStateInPandas(processor, out, "Append", "EventTime")
    return unpack_records(packed, {ACCEPTED: processor.result, LATE: ROW}, schema)


def read_late_rows(spark: SparkSession, out: str) -> DataFrame:
    """Rows that came after an event-time job had given the results that they belong to."""
    late = spark.read.parquet(out).where(F.col("outcome") == LATE)
    return late.select("id", *[c for c in ("seq", "timestamp", "reading") if c in late.columns])


def rising_alerts(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    duration_ms: int = 1000,
    delay_ms: int = 120_000,
    once: bool = True,
    endings: str | None = None,
) -> StreamingQuery:
    """Sustained-rise alerts with event-time timers; ``outcome=late`` holds the rows behind the watermark."""
    rows = _on_event_time(stream.where(F.col("reading").isNotNull()), delay_ms, endings)
    schema = "id string, alert_ts bigint, seq bigint, timestamp bigint, reading float, outcome string"
    alerts = _settle(rows, RisingProcessor(duration_ms), schema)
    return to_files(alerts, out, checkpoint, partition_by=["outcome"], once=once)


def idle_counts(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    gap_ms: int = 60_000,
    delay_ms: int = 120_000,
    once: bool = True,
    endings: str | None = None,
) -> StreamingQuery:
    """Lifetime counts per source after ``gap_ms`` of quiet; ``outcome=late`` holds the rows behind the watermark."""
    rows = _on_event_time(stream.select("seq", "id", "timestamp"), delay_ms, endings)
    schema = "id int, num bigint, fired_at bigint, seq bigint, timestamp bigint, outcome string"
    counts = _settle(rows, IdleCountProcessor(gap_ms), schema)
    return to_files(counts, out, checkpoint, partition_by=["outcome"], once=once)


def tumbling_windows(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    size_ms: int = 10_000,
    offset_ms: int = 1000,
    delay_ms: int = 1000,
    once: bool = True,
    endings: str | None = None,
) -> StreamingQuery:
    """Per-sensor tumbling windows, each emitted once when the watermark passes its end.

    ``outcome=late`` holds the readings whose window was already emitted.
    """
    rows = _on_event_time(stream.where(F.col("reading").isNotNull() & ~F.isnan("reading")), delay_ms, endings)
    schema = (
        "id string, window_start bigint, window_end bigint, n bigint, min_reading float, max_reading float, "
        "seq bigint, timestamp bigint, reading float, outcome string"
    )
    windows = _settle(rows, WindowProcessor(size_ms, offset_ms), schema)
    return to_files(windows, out, checkpoint, partition_by=["outcome"], once=once)


# --------------------------------------------------------------------------- message streams


def _outcome(ok: Column) -> Column:
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))


def _distinct_messages(stream: DataFrame) -> DataFrame:
    return drop_arrival_copies(stream, "offset", ("topic", "partition"))


def consume_avro_readings(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Decode bare Avro sensor datums into typed readings and print them; undecodable
    payloads are quarantined (``outcome=quarantined``) with their position."""
    msgs = _distinct_messages(stream).select("topic", "partition", "offset", "value")
    decoded = avro_batches.decode_sensor_readings(msgs, "value")
    decoded = decoded.withColumn("outcome", _outcome(F.col("ok"))).drop("ok")
    shown = echo(decoded.withColumn("line", F.when(F.col("outcome") == ACCEPTED, sensor_reading_line())), "line")
    return to_files(shown.drop("line"), out, checkpoint, partition_by=["outcome"], once=once)


def archive_avro_readings(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Decode the Avro sensor topic and archive readings in hourly folders by UTC event time."""
    msgs = _distinct_messages(stream).select("topic", "partition", "offset", "value")
    decoded = avro_batches.decode_sensor_readings(msgs, "value")
    decoded = decoded.select(
        "topic",
        "partition",
        "offset",
        F.when(~F.col("ok"), F.col("value")).alias("bad_value"),
        "id",
        "reading",
        "timestamp",
        _outcome(F.col("ok")).alias("outcome"),
        hour_folder(F.col("timestamp")).alias("bucket"),
    )
    return to_hour_folders(decoded, out, checkpoint, ["partition", "offset"], ["outcome", "bucket"], once)


def route_ticks(
    stream: DataFrame, out: str, bus: str, checkpoint: str, out_topic: str = "plant.ticks.routed", once: bool = True
) -> StreamingQuery:
    """Print integer text messages and publish them to partition 0, 1 or 2 of ``out_topic`` on ``bus``.

    ``out`` records every message with its source position and ``target_partition``; texts
    that are not integers are only there, in ``outcome=quarantined``, and do not fail the job.
    """
    msgs = _distinct_messages(stream).select("partition", "offset", utf8_text(F.col("value")).alias("value"))
    number = integer_text(F.col("value"))
    routed = msgs.select(
        "partition",
        "offset",
        "value",
        F.when(number.isNotNull(), signed_parity_partition(number)).alias("target_partition"),
        _outcome(number.isNotNull()).alias("outcome"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        accepted = batch.where(F.col("outcome") == ACCEPTED)
        sent = echo(accepted.select("value", F.col("target_partition").alias("partition")), "value")
        publish_batch(sent.withColumn("key", F.lit(None).cast("binary")), bus, out_topic, batch_id)
        record = batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        record.partitionBy("outcome", "batch").parquet(out)
        batch.unpersist()

    return _each_batch(routed, write_batch, checkpoint, once)


def json_topic_to_avro(stream: DataFrame, out: str, bus: str, checkpoint: str, topic: str, once: bool = True) -> StreamingQuery:
    """Publish the JSON sensor messages of ``stream`` as bare Avro datums to ``topic`` on ``bus``.

    A message goes to the partition it came from, without key, in the order of the source's offsets. ``out`` keeps those
    that can't be converted, with their position: ``id`` must be a JSON string and ``reading`` finite.
    """
    fields = messages.json_sensor_fields(_distinct_messages(stream).select("topic", "partition", "offset", "value"))
    finite = F.abs("reading") < F.lit(float("inf"))  # false for NaN, which is above infinity
    good = F.coalesce(F.col("ok") & F.col("id_is_text") & finite, F.lit(False))
    typed = fields.select("topic", "partition", "offset", "value", "id", "reading", "timestamp", good.alias("good"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sent = batch.where("good").select("partition", F.col("offset").alias("source_offset"), "id", "reading", "timestamp")
        sent = avro_batches.with_encoded(sent, "sensor").withColumn("key", F.lit(None).cast("binary"))
        publish_in_order(sent.select("partition", "source_offset", "key", "value"), bus, topic, batch_id)
        bad = batch.where("NOT good").select("topic", "partition", "offset", "value")
        bad.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        batch.unpersist()

    return _each_batch(typed, write_batch, checkpoint, once)


def publish_readings_exactly_once(
    stream: DataFrame, bus: str, checkpoint: str | None, topic: str = "plant.readings", once: bool = True
) -> StreamingQuery:
    """Publish readings with a stable key (the arrival number) and a JSON value to ``topic`` on ``bus``.

    Requires a checkpoint folder. Kafka acknowledges a write once all replicas have it; there a
    retried batch can repeat messages, and readers drop repeats by key
    (:func:`read_published_readings`). A bus folder holds each batch once.
    """
    checkpoint = _require_checkpoint(checkpoint)
    rows = drop_arrival_copies(stream)
    value = F.to_json(F.struct("id", "reading", "timestamp"), {"ignoreNullFields": "false"})
    msgs = rows.select(
        F.encode(F.col("seq").cast("string"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )
    return _each_batch(msgs, lambda batch, batch_id: publish_batch(batch, bus, topic, batch_id), checkpoint, once)


def read_published_readings(spark: SparkSession, bus: str, topic: str = "plant.readings") -> DataFrame:
    """Read a published reading topic, dropping repeats by message key, decoded."""
    source = bus if bus.startswith("kafka://") else f"{bus}/{topic}"
    msgs = read_bus(spark, source, [topic]).dropDuplicates(["key"])
    fields = F.from_json(F.col("value").cast("string"), "id string, reading float, timestamp bigint")
    return msgs.select(F.col("key").cast("string").cast("long").alias("seq"), fields.alias("r")).select("seq", "r.*")
