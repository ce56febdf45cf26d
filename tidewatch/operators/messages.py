"""Message-bus operators: decoding payloads by topic, publishing, routing and audits.

Inputs are envelope rows (``key, value, topic, partition, offset, timestamp,
timestampType``). Decoders add their fields plus an ``ok`` flag (and a ``reason`` where a
job reports one) rather than failing, so a job can keep good rows and quarantine the rest
in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import avro_batches
from tidewatch.functions.text import integer_text, signed_parity_partition, utf8_text
from tidewatch.operators.ordered import ScanSpec, ordered_scan, plan_buckets
from tidewatch.schemas import SENSOR_AVRO_TOPIC, SENSOR_JSON_TOPIC, TICKS_TEXT_TOPIC, USER_AVRO_TOPIC


# --------------------------------------------------------------------------- text


def text_values(msgs: DataFrame) -> DataFrame:
    """``partition, offset, value`` with the payload read as UTF-8 text, untrimmed."""
    return msgs.select("partition", "offset", utf8_text(F.col("value")).alias("value"))


def text_messages(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Turn text into message payloads: ``key`` (null when not given) and UTF-8 ``value``."""
    k = F.encode(key, "UTF-8") if key is not None else F.lit(None).cast("binary")
    return df.select("*", k.alias("key"), F.encode(value, "UTF-8").alias("value"))


def route_ticks(msgs: DataFrame) -> DataFrame:
    """Route integer text messages to output partitions by the signed remainder modulo 2.

    Adds ``value`` (text), ``number`` (null when the text is not ``-?[0-9]+`` within 64
    bits), ``target_partition`` and ``ok``.
    """
    text = msgs.withColumn("value", utf8_text(F.col("value")))
    number = integer_text(F.col("value"))
    return text.select(
        "*",
        F.when(number.isNotNull(), signed_parity_partition(number)).alias("target_partition"),
        number.isNotNull().alias("ok"),
    )


# --------------------------------------------------------------------------- JSON


def parse_one_json(text: Column) -> Column:
    """``text`` as a ``variant`` when it is exactly one JSON document, else null.

    ``try_parse_json`` stops after the first document and ignores what follows, so the text
    is also wrapped in brackets and must form an array of exactly one element, and of two
    once another is added: a bracket closed too early would hide what follows it.
    """
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    single &= F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(single, F.try_parse_json(text))


def json_documents(msgs: DataFrame) -> DataFrame:
    """Parse key and value as schemaless JSON (``variant``) and attach the position.

    Adds ``key_doc``, ``value_doc``, ``metadata`` (offset, topic, partition) and ``ok``: a
    value, or a non-null key, that is not exactly one JSON document makes ``ok`` false.
    """
    key_doc = parse_one_json(utf8_text(F.col("key")))
    value_doc = parse_one_json(utf8_text(F.col("value")))
    d = msgs.select("*", key_doc.alias("key_doc"), value_doc.alias("value_doc"))
    ok = F.col("value_doc").isNotNull() & (F.col("key").isNull() | F.col("key_doc").isNotNull())
    return d.select(
        "*",
        F.struct("offset", "topic", "partition").alias("metadata"),
        ok.alias("ok"),
    )


def _json_object(text: Column) -> Column:
    """The text parsed as a variant when it is one JSON object, else null."""
    doc = parse_one_json(text)
    return F.when(text.rlike(r"^[ \t\r\n]*\{") & doc.isNotNull(), doc)


def _field_text(doc: Column, name: str, kinds: Column) -> Column:
    """The text of a JSON field that is a string or a number, else null; ``kinds`` holds the fields' types.

    A string is taken as is. An integer prints as digits, a number with point or exponent as a 64-bit float.
    """
    path, kind = f"$.{name}", kinds[name]
    text, number = F.try_variant_get(doc, path, "string"), F.try_variant_get(doc, path, "double")
    # A decimal without fraction is 12.0, unless it is an integer too large for 64 bits.
    integer = (kind == "BIGINT") | (kind.rlike(r"^DECIMAL\([0-9]+,0\)$") & (F.abs(number) >= F.lit(2.0**63)))
    return F.when((kind == "STRING") | integer, text).when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), number.cast("string"))


def json_sensor_fields(msgs: DataFrame) -> DataFrame:
    """Typed ``id, reading, timestamp`` from JSON object payloads, converted through text.

    ``id`` is the field's text, ``reading`` that text read as a 32-bit float, ``timestamp``
    as a 64-bit integer (``-?[0-9]+`` only). A missing, null or unconvertible field gives
    null in its column, and so does a value that is neither string nor number. Adds ``is_object`` (the payload is one
    JSON object), ``id_is_text`` (``id`` is a JSON string) and ``ok`` (an object with all three fields present and
    converted). Existing columns of those names (such as the envelope's ``timestamp``) are replaced.
    """
    keep = [c for c in msgs.columns if c not in ("id", "reading", "timestamp", "is_object", "id_is_text", "ok")]
    msgs = msgs.select(*keep)
    d = msgs.select("*", _json_object(utf8_text(F.col("value"))).alias("_doc"))
    kind = lambda name: F.schema_of_variant(F.try_variant_get(F.col("_doc"), f"$.{name}", "variant")).alias(name)
    d = d.select("*", F.struct(kind("id"), kind("reading"), kind("timestamp")).alias("_kinds"))
    d = d.select(
        "*",
        _field_text(F.col("_doc"), "id", F.col("_kinds")).alias("_id"),
        _field_text(F.col("_doc"), "reading", F.col("_kinds")).alias("_reading_text"),
        _field_text(F.col("_doc"), "timestamp", F.col("_kinds")).alias("_ts_text"),
    )
    reading = F.trim(F.col("_reading_text")).try_cast("float")
    reading = F.when(F.col("_reading_text").rlike(r"^\s*[-+]?(NaN|Infinity|[0-9.]+([eE][-+]?[0-9]+)?)\s*$"), reading)
    d = d.select(
        *msgs.columns,
        F.col("_doc").isNotNull().alias("is_object"),
        F.coalesce(F.col("_kinds.id") == "STRING", F.lit(False)).alias("id_is_text"),
        F.col("_id").alias("id"),
        reading.alias("reading"),
        integer_text(F.col("_ts_text")).alias("timestamp"),
    )
    ok = F.col("is_object") & F.col("id").isNotNull() & F.col("reading").isNotNull() & F.col("timestamp").isNotNull()
    return d.withColumn("ok", ok)


def _field_kind(value: Column) -> Column:
    """The JSON kind of a variant: string, integer, decimal, boolean, object, array or null."""
    kind = F.schema_of_variant(value)
    # A decimal type without fraction is 12.0, unless it is an integer too large for 64 bits.
    large = kind.rlike(r"^DECIMAL\([0-9]+,0\)$") & (F.abs(F.try_variant_get(value, "$", "double")) >= F.lit(2.0**63))
    return (
        F.when(kind == "STRING", "string")
        .when((kind == "BIGINT") | large, "integer")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("decimal")
    )


def json_objects(msgs: DataFrame) -> DataFrame:
    """Add ``doc``: the payload if it is exactly one JSON object in UTF-8 that names no field twice, else null."""
    text = F.col("value").cast("string")
    return msgs.withColumn("doc", F.when(F.is_valid_utf8(text), _json_object(text)))


def json_field_profile(docs: DataFrame) -> DataFrame:
    """Which fields the objects in ``doc`` have, of which kind, how often and when.

    Output: ``field, kind, messages, share, first_ts, last_ts``. Counts are combined before rows move.
    """
    spark = docs.sparkSession
    fields = docs.select("doc", "timestamp").lateralJoin(spark.tvf.variant_explode(F.col("doc").outer()))
    profile = fields.groupBy(F.col("key").alias("field"), _field_kind(F.col("value")).alias("kind")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    total = docs.agg(F.count(F.lit(1)).alias("total"))  # one row
    shared = profile.join(F.broadcast(total)).withColumn("share", F.col("messages") / F.col("total"))
    return shared.select("field", "kind", "messages", "share", "first_ts", "last_ts")


# --------------------------------------------------------------------------- Avro


def avro_sensor_readings(msgs: DataFrame) -> DataFrame:
    """Decode bare Avro sensor datums: adds ``ok, id, reading, timestamp`` (vectorized Arrow decoder)."""
    return avro_batches.decode_sensor_readings(msgs, "value")


def avro_users(msgs: DataFrame) -> DataFrame:
    """Decode bare Avro user datums: adds ``ok, id, name, email`` (vectorized Arrow decoder)."""
    return avro_batches.decode_users(msgs, "value")


def apply_profiles(users: DataFrame, changes: DataFrame) -> DataFrame:
    """``users`` with each user's newest row of ``changes`` (``id, name, email, sent, partition, offset``) applied.

    A newest row replaces name and email, nulls included; users that are not in the table are added.
    Output: ``id, name, email, updated``.
    """
    newest = changes.groupBy(F.col("id").cast("long").alias("id")).agg(
        F.max_by(F.struct("name", "email"), F.struct("sent", "partition", "offset")).alias("new")
    )
    both, updated = users.join(newest, "id", "full"), F.col("new").isNotNull()
    pick = lambda c: F.when(updated, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)
    return both.select("id", pick("name"), pick("email"), updated.alias("updated"))


def encode_readings(readings: DataFrame) -> DataFrame:
    """Add ``value``: each reading as a bare Avro datum; ``ok`` is false (and ``value`` null)
    when the reading cannot be encoded (a null field)."""
    return avro_batches.with_encoded(readings, "sensor").withColumn("ok", F.col("value").isNotNull())


def encode_users(users: DataFrame) -> DataFrame:
    """Add ``value``: each user as a bare Avro datum of the user schema."""
    return avro_batches.with_encoded(users.withColumn("id", F.col("id").cast("int")), "user").withColumn(
        "id", F.col("id").cast("long")
    )


# --------------------------------------------------------------------------- typed sensor ingest


def sensor_readings_from_bus(msgs: DataFrame) -> DataFrame:
    """Typed readings from the Avro and JSON sensor topics, with a ``reason`` for rejects.

    Output: ``topic, partition, offset, id, reading, timestamp, reason`` where ``reason`` is
    null for accepted messages, else ``bad_avro``, ``not_json_object`` or
    ``missing_or_invalid_field``.
    """
    cols = ["topic", "partition", "offset", "value"]
    a = avro_sensor_readings(msgs.where(F.col("topic") == SENSOR_AVRO_TOPIC).select(*cols))
    a = a.select(*cols[:3], "id", "reading", "timestamp", F.when(~F.col("ok"), "bad_avro").alias("reason"))
    j = json_sensor_fields(msgs.where(F.col("topic") == SENSOR_JSON_TOPIC).select(*cols))
    reason = F.when(~F.col("is_object"), "not_json_object").when(~F.col("ok"), "missing_or_invalid_field")
    j = j.select(
        *cols[:3],
        F.when(F.col("ok"), F.col("id")).alias("id"),
        F.when(F.col("ok"), F.col("reading")).alias("reading"),
        F.when(F.col("ok"), F.col("timestamp")).alias("timestamp"),
        reason.alias("reason"),
    )
    return a.unionByName(j)


# --------------------------------------------------------------------------- audits


def payload_status(msgs: DataFrame) -> DataFrame:
    """Check each payload against its topic's format: ``topic, partition, offset, status``.

    ``ok``, or ``bad_avro`` / ``bad_json`` / ``bad_text`` by topic, or ``unknown_topic``.
    """
    topic, value, avro = F.col("topic"), F.col("value"), {SENSOR_AVRO_TOPIC: "sensor", USER_AVRO_TOPIC: "user"}
    # Each check sees the payloads of its topics and nulls for all others.
    typed = json_sensor_fields(
        msgs.select("topic", "partition", "offset", value.alias("payload"), F.when(topic == SENSOR_JSON_TOPIC, value).alias("value"))
    )
    number = integer_text(utf8_text(F.when(topic == TICKS_TEXT_TOPIC, F.col("payload"))))
    status = (
        F.when(topic == SENSOR_JSON_TOPIC, F.when(F.col("ok"), "ok").otherwise("bad_json"))
        .when(topic == TICKS_TEXT_TOPIC, F.when(number.isNotNull(), "ok").otherwise("bad_text"))
        .when(~topic.isin(*avro) | topic.isNull(), "unknown_topic")
    )
    rest = typed.select("topic", "partition", "offset", F.when(topic.isin(*avro), F.col("payload")).alias("value"), status.alias("status"))
    checked = avro_batches.check_by_topic(rest, avro)
    return checked.select("topic", "partition", "offset", F.coalesce("status", F.when(F.col("ok"), "ok").otherwise("bad_avro")).alias("status"))


def drop_repeated_messages(df: DataFrame) -> DataFrame:
    """Keep one message per (topic, partition, key, value): the one at the smallest offset.

    Rows read twice fall into the same group as their original, so no separate pass is
    needed for them. ``min_by`` is combined map-side, so a key repeated many times costs one
    partial row per task.
    """
    kept = df.groupBy("topic", "partition", "key", "value").agg(
        F.min_by(F.struct("offset", "timestamp", "timestampType"), F.col("offset")).alias("m")
    )
    return kept.select("key", "value", "topic", "partition", "m.offset", "m.timestamp", "m.timestampType")


def offset_gaps(df: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Runs of offsets missing inside each topic partition between its first and last offset.

    Output: ``topic, partition, gap_start, gap_end, missing``. Uses the bucketed ordered
    scan, so one large partition is spread over many tasks; rows read twice repeat an
    offset and close no gap.
    """
    o = df.select("topic", "partition", "offset")
    buckets = plan_buckets(o, "offset", rows_per_bucket)
    s = ordered_scan(o, ["topic", "partition"], ["offset"], buckets, ScanSpec(next={"next_offset": "offset"}))
    gaps = s.where(F.col("next_offset") > F.col("offset") + 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def partition_summary(msgs: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset and time ranges, null keys, empty payloads, bytes.

    Rows read twice count once. Payloads are measured before rows move.
    """
    sizes = msgs.select(
        "topic", "partition", "offset", "timestamp", F.col("key").isNull().alias("no_key"), F.octet_length("value").alias("size")
    )
    return sizes.dropDuplicates(["topic", "partition", "offset"]).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if("no_key").alias("null_keys"),
        F.count_if(F.col("size") == 0).alias("empty_values"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("value_bytes"),
    )
