"""Message decoding, routing and audits on hand-built envelopes.

The payloads below are made up for the tests; some are deliberately damaged.
"""

from __future__ import annotations

import datetime as dt

from tidewatch.operators import messages
from tidewatch.schemas import ENVELOPE

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def envelopes(spark, rows):
    """rows: (key, value, topic, partition, offset) with str or bytes payloads."""
    def enc(v):
        return v.encode() if isinstance(v, str) else v

    full = [(enc(k), enc(v), t, p, o, T0, 0) for k, v, t, p, o in rows]
    return spark.createDataFrame(full, ENVELOPE)


def test_json_sensor_fields_convert_through_text(spark):
    rows = [
        (None, '{"id":"12","reading":55.3,"timestamp":1772409600000}', "plant.sensor.json", 0, 1),
        (None, '{"timestamp": "1772409600001",\n "reading": "55.3", "id": 7, "unit": "C"}', "plant.sensor.json", 0, 2),
        (None, '{"id":"1","reading":null,"timestamp":1.5e3}', "plant.sensor.json", 0, 3),
        (None, '{"id":"1","reading":1.5', "plant.sensor.json", 0, 4),
        (None, '[1,2]', "plant.sensor.json", 0, 5),
        (None, '{"ID":"1","reading":"abc","timestamp":5}', "plant.sensor.json", 0, 6),
    ]
    got = {r.offset: r for r in messages.json_sensor_fields(envelopes(spark, rows)).collect()}
    assert (got[1].id, got[1].reading, got[1].timestamp, got[1].ok) == ("12", 55.3, 1772409600000, True) or (
        got[1].id == "12" and abs(got[1].reading - 55.3) < 1e-5 and got[1].ok
    )
    assert got[2].id == "7" and abs(got[2].reading - 55.3) < 1e-5 and got[2].timestamp == 1772409600001 and got[2].ok
    assert got[3].is_object and got[3].reading is None and got[3].timestamp is None and not got[3].ok
    assert not got[4].is_object and not got[5].is_object
    assert got[6].is_object and got[6].id is None and got[6].reading is None and got[6].timestamp == 5


def test_json_documents_quarantine_bad_keys_and_values(spark):
    rows = [
        ('{"sensor":"12"}', '{"id":"12"}', "plant.sensor.json", 0, 1),
        (None, '{"id":"12"}', "plant.sensor.json", 0, 2),
        ("not json", '{"id":"12"}', "plant.sensor.json", 0, 3),
        (None, '{"id":"12"', "plant.sensor.json", 0, 4),
        (None, '"55.3"', "plant.sensor.json", 0, 5),
        (None, '{"id":"12"} {"id":"13"}', "plant.sensor.json", 0, 6),
        (None, '[1,2]x', "plant.sensor.json", 0, 7),
        (None, '1,2', "plant.sensor.json", 0, 8),
        (None, ' {"id":\n "12"}\n', "plant.sensor.json", 0, 9),
        (None, '', "plant.sensor.json", 0, 10),
    ]
    got = {r.offset: r.ok for r in messages.json_documents(envelopes(spark, rows)).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: True, 6: False, 7: False, 8: False, 9: True, 10: False}


def test_tick_routing_by_signed_remainder(spark):
    texts = ["4", "7", "-3", "-4", "x", "", " 17", "1.5e3", "+5", "9223372036854775808", "-9223372036854775808"]
    rows = [(None, t, "plant.ticks.text", 0, i) for i, t in enumerate(texts)]
    got = [(r.value, r.target_partition) for r in messages.route_ticks(envelopes(spark, rows)).orderBy("offset").collect()]
    assert got == [("4", 0), ("7", 1), ("-3", 2), ("-4", 0), ("x", None), ("", None), (" 17", None), ("1.5e3", None),
                   ("+5", None), ("9223372036854775808", None), ("-9223372036854775808", 0)]


def test_text_values_replace_invalid_utf8(spark):
    rows = [(None, b"ab\xffc", "plant.ticks.text", 0, 1), (None, b"", "plant.ticks.text", 0, 2)]
    got = [r.value for r in messages.text_values(envelopes(spark, rows)).orderBy("offset").collect()]
    assert got == ["ab�c", ""]


def test_payload_status_per_topic(spark):
    rows = [
        (None, bytes.fromhex("02310000c03fd00f"), "plant.sensor.avro", 0, 1),
        (None, b"", "plant.sensor.avro", 0, 2),
        (None, bytes.fromhex("02026102"), "plant.user.avro", 0, 3),
        (None, bytes.fromhex("02026106"), "plant.user.avro", 0, 4),
        (None, '{"id":"1","reading":"2.5","timestamp":3}', "plant.sensor.json", 0, 5),
        (None, '{"id":"1","timestamp":3}', "plant.sensor.json", 0, 6),
        (None, "-12", "plant.ticks.text", 0, 7),
        (None, " 12", "plant.ticks.text", 0, 8),
        (None, "x", "other.topic", 0, 9),
    ]
    got = {r.offset: r.status for r in messages.payload_status(envelopes(spark, rows)).collect()}
    assert got == {1: "ok", 2: "bad_avro", 3: "ok", 4: "bad_avro", 5: "ok", 6: "bad_json", 7: "ok", 8: "bad_text", 9: "unknown_topic"}


def test_message_dedup_keeps_earliest_and_is_idempotent(spark):
    rows = [
        (None, "a", "t", 0, 1), (None, "a", "t", 0, 1), (None, "a", "t", 0, 5), ("k", "a", "t", 0, 6),
        ("k", "a", "t", 0, 9), (None, "a", "t", 1, 7), (None, "b", "t", 0, 8),
    ]
    once = messages.drop_repeated_messages(envelopes(spark, rows))
    got = sorted((r.partition, r.offset) for r in once.collect())
    assert got == [(0, 1), (0, 6), (0, 8), (1, 7)]
    again = sorted((r.partition, r.offset) for r in messages.drop_repeated_messages(once).collect())
    assert again == got


def test_offset_gaps_across_buckets(spark):
    offsets = [0, 1, 2, 5, 6, 10, 10, 11, 20, 21, 22, 40]
    rows = [(None, "v", "t", 0, o) for o in offsets] + [(None, "v", "t", 1, o) for o in (3, 4, 5)]
    env = envelopes(spark, rows)
    want = [("t", 0, 3, 4, 2), ("t", 0, 7, 9, 3), ("t", 0, 12, 19, 8), ("t", 0, 23, 39, 17)]
    for rpb in (None, 2):
        got = sorted(tuple(r) for r in messages.offset_gaps(env, rows_per_bucket=rpb).collect())
        assert got == want


def test_partition_summary_counts(spark):
    rows = [(None, "ab", "t", 0, 1), (None, "ab", "t", 0, 1), ("k", "", "t", 0, 2), (None, "xyz", "t", 0, 3)]
    from tidewatch.sources import messages as distinct_messages

    r = messages.partition_summary(distinct_messages(envelopes(spark, rows))).collect()[0]
    assert (r.messages, r.min_offset, r.max_offset, r.null_keys, r.empty_values, r.value_bytes) == (3, 1, 3, 2, 1, 5)


def test_unified_ingest_reasons(spark):
    rows = [
        (None, bytes.fromhex("02310000c03fd00f"), "plant.sensor.avro", 0, 1),
        (None, bytes.fromhex("0231"), "plant.sensor.avro", 0, 2),
        (None, '{"id":"2","reading":3,"timestamp":4}', "plant.sensor.json", 0, 3),
        (None, '{"id":"2"', "plant.sensor.json", 0, 4),
        (None, '{"id":"2","reading":null,"timestamp":4}', "plant.sensor.json", 0, 5),
    ]
    got = {r.offset: (r.id, r.reason) for r in messages.sensor_readings_from_bus(envelopes(spark, rows)).collect()}
    assert got == {1: ("1", None), 2: (None, "bad_avro"), 3: ("2", None), 4: (None, "not_json_object"),
                   5: (None, "missing_or_invalid_field")}


def test_encoded_readings_skip_null_readings(spark):
    df = spark.createDataFrame([(1, "1", 1.5, 1000), (2, "1", None, 1000)], "seq bigint, id string, reading float, timestamp bigint")
    got = {r.seq: (r.ok, None if r.value is None else bytes(r.value).hex()) for r in messages.encode_readings(df).collect()}
    assert got == {1: (True, "02310000c03fd00f"), 2: (False, None)}


def test_json_numbers_convert_through_their_text(spark):
    # Made-up payloads: each value as id and as timestamp.
    want = {
        "12": ("12", 12), "12.0": ("12.0", None), "12.50": ("12.5", None), "1e3": ("1000.0", None),
        "12345678.5": ("1.23456785E7", None), "0.0001": ("1.0E-4", None), "123456789012345678901": ("123456789012345678901", None),
        '"012"': ("012", 12), "true": (None, None), '{"a":1}': (None, None), "[1]": (None, None), "null": (None, None),
    }
    rows = [(v, f'{{"id":{v},"reading":1,"timestamp":{v}}}'.encode()) for v in want]
    got = messages.json_sensor_fields(spark.createDataFrame(rows, "v string, value binary")).collect()
    assert {r.v: (r.id, r.timestamp) for r in got} == want
