"""Jobs that replay a topic's history, against plain Python over the decoded messages."""

from __future__ import annotations

import math
import struct

from tests.compare import assert_same_rows
from tidewatch.plans import messaging
from tidewatch.sources import messages, read_bus, read_table


def test_user_profile_sync(spark, odd):
    want = {r.id: (r.id, r.name, r.email, False) for r in read_table(spark, odd, "user_records").collect()}
    sent = {(r.partition, r.offset): r.timestamp for r in messages(read_bus(spark, f"{odd}/bus_messages.parquet", ["plant.user.avro"])).collect()}
    good = messaging.user_avro_decode(spark, odd).collect()
    for r in sorted(good, key=lambda r: (sent[r.partition, r.offset], r.partition, r.offset)):
        want[r.id] = (r.id, r.name, r.email, True)
    assert good
    assert_same_rows(messaging.user_profile_sync(spark, odd).collect(), list(want.values()), "user profiles")


def test_sensor_alert_backfill(spark, sf0001):
    raw = {(r.partition, r.offset): r for r in messages(read_bus(spark, f"{sf0001}/bus_messages.parquet", ["plant.sensor.avro"])).collect()}
    seen, rows = set(), []
    for r in sorted(messaging.avro_reading_decode(spark, sf0001).collect(), key=lambda r: (r.partition, r.offset)):
        m = raw[r.partition, r.offset]
        if (r.partition, m.key, bytes(m.value)) not in seen:
            seen.add((r.partition, m.key, bytes(m.value)))
            rows.append((m.timestamp, r.partition, r.offset, r.id, r.reading, r.timestamp))
    previous, want = {}, []
    for _, partition, offset, id_, reading, ts in sorted(rows, key=lambda r: r[:3]):
        change = abs(reading - previous.get(id_, 0.0))
        if reading < 32:
            want.append((partition, offset, "freezing", id_, reading, ts))
        if not math.isnan(change) and struct.unpack("f", struct.pack("f", change))[0] > 10:
            want.append((partition, offset, "fluctuation", id_, reading, ts))
        previous[id_] = reading
    assert want
    assert_same_rows(messaging.sensor_alert_backfill(spark, sf0001).collect(), want, "alert log")
