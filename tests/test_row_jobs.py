"""Row-wise jobs against brute-force Python versions over the whole tables."""

from __future__ import annotations

import json
import math
import re
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tidewatch.plans import events, messaging, monitoring


def _rows(tables_dir: str, name: str):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _distinct(rows, key="seq"):
    return list({r[key]: r for r in rows}.values())


def _bus(tables_dir: str, topic: str | None = None):
    out = {}
    for r in _rows(tables_dir, "bus_messages"):
        if topic is None or r["topic"] == topic:
            out[(r["topic"], r["partition"], r["offset"])] = r
    return list(out.values())


def _float_text(v):
    if v is None:
        return "null"
    if math.isnan(v):
        return "NaN"
    text = np.format_float_positional(np.float32(v), unique=True, trim="0")
    return text + "0" if text.endswith(".") else text


def _varint(b: bytes, i: int, max_bytes: int):
    z, shift = 0, 0
    for _ in range(max_bytes):
        if i >= len(b):
            return None, i
        byte = b[i]
        i += 1
        z |= (byte & 0x7F) << shift
        shift += 7
        if byte < 0x80:
            z &= (1 << 64) - 1
            value = (z >> 1) ^ -(z & 1)
            return value, i
    return None, i


def _string(b: bytes, i: int):
    n, i = _varint(b, i, 5)
    if n is None or n < 0 or i + n > len(b):
        return None, i
    return b[i : i + n].decode("utf-8", "replace"), i + n


def py_sensor(b):
    if not b:
        return None
    text, i = _string(b, 0)
    if text is None or i + 4 > len(b):
        return None
    reading = struct.unpack("<f", b[i : i + 4])[0]
    ts, j = _varint(b, i + 4, 10)
    if ts is None or j != len(b):
        return None
    return text, reading, ts


def py_user(b):
    if not b:
        return None
    uid, i = _varint(b, 0, 5)
    if uid is None or not -(2**31) <= uid < 2**31:
        return None
    name, i = _string(b, i)
    if name is None:
        return None
    branch, i = _varint(b, i, 5)
    if branch == 1:
        return (uid, name, None) if i == len(b) else None
    if branch == 0:
        email, i = _string(b, i)
        return (uid, name, email) if email is not None and i == len(b) else None
    return None


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_console_lines(spark, request, tables):
    d = request.getfixturevalue(tables)
    want = [(r["seq"], f"SensorReading({r['id']},{_float_text(r['reading'])},{r['timestamp']})") for r in _distinct(_rows(d, "sensor_readings"))]
    assert_same_rows(monitoring.console_lines(spark, d).collect(), want, "console_lines")


def test_nested_events_to_json(spark, odd):
    def doc(r):
        out = {"id": r["id"], "timestamp": r["timestamp"]}
        if r["description"] is not None:
            out["description"] = {k: v for k, v in r["description"].items() if v is not None}
        return json.dumps(out, sort_keys=True)

    want = [(r["seq"], doc(r)) for r in _distinct(_rows(odd, "nested_events"))]
    got = [(r.seq, json.dumps(json.loads(r.json), sort_keys=True)) for r in events.nested_events_to_json(spark, odd).collect()]
    assert_same_rows(got, want, "json export")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_avro_decode_jobs(spark, request, tables):
    d = request.getfixturevalue(tables)
    sensors = [(m["partition"], m["offset"], *py_sensor(m["value"])) for m in _bus(d, "plant.sensor.avro") if py_sensor(m["value"])]
    assert_same_rows(messaging.avro_reading_decode(spark, d).collect(), sensors, "avro readings")
    users = [(m["partition"], m["offset"], *py_user(m["value"])) for m in _bus(d, "plant.user.avro") if py_user(m["value"])]
    assert_same_rows(messaging.user_avro_decode(spark, d).collect(), users, "avro users")


def test_payload_status(spark, sf001):
    def status(m):
        v, t = m["value"], m["topic"]
        if t == "plant.sensor.avro":
            return "ok" if py_sensor(v) else "bad_avro"
        if t == "plant.user.avro":
            return "ok" if py_user(v) else "bad_avro"
        if t == "plant.ticks.text":
            text = v.decode("utf-8", "replace")
            ok = re.fullmatch(r"-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
            return "ok" if ok else "bad_text"
        if t == "plant.sensor.json":
            from tests.test_json_jobs import _loads, _long, _reading, _text

            try:
                doc = _loads(v.decode("utf-8", "replace"))
            except ValueError:
                return "bad_json"
            good = isinstance(doc, dict) and _text(doc.get("id")) is not None
            good = good and _reading(doc.get("reading")) is not None and _long(doc.get("timestamp")) is not None
            return "ok" if good else "bad_json"
        return "unknown_topic"

    want = [(m["topic"], m["partition"], m["offset"], status(m)) for m in _bus(sf001)]
    assert_same_rows(messaging.bus_payload_validation(spark, sf001).collect(), want, "payload status")


def test_unified_ingest(spark, sf001):
    from tests.test_json_jobs import _typed

    want = [("plant.sensor.avro", m["partition"], m["offset"], *py_sensor(m["value"])) for m in _bus(sf001, "plant.sensor.avro") if py_sensor(m["value"])]
    want += [("plant.sensor.json", *r) for r in _typed(sf001) if None not in r]
    assert_same_rows(messaging.unified_readings_ingest(spark, sf001).collect(), want, "unified ingest")
