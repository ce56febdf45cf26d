"""JSON message jobs against a brute-force Python reading of the same payloads."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tidewatch.operators import messages as ops
from tidewatch.plans import messaging
from tidewatch.sources import messages, read_bus


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _reject_constant(name):
    raise ValueError(name)


def _loads(text: str):
    def no_duplicates(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    return json.loads(
        text, parse_int=_Number, parse_float=_Number, parse_constant=_reject_constant, object_pairs_hook=no_duplicates
    )


def _messages(tables_dir: str, topic: str):
    t = pq.read_table(f"{tables_dir}/bus_messages.parquet").to_pylist()
    seen = {}
    for r in t:
        if r["topic"] == topic:
            seen[(r["partition"], r["offset"])] = r
    return seen.values()


def _text(v):
    if isinstance(v, _Number):
        return str(v)
    if isinstance(v, str):
        return v
    return None


def _reading(v):
    text = _text(v)
    if text is None or not re.fullmatch(r"\s*[-+]?(NaN|Infinity|[0-9.]+([eE][-+]?[0-9]+)?)\s*", text):
        return None
    try:
        return float(np.float32(float(text)))
    except ValueError:
        return None


def _long(v):
    text = _text(v)
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    n = int(text)
    return n if -(2**63) <= n < 2**63 else None


def _typed(tables_dir: str):
    for m in _messages(tables_dir, "plant.sensor.json"):
        try:
            doc = _loads(m["value"].decode("utf-8", "replace"))
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        yield m["partition"], m["offset"], _text(doc.get("id")), _reading(doc.get("reading")), _long(doc.get("timestamp"))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_typed_projection_matches_python(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    want = list(_typed(tables_dir))
    got = messaging.typed_projection(spark, tables_dir).collect()
    assert_same_rows(got, want, "typed_projection")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_sensor_replay_matches_python(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    want = [r for r in _typed(tables_dir) if r[2] is not None and r[3] is not None and r[4] is not None]
    got = messaging.sensor_replay_consume(spark, tables_dir).collect()
    assert_same_rows(got, want, "sensor_replay_consume")


def test_json_decode_keeps_exactly_the_valid_documents(spark, sf001):
    want = set()
    for m in _messages(sf001, "plant.sensor.json"):
        try:
            _loads(m["value"].decode("utf-8", "replace"))
            if m["key"] is not None:
                _loads(m["key"].decode("utf-8", "replace"))
        except ValueError:
            continue
        want.add((m["partition"], m["offset"]))
    rows = messaging.json_message_decode(spark, sf001).collect()
    assert {(r.metadata.partition, r.metadata.offset) for r in rows} == want
    sample = {(r.metadata.partition, r.metadata.offset): r for r in rows}
    for m in list(_messages(sf001, "plant.sensor.json"))[:200]:
        key = (m["partition"], m["offset"])
        if key in sample:
            parsed = json.loads(m["value"].decode("utf-8", "replace"))
            assert json.loads(sample[key].value.toJson()) == parsed


def _plain_profile(rows):
    """Kinds of each top-level field, by Python's own JSON reader."""

    def unique(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError("a field is named twice")
        return dict(pairs)

    def refuse(name):
        raise ValueError(name)

    class Decimal(str):
        pass

    kinds = {str: "string", int: "integer", Decimal: "decimal", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    found, good = {}, 0
    for value, when in rows:
        try:
            doc = json.loads(value.decode("utf-8"), object_pairs_hook=unique, parse_float=Decimal, parse_constant=refuse)
        except ValueError:
            continue
        if isinstance(doc, dict):
            good += 1
            for field, item in doc.items():
                found.setdefault((field, kinds[type(item)]), []).append(when)
    return [(f, k, len(t), len(t) / good, min(t), max(t)) for (f, k), t in found.items()]


def test_field_profile_of_the_topic(spark, odd):
    msgs = messages(read_bus(spark, f"{odd}/bus_messages.parquet", ["plant.sensor.json"])).collect()
    want = _plain_profile([(bytes(r.value), r.timestamp) for r in msgs])
    assert_same_rows(messaging.json_field_profile(spark, odd).collect(), want, "field profile")


def test_field_profile_of_odd_payloads(spark):
    # Made-up payloads with every kind, fields that differ by case, blanks or escapes, and several that are no object.
    texts = [b'{"a":1,"A":1.0,"a ":1e2,"\\u0061b":null}', b'{"a":123456789012345678901,"b":{"x":1},"c":[],"d":true,"":"s"}', b'{"a":1,"a":2}',
             b'{"a":{"b":1,"b":2}}', b'{"a":NaN}', b"[1]", b"", b'{"a":1} x', b"{}", b'{"a":"\xff"}', b'\n{ "a" :\t-0.5 }\n']
    rows = [(t, k) for k, t in enumerate(texts)]
    docs = ops.json_objects(spark.createDataFrame(rows, "value binary, timestamp int")).where("doc IS NOT NULL")
    assert_same_rows(ops.json_field_profile(docs).collect(), _plain_profile(rows), "odd payloads")
