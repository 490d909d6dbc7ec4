"""decode_messages against a plain-Python decoder, message by message."""

import json
import math

import pyarrow.parquet as pq
import pytest

from fareway.operators.messages import decode_messages, rejected_messages
from fareway.schema import ENVELOPE_SCHEMA, WIRE_SCHEMA

INT_LIMITS = {"int": 2**31, "bigint": 2**63}


def _decode(value: bytes | None):
    """(fields, corrupt) the way the decoder is specified."""
    names = WIRE_SCHEMA.fieldNames()
    if value is None:
        return {n: None for n in names}, False
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return {n: None for n in names}, True
    if not isinstance(obj, dict):
        return {n: None for n in names}, True
    out, corrupt = {}, False
    for f in WIRE_SCHEMA.fields:
        v, kind = obj.get(f.name), f.dataType.simpleString()
        if v is None:
            out[f.name] = None
        elif kind in INT_LIMITS:
            ok = isinstance(v, int) and not isinstance(v, bool) and -INT_LIMITS[kind] <= v < INT_LIMITS[kind]
            out[f.name] = v if ok else None
            corrupt |= not ok
        elif kind == "double":
            if isinstance(v, (int, float)) and not isinstance(v, bool) and not math.isinf(v):
                out[f.name] = float(v)
            elif v == "NaN":
                out[f.name] = math.nan
            else:
                out[f.name] = None
                corrupt = True
        else:
            out[f.name] = v
    return out, corrupt


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


# Made up for the test: payloads that only a strict reader tells apart.
PAYLOADS = [
    "", " ", "null", "5", '"text"', "[]", '[{"trip_id": 5}]', "{}", ' {"trip_id": 5} ', '{"trip_id": 5} xyz',
    '{"trip_id": 5}{"trip_id": 6}', '{"trip_id": 5}, {"trip_id": 6}', '{"trip_id": 5},"x":1', '{"trip_id": 5},"_end":true}',
    '{"trip_id": 5},"_body":{"trip_id": 6}', '{"trip_id": 5}} {', '{"trip_id": 5}}', '{"trip_id": 5', '{"trip_id": 5,',
    "{'trip_id': 5}", '{"trip_id": 5, "fare_amount": "Infinity"}', '{"trip_id": 5, "fare_amount": Infinity}',
    '{"trip_id": 5, "fare_amount": -Infinity}', '{"trip_id": 5, "fare_amount": NaN}', '{"trip_id": 5, "fare_amount": "NaN"}',
    '{"trip_id": 5, "fare_amount": "x"}', '{"trip_id": 2.0, "fare_amount": 7}', '{"trip_id": "5"}', '{"trip_id": NaN}',
    '{"trip_id": 5, "more": {"a": {}}, "fare_amount": 7.5}', '{"more": [{"a": 1}, {"a": 2}], "trip_id": 5}',
    '{"trip_id": 5, "store_and_fwd_flag": "},"}', '{"Trip_ID": 5}',
]


def test_strict_payloads_match_python_json(spark):
    rows = [(None, bytearray(p.encode()), "taxi_trips", 0, i, None, 0) for i, p in enumerate(PAYLOADS)]
    env = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    got = {r["offset"]: r for r in decode_messages(env).collect()}
    for i, payload in enumerate(PAYLOADS):
        fields, corrupt = _decode(payload.encode())
        assert got[i]["corrupt"] is corrupt, payload
        for name in ("trip_id", "fare_amount", "store_and_fwd_flag"):
            assert _same(fields[name], got[i][name]), (payload, name, got[i][name])


def test_unreadable_values_are_rejected_as_such(spark):
    rows = [(None, bytearray(p.encode()), "taxi_trips", 0, i, None, 0) for i, p in enumerate(["", '{"trip_id": 5} xyz', "{}"])]
    found = rejected_messages(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).orderBy("offset").collect()
    assert [r["reason"] for r in found] == ["unreadable", "unreadable", "no_trip_id"]
