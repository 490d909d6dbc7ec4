"""Decoder behaviour on hand-made payloads, and laws over the topic table."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fareway.operators import messages
from fareway.schema import ENVELOPE_SCHEMA

GOOD = (
    '{"VendorID": 1, "tpep_pickup_datetime": "2026-02-01 10:00:00", '
    '"tpep_dropoff_datetime": "2026-02-01 10:12:00.250000", "passenger_count": 1.0, "trip_distance": 2.5, '
    '"RatecodeID": 1.0, "store_and_fwd_flag": "N", "PULocationID": 10, "DOLocationID": 20, "payment_type": 1, '
    '"fare_amount": 12.5, "extra": 0.0, "mta_tax": 0.5, "tip_amount": 1.0, "tolls_amount": 0.0, '
    '"improvement_surcharge": 1.0, "total_amount": 17.5, "congestion_surcharge": 2.5, "Airport_fee": 0.0, '
    '"cbd_congestion_fee": 0.75, "trip_id": %s}'
)

# Payloads made up for these tests, each with one defect.
PAYLOADS = [
    ("good", GOOD % "7"),
    ("float_int", (GOOD % "8").replace('"payment_type": 1', '"payment_type": 2.0')),
    ("bare_nan", (GOOD % "9").replace('"tip_amount": 1.0', '"tip_amount": NaN')),
    ("text_float", (GOOD % "10").replace('"tip_amount": 1.0', '"tip_amount": "abc"')),
    ("lower_key", (GOOD % "11").replace('"Airport_fee"', '"airport_fee"')),
    ("nat", (GOOD % "12").replace('"2026-02-01 10:00:00"', '"NaT"')),
    ("cut", (GOOD % "13")[:80]),
    ("ping", "ping"),
    ("null_text", "null"),
    ("array", "[]"),
    ("text_id", '{"trip_id": "n/a"}'),
    ("big_id", GOOD % "3000000000"),
    ("extra_key", (GOOD % "14").replace('{"VendorID"', '{"notes": "ünïcode ✓", "VendorID"')),
    ("no_value", None),
]


@pytest.fixture(scope="module")
def envelope(spark):
    rows = [
        (None if name == "ping" else b"k", None if v is None else v.encode(), "taxi_trips", 0, i, dt.datetime(2026, 3, 1), 0)
        for i, (name, v) in enumerate(PAYLOADS)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _decoded(envelope):
    rows = messages.decode_messages(envelope).orderBy("offset").collect()
    return {name: r for (name, _), r in zip(PAYLOADS, rows)}


def test_decode_fields_and_corrupt_flags(envelope):
    d = _decoded(envelope)
    assert d["good"]["corrupt"] is False and d["good"]["trip_id"] == 7
    assert d["good"]["pickup_ts"] == dt.datetime(2026, 2, 1, 10, 0, 0)
    assert d["good"]["dropoff_ts"] == dt.datetime(2026, 2, 1, 10, 12, 0, 250000)
    assert d["float_int"]["payment_type"] is None and d["float_int"]["corrupt"] is True
    assert d["float_int"]["fare_amount"] == 12.5
    assert math.isnan(d["bare_nan"]["tip_amount"]) and d["bare_nan"]["corrupt"] is False
    assert d["text_float"]["tip_amount"] is None and d["text_float"]["corrupt"] is True
    assert d["lower_key"]["Airport_fee"] is None and d["lower_key"]["corrupt"] is False
    assert d["nat"]["pickup_ts"] is None and d["nat"]["corrupt"] is False
    for name in ("cut", "ping", "null_text", "array"):
        assert d[name]["trip_id"] is None and d[name]["VendorID"] is None and d[name]["corrupt"] is True, name
    assert d["text_id"]["trip_id"] is None and d["text_id"]["corrupt"] is True
    assert d["big_id"]["trip_id"] == 3000000000
    assert d["extra_key"]["corrupt"] is False and d["extra_key"]["trip_id"] == 14
    assert d["no_value"]["corrupt"] is False and d["no_value"]["raw_json"] is None


def test_time_parse_ignores_session_zone(spark, envelope):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = messages.decode_messages(envelope).filter("offset = 0").select(F.unix_micros("pickup_ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r == int(dt.datetime(2026, 2, 1, 10, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_rejection_reasons(envelope):
    reasons = {r["offset"]: r["reason"] for r in messages.rejected_messages(envelope).collect()}
    by_name = {name: reasons.get(i) for i, (name, _) in enumerate(PAYLOADS)}
    assert by_name["good"] is None
    assert by_name["cut"] == "unreadable" and by_name["ping"] == "unreadable" and by_name["no_value"] == "unreadable"
    assert by_name["text_id"] == "no_trip_id"
    assert by_name["nat"] == "no_pickup"
    assert by_name["bare_nan"] is None


def test_sql_rows_truncate_and_null_nan(envelope):
    rows = {r["offset"]: r for r in messages.to_sql_rows(envelope).collect()}
    assert rows[0]["passenger_count"] == 1 and rows[0]["tpep_dropoff_datetime"].microsecond == 250000
    assert rows[2]["tip_amount"] is None
    assert all(rows[6][c] is None for c in ("trip_id", "VendorID", "fare_amount"))


def test_set_aside_only_null_ids(envelope):
    aside = {r["offset"] for r in messages.set_aside(envelope).collect()}
    expected = {i for i, (name, _) in enumerate(PAYLOADS) if name in {"cut", "ping", "null_text", "array", "text_id", "no_value"}}
    assert aside == expected


def test_every_message_is_ingested_or_rejected(spark, sf001):
    topic = spark.read.parquet(f"{sf001}/trip_messages.parquet")
    total = topic.count()
    rejected = messages.rejected_messages(topic).count()
    from fareway.operators.cleaning import gate

    ingested = gate(messages.to_raw_rows(topic)).count()
    assert rejected + ingested == total


def test_successor_across_blocks(spark):
    values = [1, 2, 5, (1 << 20) + 3, (1 << 41) + 7, (1 << 41) + 9]
    df = spark.createDataFrame([(v,) for v in values + [5, None]], "v bigint")
    got = dict(messages.successor(df, "v", bits=20).select("v", "next").collect())
    assert got == {a: b for a, b in zip(values, values[1:] + [None])}


def test_narrow_floats_reproduce_32_bit_values(spark):
    from fareway.operators.cleaning import clean_trips
    from fareway.schema import WIRE_SCHEMA, narrow_floats

    payload = (GOOD % "21").replace('"fare_amount": 12.5', '"fare_amount": 0.01')
    env = spark.createDataFrame([(b"21", payload.encode(), "taxi_trips", 0, 0, dt.datetime(2026, 3, 1), 0)], ENVELOPE_SCHEMA)
    wide = clean_trips(messages.to_raw_rows(env)).first()
    narrow_rows = messages.to_raw_rows(env, schema=narrow_floats(WIRE_SCHEMA))
    assert dict(narrow_rows.dtypes)["fare_amount"] == "double"
    narrow = clean_trips(narrow_rows).first()
    assert wide["is_high_quality"] is True
    assert narrow["is_high_quality"] is False and narrow["fare_amount"] < 0.01


def test_preview_shows_decoded_fields_beside_the_text(spark, odd):
    topic = spark.read.parquet(f"{odd}/trip_messages.parquet")
    shown = messages.decode_preview(topic)
    assert shown.columns == ["raw_json", "trip_id", "passenger_count", "RatecodeID", "payment_type"]
    decoded = messages.decode_messages(topic).select(*shown.columns)
    assert sorted(map(str, shown.collect())) == sorted(map(str, decoded.collect()))
