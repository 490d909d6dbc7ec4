"""Fleet views, daily profiles and recovered trips against plain Python over the same rows."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fareway.operators import cleaning, messages
from fareway.plans import day_profiles, fleet, recovery

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def cleaned(spark, odd):
    return cleaning.clean_trips(spark.read.parquet(f"{odd}/landed_trips.parquet")).collect()


def missing(value):
    return value is None or isinstance(value, float) and math.isnan(value)


def test_cabs_in_use_match_a_count_at_every_start(spark, odd, cleaned):
    trips = defaultdict(list)
    for r in cleaned:
        if r.pickup_ts and r.dropoff_ts:
            day = r.pickup_ts.replace(hour=0, minute=0, second=0, microsecond=0)
            while day < r.dropoff_ts:
                trips[day.date(), r.VendorID].append((max(r.pickup_ts, day), min(r.dropoff_ts, day + DAY)))
                day += DAY
    expected = set()
    for key, spans in trips.items():
        at = {moment: sum(a <= moment < b for a, b in spans) for moment, _ in spans}
        peak = max(at.values())
        expected.add((*key, len(spans), peak, min(m for m, n in at.items() if n == peak)))
    assert set(map(tuple, fleet.fleet_in_use(spark, odd).collect())) == expected


def test_carried_over_and_touching_trips(spark):
    at = dt.datetime(2026, 2, 1, 23, 50)
    rows = [(1, at, at + dt.timedelta(minutes=20)), (1, at + dt.timedelta(minutes=20), at + dt.timedelta(minutes=30)), (None, at, at + dt.timedelta(minutes=10)), (2, None, at)]
    found = fleet.cabs_in_use(spark.createDataFrame(rows, "VendorID int, pickup_ts timestamp, dropoff_ts timestamp"))
    midnight = dt.datetime(2026, 2, 2)
    assert set(map(tuple, found.collect())) == {
        (at.date(), 1, 1, 1, at),
        (midnight.date(), 1, 2, 1, midnight),
        (at.date(), None, 1, 1, at),
    }


def test_unusual_fares_match_plain_quartiles(spark, odd, cleaned):
    alike = defaultdict(list)
    for r in cleaned:
        if not missing(r.trip_distance) and not missing(r.fare_amount):
            alike[None if missing(r.RatecodeID) else r.RatecodeID, math.floor(r.trip_distance)].append((r.fare_amount, r.trip_id))
    expected = set()
    for (code, miles), trips in alike.items():
        fares = sorted(fare for fare, _ in trips)
        q1, q3 = (fares[-(-k * len(fares) // 4) - 1] for k in (1, 3))
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        expected |= {(trip, code, miles, fare, low, high) for fare, trip in trips if not low <= fare <= high}
    found = set(map(tuple, fleet.unusual_fares(spark, odd).collect()))
    assert found == expected and found


def test_forecast_beats_one_number_for_all(spark, sf001):
    rows = fleet.forecast_demand(spark, sf001).collect()
    zones = spark.read.parquet(f"{sf001}/taxi_zones.parquet").count()
    start, end = dt.datetime(2026, 3, 25), dt.datetime(2026, 4, 1)
    recorded = spark.read.parquet(f"{sf001}/trip_source.parquet").where(F.col("tpep_pickup_datetime").between(start, end - dt.timedelta(microseconds=1)))
    assert len({(r.LocationID, r.hour_start) for r in rows}) == len(rows) == 168 * zones
    assert sum(r.trips for r in rows) == recorded.count() and all(r.expected >= 0 for r in rows)
    mean = sum(r.trips for r in rows) / len(rows)
    assert sum((r.expected - r.trips) ** 2 for r in rows) <= 0.85 * sum((r.trips - mean) ** 2 for r in rows)


def test_profiles_from_summaries_match_all_rows(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/landed_trips.parquet")
    rows = raw.select("ingestion_time", "trip_id", "trip_distance", "fare_amount").collect()
    spans = defaultdict(list)
    for r in rows:
        day = r.ingestion_time.date()
        for key in (("day", day), ("month", day.replace(day=1)), ("all", min(r.ingestion_time.date() for r in rows))):
            spans[key].append(r)
    found = day_profiles.profile_days(spark, odd).collect()
    assert {(r.level, r.span_start) for r in found} == set(spans)
    for r in found:
        of_span = spans[r.level, r.span_start]
        trips = len({t.trip_id for t in of_span} - {None})
        assert r.rows == len(of_span) and abs(r.approx_trips - trips) <= 0.05 * trips
        for name, column in (("dist", "trip_distance"), ("fare", "fare_amount")):
            values = [t[column] for t in of_span if not missing(t[column])]
            assert r[f"{name}_zero_or_negative"] == sum(v <= 0 for v in values)
            if values:
                median = r[f"median_{name}"]
                assert r[f"min_{name}"] == min(values) and sum(v < median for v in values) <= 0.52 * len(values) >= sum(v > median for v in values)
            else:
                assert r[f"median_{name}"] is None


def test_a_day_can_be_summarised_again(spark, odd, tmp_path):
    raw, path = spark.read.parquet(f"{odd}/landed_trips.parquet"), str(tmp_path / "days")
    day = raw.agg(F.max(F.to_date("ingestion_time"))).first()[0]
    day_profiles.store_days(raw.where(F.to_date("ingestion_time") < day), path)
    for part in (raw.limit(0), raw.where(F.to_date("ingestion_time") == day)) * 2:
        day_profiles.store_days(part, path)
    stored = day_profiles.profile_spans(day_profiles.read_version(spark, day_profiles.latest(spark, path), day_profiles.SUMMARY_SCHEMA))
    assert stored.where("level = 'all'").first().rows == raw.count()


def test_recovered_trips_take_the_first_value_there_is(spark, odd):
    found = recovery.recover_trips(spark, odd)
    raw, topic, sql = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("landed_trips", "trip_messages", "sql_trips"))
    trips = defaultdict(list)
    for r in raw.collect():
        trips[r.trip_id].append((0, r.kafka_timestamp, r.kafka_offset, r.ingestion_time, r.asDict()))
    for r in messages.decode_messages(topic).collect():
        trips[r.trip_id].append((1, r.kafka_timestamp, r.offset, r.partition, r.asDict()))
    for r in sql.collect():
        times = {"pickup_ts": r.tpep_pickup_datetime, "dropoff_ts": r.tpep_dropoff_datetime}
        trips[r.trip_id].append((2, 0, 0, 0, r.asDict() | times))
    trips.pop(None, None)
    rows = {r.trip_id: r for r in found.collect()}
    assert rows.keys() == trips.keys() and len(rows) == found.count()
    for trip, held in trips.items():
        held.sort(key=lambda h: h[:4])
        assert rows[trip].stores == [name for n, name in enumerate(recovery.STORES) if any(h[0] == n for h in held)]
        for c in recovery.FIELDS:
            assert rows[trip][c] == next((h[4][c] for h in held if not missing(h[4][c])), None), (trip, c)
