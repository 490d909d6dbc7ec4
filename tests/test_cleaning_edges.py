"""Hand-written edge rows for the ingest gate and the cleaner.

Every row starts from one plausible trip and changes one thing; trip_id is the
case number.  The rows are made up for these tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fareway.operators import cleaning, reports
from fareway.plans.cleaning_job import clean_landed_trips, read_cleaned, run_cleaning
from fareway.schema import RAW_COLUMNS, RAW_SCHEMA

T0 = dt.datetime(2025, 1, 1, 10, 0, 0)
NAN = float("nan")

BASE = {
    "VendorID": 1,
    "passenger_count": 2.0,
    "trip_distance": 3.0,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 100,
    "DOLocationID": 200,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 1.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 99.0,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.75,
    "kafka_timestamp": dt.datetime(2025, 1, 2),
    "pickup_ts": T0,
    "dropoff_ts": dt.datetime(2025, 1, 1, 10, 12, 0),
    "ingestion_time": dt.datetime(2025, 1, 3),
}

# case: (changes, gate keeps, cleaner keeps, total, high quality)
CASES = {
    1: ({}, True, True, 17.75, True),
    2: ({"trip_id": None}, False, False, None, None),
    3: ({}, True, True, 17.75, True),
    4: ({"dropoff_ts": dt.datetime(2025, 1, 1, 9, 48)}, True, True, 17.75, True),
    5: ({"dropoff_ts": T0}, True, False, None, None),
    6: ({"pickup_ts": None}, False, False, None, None),
    7: ({"passenger_count": -2.0}, True, True, 17.75, True),
    8: ({"passenger_count": 0.0}, True, True, 17.75, True),
    9: ({"passenger_count": None}, True, True, 17.75, True),
    10: ({"trip_distance": 0.0}, False, False, None, None),
    11: ({"fare_amount": -10.0}, False, True, 17.75, True),
    12: ({"fare_amount": 0.0}, False, False, None, None),
    13: ({"tip_amount": -2.0, "extra": None}, True, True, 16.75, True),
    14: ({"congestion_surcharge": -2.5}, True, True, 12.75, True),
    15: ({"cbd_congestion_fee": -0.75}, True, True, 16.25, True),
    16: ({"cbd_congestion_fee": None}, True, True, 17.0, True),
    17: ({"trip_distance": 30.0}, True, True, 17.75, True),
    18: ({"trip_distance": 30.25}, True, False, None, None),
    19: ({"dropoff_ts": dt.datetime(2025, 1, 2, 10, 0, 0)}, True, True, 17.75, True),
    20: ({"dropoff_ts": dt.datetime(2025, 1, 2, 10, 0, 1)}, True, False, None, None),
    21: ({"PULocationID": 264}, True, True, 17.75, True),
    22: ({"DOLocationID": 1000}, True, False, None, None),
    23: ({"PULocationID": None}, True, False, None, None),
    24: ({"payment_type": None}, True, False, None, None),
    25: ({"payment_type": 0}, True, True, 17.75, True),
    26: ({"trip_distance": 0.0625}, True, True, 17.75, False),
    27: ({"trip_distance": 250.0, "dropoff_ts": dt.datetime(2025, 1, 1, 13, 0)}, True, True, 17.75, False),
    28: ({"Airport_fee": NAN}, True, True, NAN, True),
    29: ({"trip_distance": NAN}, True, False, None, None),
    30: ({"fare_amount": NAN}, True, True, NAN, True),
}


def _row(case, changes, offset):
    r = dict(BASE, trip_id=case, kafka_offset=offset)
    r.update(changes)
    return tuple(r[c] for c in RAW_COLUMNS)


@pytest.fixture(scope="module")
def edge_rows(spark):
    rows = [_row(case, ch, case) for case, (ch, *_rest) in CASES.items()]
    rows.append(_row(3, {}, 1003))  # case 3 delivered a second time
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _by_id(rows):
    return {r["trip_id"]: r for r in rows}


def test_gate(edge_rows):
    kept = [r["trip_id"] for r in cleaning.gate(edge_rows).collect()]
    expected = sorted([c for c, (_, g, *_r) in CASES.items() if g] + [3])
    assert sorted(kept) == expected


def test_gate_is_idempotent(edge_rows):
    once = cleaning.gate(edge_rows)
    twice = sorted(str(tuple(r)) for r in cleaning.gate(once).collect())
    assert twice == sorted(str(tuple(r)) for r in once.collect())


def test_cleaner_keeps_expected_rows_and_totals(edge_rows):
    out = _by_id(cleaning.clean_trips(edge_rows).collect())
    expected = {c for c, (_, _g, keep, *_r) in CASES.items() if keep}
    assert set(out) == expected
    for case in expected:
        _, _, _, total, quality = CASES[case]
        got = out[case]["total_amount"]
        if math.isnan(total):
            assert math.isnan(got), case
        else:
            assert got == pytest.approx(total), case
        assert out[case]["is_high_quality"] is quality, case


def test_cleaner_repairs(edge_rows):
    out = _by_id(cleaning.clean_trips(edge_rows).collect())
    assert out[1]["trip_duration_minutes"] == 12.0 and out[1]["avg_speed_mph"] == 15.0
    assert out[4]["trip_duration_minutes"] == 12.0
    assert out[4]["pickup_ts"] < out[4]["dropoff_ts"]
    assert out[7]["passenger_count"] == 2.0
    assert out[8]["passenger_count"] == 1.0
    assert out[9]["passenger_count"] is None
    assert out[11]["fare_amount"] == 10.0
    assert out[13]["tip_amount"] == 2.0 and out[13]["extra"] == 0.0
    assert out[14]["congestion_surcharge"] == 2.5
    assert out[15]["cbd_congestion_fee"] == -0.75
    assert out[16]["cbd_congestion_fee"] is None
    assert out[17]["avg_speed_mph"] == 150.0
    assert out[19]["trip_duration_minutes"] == 1440.0


def test_zone_violations_count_264_but_not_null(edge_rows):
    v = {r["rule"]: r["violations"] for r in cleaning.rule_violations(edge_rows).collect()}
    # cases 21 (264) and 22 (1000) reach the zone rule; 23 (NULL) is not a violation
    assert v["pickup_zone_outside_1_263"] == 1
    assert v["dropoff_zone_outside_1_263"] == 1


def test_funnel_never_rises_and_ends_at_cleaned(edge_rows):
    funnel = [r["rows"] for r in cleaning.cleaning_funnel(edge_rows).orderBy("step").collect()]
    assert funnel == sorted(funnel, reverse=True)
    assert funnel[-1] == cleaning.clean_trips(edge_rows).count()
    assert funnel[0] == len(CASES) + 1


def test_no_row_with_both_times_uses_defaults(spark):
    rows = [_row(1, {"pickup_ts": None}, 1), _row(2, {"dropoff_ts": None, "trip_distance": 900.0}, 2)]
    out = cleaning.clean_trips(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert len(out) == 2
    assert {(r["trip_duration_minutes"], r["avg_speed_mph"]) for r in out} == {(10.0, 15.0)}


def test_payment_rule_skipped_when_no_surviving_row_has_one(spark):
    rows = [_row(1, {"payment_type": None}, 1), _row(2, {"payment_type": 1, "trip_distance": 0.0}, 2)]
    out = cleaning.clean_trips(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert [r["trip_id"] for r in out] == [1]


def test_wire_time_texts_are_dropped(spark, edge_rows):
    with_text = edge_rows.withColumns(
        {"tpep_pickup_datetime": F.lit("x"), "tpep_dropoff_datetime": F.lit("y")}
    )
    out = cleaning.clean_trips(with_text)
    assert "tpep_pickup_datetime" not in out.columns and "tpep_dropoff_datetime" not in out.columns
    assert len(out.columns) == 28


def test_empty_result_keeps_old_output(spark, tmp_path):
    raw_dir, out_dir = str(tmp_path / "raw"), str(tmp_path / "cleaned")
    spark.createDataFrame([_row(1, {}, 1)], RAW_SCHEMA).write.parquet(raw_dir)
    first = run_cleaning(spark, raw_dir, out_dir)
    assert first.written and first.cleaned_rows == 1
    bad_dir = str(tmp_path / "raw_bad")
    spark.createDataFrame([_row(5, {"trip_distance": 0.0}, 1)], RAW_SCHEMA).write.parquet(bad_dir)
    second = run_cleaning(spark, bad_dir, out_dir)
    assert not second.written and second.cleaned_rows == 0 and second.removal_pct is None
    assert [r["trip_id"] for r in read_cleaned(spark, out_dir).collect()] == [1]


def test_removal_summary_law(edge_rows):
    r = reports.removal_summary(edge_rows, cleaning.clean_trips(edge_rows)).first()
    assert r["original_rows"] == r["cleaned_rows"] + r["removed_rows"]
    assert r["removal_pct"] == round(r["removed_rows"] / r["original_rows"] * 100, 2)


def test_ansi_off_gives_same_result(spark, edge_rows):
    before = sorted(map(str, cleaning.clean_trips(edge_rows).drop("processed_at").collect()))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = sorted(map(str, cleaning.clean_trips(edge_rows).drop("processed_at").collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert before == after


def test_job_report_matches_funnel(spark, sf001, tmp_path):
    raw_path = f"{sf001}/landed_trips.parquet"
    report = run_cleaning(spark, raw_path, str(tmp_path / "cleaned"))
    funnel = [
        (r["step"], r["stage"], r["rows"])
        for r in cleaning.cleaning_funnel(spark.read.parquet(raw_path)).orderBy("step").collect()
    ]
    assert report.funnel == funnel
    written = read_cleaned(spark, str(tmp_path / "cleaned"))
    assert written.count() == report.cleaned_rows == funnel[-1][2]
    ids = [r[0] for r in written.select("trip_id").collect()]
    assert ids == sorted(ids)
    from fareway.plans.cleaning_job import quality_report

    distribution, metrics = quality_report(spark, str(tmp_path / "cleaned"))
    assert sum(r["count"] for r in distribution.collect()) == report.cleaned_rows
    assert {r["column"] for r in metrics.collect()} == {"trip_distance", "fare_amount", "total_amount"}


def test_preview(edge_rows):
    assert reports.preview(edge_rows, ["trip_id", "fare_amount"], 5).count() == 5
    assert reports.preview(edge_rows, ["trip_id"]).columns == ["trip_id"]


def test_queries_on_an_empty_raw_table(spark, tmp_path):
    from fareway.plans import raw_trips

    folder = tmp_path / "empty-raw"
    folder.mkdir()
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(str(folder / "landed_trips.parquet"))
    d = str(folder)
    for name in ("clean_trips", "dedupe_trips", "gate_landed", "first_trips", "duplicate_trip_ids", "quality_billing"):
        assert getattr(raw_trips, name)(spark, d).count() == 0, name
    assert [r["rows"] for r in raw_trips.cleaning_funnel(spark, d).collect()] == [0] * 10
    summary = raw_trips.removal_summary(spark, d).first()
    assert (summary["original_rows"], summary["cleaned_rows"], summary["removal_pct"]) == (0, 0, None)
    metrics = {r["column"]: r for r in raw_trips.cleaned_metrics(spark, d).collect()}
    assert all(m["count"] == 0 and m["mean"] is None and m["max"] is None for m in metrics.values())
    checks = {r["check"]: r["value"] for r in raw_trips.validate_trips(spark, d).collect()}
    assert checks["raw_rows"] == 0 and checks["raw_max_trip_id"] is None and checks["trip_430_rows"] == 0
    nulls = {r["stage"]: r["has_both"] for r in raw_trips.timestamp_null_check(spark, d).collect()}
    assert nulls == {"raw": False, "deduplicated": False}
    profile = {r["metric"]: r["value"] for r in raw_trips.profile_trips(spark, d).collect()}
    assert profile["rows"] == 0 and profile["max_fare"] is None and len(profile) == 35


def test_tables_without_optional_columns(spark, edge_rows, tmp_path):
    full = {r["trip_id"]: r for r in cleaning.clean_trips(edge_rows.withColumn("Airport_fee", F.lit(0.0))).collect()}
    for absent in ("Airport_fee", "payment_type", "congestion_surcharge"):
        raw = edge_rows.drop(absent)
        out = cleaning.clean_trips(raw)
        assert absent not in out.columns and len(out.columns) == 27
        path = str(tmp_path / absent)
        raw.write.parquet(path)
        assert run_cleaning(spark, path, f"{path}-cleaned").cleaned_rows == out.count()
        if absent == "Airport_fee":
            totals = {r["trip_id"]: str(r["total_amount"]) for r in out.collect()}  # as text, where NaN equals NaN
            assert totals == {k: str(r["total_amount"]) for k, r in full.items()}


def test_cleaning_job_equals_the_lazy_cleaner(spark, odd, tmp_path):
    written = clean_landed_trips(spark, odd).drop("processed_at")
    lazy = cleaning.clean_trips(spark.read.parquet(f"{odd}/landed_trips.parquet")).drop("processed_at")
    assert written.count() > 0 and written.exceptAll(lazy).isEmpty() and lazy.exceptAll(written).isEmpty()
    spark.createDataFrame([_row(5, {"trip_distance": 0.0}, 1)], RAW_SCHEMA).write.parquet(str(tmp_path / "landed_trips.parquet"))
    assert clean_landed_trips(spark, str(tmp_path)).collect() == []
