"""The zone, stage and lag views against reference SQL and brute force."""

from pyspark.sql import functions as F

from fareway.operators import cleaning, keying, messages
from fareway.plans import insights
from fareway.plans.insights_sql import INGEST_LAG_EXACT_SQL, ZONE_QUALITY_SQL
from frames import assert_same_rows, duck


def test_zone_quality_matches_reference_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        got = insights.zone_quality(spark, data_dir).collect()
        names, expected = duck(ZONE_QUALITY_SQL, data_dir, ["landed_trips"])
        assert_same_rows(got, names, expected)


def test_ingest_lag_exact_columns(spark, odd):
    got = insights.ingest_lag(spark, odd).drop("median_lag_minutes").collect()
    names, expected = duck(INGEST_LAG_EXACT_SQL, odd, ["landed_trips"])
    assert_same_rows(got, names, expected)


def test_stage_summary_brute_force(spark, odd):
    rows = {r["stage"]: r for r in insights.stage_summary(spark, odd).collect()}
    raw = spark.read.parquet(f"{odd}/landed_trips.parquet")
    ids = [r[0] for r in raw.select("trip_id").collect()]
    present = [i for i in ids if i is not None]
    assert rows["raw"]["rows"] == len(ids) and rows["raw"]["trips"] == len(set(present))
    assert rows["raw"]["min_trip_id"] == min(present) and rows["raw"]["max_trip_id"] == max(present)
    n = spark.read.parquet(f"{odd}/trip_source.parquet").count()
    assert (rows["source"]["rows"], rows["source"]["trips"], rows["source"]["min_trip_id"], rows["source"]["max_trip_id"]) == (n, n, 1, n)
    cleaned = cleaning.clean_trips(raw).count()
    assert rows["cleaned"]["rows"] == rows["cleaned"]["trips"] == cleaned
    topic_ids = [r[0] for r in messages.decoded_trip_ids(spark.read.parquet(f"{odd}/trip_messages.parquet")).collect()]
    assert rows["topic"]["trips"] == len({i for i in topic_ids if i is not None})


def test_total_mismatch_and_hourly_demand_match_reference_sql(spark, sf001, odd):
    from fareway.plans.insights_sql import HOURLY_DEMAND_SQL, PAYMENT_MIX_SQL, TOTAL_MISMATCH_SQL

    cases = (
        (insights.total_mismatch, TOTAL_MISMATCH_SQL),
        (insights.hourly_demand, HOURLY_DEMAND_SQL),
        (insights.payment_mix, PAYMENT_MIX_SQL),
    )
    for data_dir in (sf001, odd):
        for query, sql in cases:
            got = query(spark, data_dir).collect()
            names, expected = duck(sql, data_dir, ["landed_trips"])
            assert_same_rows(got, names, expected)
