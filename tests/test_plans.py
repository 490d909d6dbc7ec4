"""Physical plans of the batch queries: built-in expressions only, no global sort of trips."""

import re

import pytest

from fareway.plans import insights, raw_trips, source

BATCH_QUERIES = {
    "clean_trips": raw_trips.clean_trips,
    "cleaning_funnel": raw_trips.cleaning_funnel,
    "rule_violations": raw_trips.rule_violations,
    "validate_trips": raw_trips.validate_trips,
    "profile_trips": raw_trips.profile_trips,
    "dedupe_trips": raw_trips.dedupe_trips,
    "number_trips": source.number_trips,
    "publish_round_trip": source.publish_round_trip,
    "publish_progress": source.publish_progress,
    "zone_quality": insights.zone_quality,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(BATCH_QUERIES[name](spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} evaluates Python: {node}"


@pytest.mark.parametrize("name", ["clean_trips", "dedupe_trips", "cleaning_funnel"])
def test_trip_rows_never_funnel_into_one_partition(spark, sf0001, name):
    lines = [ln for ln in _plan(BATCH_QUERIES[name](spark, sf0001)).splitlines() if ln.strip()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1]
            # Only partial aggregates (one row per task) may feed a single partition.
            assert "HashAggregate" in below and "partial_" in below, f"{name}: {line.strip()} over {below.strip()}"


def test_cleaner_conditions_reuse_the_dedup_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = raw_trips.clean_trips(spark, sf0001)
        plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in plan
    scans = [ln for ln in plan.splitlines() if ln.startswith("(") and ") Scan parquet" in ln]
    assert len(scans) == 1


def test_hot_trip_is_limited_before_the_shuffle(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from fareway.operators import cleaning
    from fareway.schema import RAW_SCHEMA

    # Made-up raw rows: trip 1 is delivered 3000 times, a third of the table.
    base = dt.datetime(2025, 1, 1)
    rows = spark.range(9000).select(
        F.when(F.col("id") < 3000, F.lit(1)).otherwise(F.col("id")).cast("bigint").alias("trip_id"),
        F.col("id").alias("kafka_offset"),
        (F.lit(base).cast("timestamp") + F.expr("make_interval(0, 0, 0, 0, 0, 0, 9000 - id)")).alias("kafka_timestamp"),
    )
    raw = rows.select(
        *[
            F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in RAW_SCHEMA.fields
        ]
    )
    deduped = cleaning.dedupe_by_key(raw.repartition(8))
    survivor = deduped.filter("trip_id = 1").select("kafka_offset").collect()
    # The latest offset carries the earliest message time.
    assert [r[0] for r in survivor] == [2999]
    assert deduped.count() == 6001
    plan = spark._jvm.PythonSQLUtils.explainString(deduped._jdf.queryExecution(), "formatted")
    assert "Partial" in plan and "WindowGroupLimit" in plan


@pytest.mark.parametrize(("name", "columns"), [("quality_distribution", 11), ("timestamp_null_check", 6), ("trip_metrics", 7)])
def test_narrow_reports_read_only_what_the_rules_need(spark, sf0001, name, columns):
    query = getattr(raw_trips, name)(spark, sf0001)._jdf.queryExecution()
    plan = spark._jvm.PythonSQLUtils.explainString(query, "formatted")
    read = [int(n) for n in re.findall(r"Scan parquet.*\nOutput \[(\d+)\]", plan)]
    assert read and max(read) <= columns
