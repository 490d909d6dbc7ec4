"""Borough flows, table reconciliation, archive cleaning, compaction and expected durations."""

import math
from collections import Counter

from pyspark.sql import functions as F

from fareway.operators import cleaning, reports
from fareway.plans import cleaning_job, compaction, durations, insights
from fareway.plans.insights_sql import BOROUGH_FLOWS_SQL, RECONCILE_SINKS_SQL
from frames import assert_same_rows, duck


def test_borough_flows_match_reference_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        got = insights.borough_flows(spark, data_dir).collect()
        assert_same_rows(got, *duck(BOROUGH_FLOWS_SQL, data_dir, ["landed_trips", "taxi_zones"]))


def test_reconciled_tables_match_reference_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        got = insights.reconcile_sinks(spark, data_dir).withColumn("differing", F.array_join("differing", ",")).collect()
        assert {r["status"] for r in got} >= {"raw_only", "sql_only"}
        assert_same_rows(got, *duck(RECONCILE_SINKS_SQL, data_dir, ["landed_trips", "sql_trips"]))


def test_archive_is_cleaned_as_if_its_missing_columns_were_null(spark, sf0001, odd):
    for data_dir in (sf0001, odd):
        got = cleaning_job.clean_archive(spark, data_dir)
        assert not {"payment_type", "Airport_fee", "cbd_congestion_fee"} & set(got.columns)
        rows = cleaning_job.archive_rows(spark, f"{data_dir}/trip_archive.parquet")
        null = F.lit(None).cast("double")
        filled = rows.withColumns({"payment_type": null.cast("int"), "Airport_fee": null, "cbd_congestion_fee": null})
        expected = cleaning.finish_cleaned(cleaning.evaluate_rules(filled)).select(got.columns).drop("processed_at")
        assert_same_rows(got.collect(), expected.columns, [tuple(r) for r in expected.collect()])
        assert got.count() > 0 and got.where("fare_amount <= 0").isEmpty()


def test_compacted_table_keeps_every_row(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/landed_trips.parquet")
    for parts in (1, 40):
        table = compaction.compact(raw.repartition(parts), str(tmp_path / f"from-{parts}"))
        again = compaction.compact(table, str(tmp_path / f"again-{parts}"))
        assert table.columns == [*raw.columns, "pickup_date"]
        for made in (table, again):
            assert Counter(map(str, made.drop("pickup_date").collect())) == Counter(map(str, raw.collect()))
        files = table.select("pickup_date", F.input_file_name().alias("file")).distinct().groupBy("pickup_date").count()
        assert files.agg(F.max("count")).first()[0] == 1
        assert table.where("pickup_date IS DISTINCT FROM to_date(pickup_ts)").isEmpty()
    assert compaction.compact(raw.limit(0), str(tmp_path / "empty")).count() == 0


def test_expected_minutes_beat_the_median(spark, sf0001, sf001):
    for data_dir in (sf0001, sf001):
        got = durations.expected_minutes(spark, data_dir).collect()
        source = spark.read.parquet(f"{data_dir}/trip_source.parquet").select("trip_distance").collect()
        assert len(got) == len(source) and {r["trip_id"] for r in got} == set(range(1, len(source) + 1))
        assert all(0 < r["expected_minutes"] <= 1440 for r in got)
        cleaned = cleaning.clean_trips(spark.read.parquet(f"{data_dir}/landed_trips.parquet"))
        median = cleaned.agg(F.median("trip_duration_minutes")).first()[0]
        own = usual = 0.0
        for r in got:
            minutes, miles = r["recorded_minutes"], source[r["trip_id"] - 1][0]
            if minutes and 0 < minutes <= 1440 and miles and not math.isnan(miles) and 0 < miles <= 150 * minutes / 60:
                own += abs(minutes - r["expected_minutes"])
                usual += abs(minutes - median)
        assert own <= 0.8 * usual, (own, usual)


def test_expected_minutes_without_known_trips(spark):
    none = spark.createDataFrame([], "trip_distance double, trip_duration_minutes double")
    one = spark.createDataFrame([(2.0, 7.0)], none.schema)
    trips = spark.sql("SELECT explode(array(double('NaN'), NULL, -1D, 0D, 3D, 1e9D)) AS miles")
    for known, minutes in ((none, 10), (one, 7)):
        learned = durations.learn_durations(known)
        got = trips.select(durations.expect_minutes(F.col("miles"), learned)).collect()
        assert len(got) == 6 and all(math.isclose(r[0], minutes) for r in got)


def test_lookup_passes_over_files_without_the_trip(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/landed_trips.parquet")
    table = compaction.compact(raw, str(tmp_path / "by-day"))
    total = table.count()
    wanted = [r[0] for r in raw.where("trip_id IS NOT NULL").select("trip_id").distinct().orderBy(F.xxhash64("trip_id")).limit(10).collect()]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for trip in wanted:
            found = reports.lookup(table, trip)
            assert sorted(map(str, found.drop("pickup_date").collect())) == sorted(map(str, reports.lookup(raw, trip).collect()))
            scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
            assert scan.metrics().apply("numOutputRows").value() <= 0.35 * total
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
