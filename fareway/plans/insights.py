"""Further views of the trip tables: zones, stage reconciliation, ingest lag.

These complement the pipeline's own reports.  Pickup zones are heavily skewed
(one zone holds about a tenth of all trips), so per-zone figures are plain
grouped aggregates: Spark combines each zone's rows inside every map task
before the shuffle, and a hot zone costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fareway.functions.codec import missing_as_null
from fareway.operators import cleaning, keying, messages
from fareway.schema import DROPOFF_TEXT, PICKUP_TEXT
from fareway.sources.tables import read_table, table_path

LATE_AFTER_MINUTES = 60.0


def zone_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per pickup zone: trips, high-quality trips, billed, averages."""
    cleaned = cleaning.clean_trips(read_table(spark, data_dir, "landed_trips"))
    return cleaned.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("is_high_quality")).cast("bigint").alias("high_quality_trips"),
        F.sum("total_amount").alias("billed"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("avg_speed_mph").alias("avg_speed_mph"),
    )


def _ids_summary(ids: DataFrame, stage: str) -> DataFrame:
    return ids.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trip_id").alias("trips"),
        F.min("trip_id").alias("min_trip_id"),
        F.max("trip_id").alias("max_trip_id"),
    )


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct trip ids and id range at each stage of the chain.

    Stages: the numbered source file, the topic (decoded ids), the raw table,
    the relational table and the cleaned table.  Distinct counts are exact.
    """
    source = keying.number_source(spark, table_path(data_dir, "trip_source")).select("trip_id")
    topic = messages.decoded_trip_ids(read_table(spark, data_dir, "trip_messages"))
    raw = read_table(spark, data_dir, "landed_trips")
    sql = read_table(spark, data_dir, "sql_trips").select("trip_id")
    cleaned = cleaning.clean_trips(raw).select("trip_id")
    parts = [
        _ids_summary(source, "source"),
        _ids_summary(topic, "topic"),
        _ids_summary(raw.select("trip_id"), "raw"),
        _ids_summary(sql, "sql"),
        _ids_summary(cleaned, "cleaned"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_lag(spark: SparkSession, data_dir: str, late_after_minutes: float = LATE_AFTER_MINUTES) -> DataFrame:
    """Per ingestion day (UTC): rows landed, rows landed late, and lag statistics.

    Lag is ingestion time minus message time, in minutes.  Replays and
    redeployments show up as days with many late rows.  The median is
    approximate (percentile sketch); counts and maxima are exact.
    """
    raw = read_table(spark, data_dir, "landed_trips")
    lag = (F.unix_micros("ingestion_time") - F.unix_micros("kafka_timestamp")) / F.lit(60_000_000.0)
    # Days since the epoch, so the UTC day does not depend on the session zone.
    epoch_day = F.floor(F.unix_seconds("ingestion_time") / F.lit(86_400)).cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), epoch_day)
    return (
        raw.select(day.alias("ingestion_day"), lag.alias("lag"))
        .groupBy("ingestion_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > F.lit(late_after_minutes)).cast("bigint").alias("late_rows"),
            F.max("lag").alias("max_lag_minutes"),
            F.percentile_approx("lag", 0.5).alias("median_lag_minutes"),
        )
    )


MISMATCH_TOLERANCE = 0.005


def total_mismatch(spark: SparkSession, data_dir: str, tolerance: float = MISMATCH_TOLERANCE) -> DataFrame:
    """Per vendor: how often the reported total disagrees with its recomputed parts.

    Over deduplicated raw trips.  A trip is compared when both totals are
    numbers (not NULL, not NaN); it is mismatched when they differ by more than
    `tolerance` dollars.  `net_difference` sums recomputed minus reported.
    """
    totals = cleaning.recompute_totals(read_table(spark, data_dir, "landed_trips"), extra_columns=("VendorID",))
    diff = F.col("total_amount") - F.col("reported_total")
    compared = (
        F.col("total_amount").isNotNull()
        & F.col("reported_total").isNotNull()
        & ~F.isnan("total_amount")
        & ~F.isnan("reported_total")
    )
    return totals.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(compared).cast("bigint").alias("compared"),
        F.count_if(compared & (F.abs(diff) > F.lit(tolerance))).cast("bigint").alias("mismatched"),
        F.max(F.when(compared, F.abs(diff))).alias("max_abs_difference"),
        F.sum(F.when(compared, diff)).alias("net_difference"),
    )


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips by pickup hour of day (UTC): trips, mean duration and speed, billed."""
    cleaned = cleaning.clean_trips(read_table(spark, data_dir, "landed_trips"))
    hour = F.floor(F.pmod(F.unix_seconds("pickup_ts"), F.lit(86_400)) / F.lit(3_600)).cast("int")
    return cleaned.groupBy(hour.alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.avg("avg_speed_mph").alias("avg_speed_mph"),
        F.sum("total_amount").alias("billed"),
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per payment type: trips, billed total and tip rate.

    The tip rate is total tips over total fares of the group, so large and
    small fares weigh by their size; NULL when the group's fares sum to 0.
    """
    cleaned = cleaning.clean_trips(read_table(spark, data_dir, "landed_trips"))
    return cleaned.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("billed"),
        F.try_divide(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_rate"),
    )


NO_BOROUGH = "Unknown"


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips, fares, mean distance and mean duration between boroughs.

    Zones that the lookup lacks count as unknown.  Trips are summed for each pair
    of zones first, so only one row per pair meets the lookup and a busy zone
    costs a partial row in each task.
    """
    cleaned = cleaning.clean_trips(read_table(spark, data_dir, "landed_trips"))
    measures = {"fares": "fare_amount", "miles": "trip_distance", "minutes": "trip_duration_minutes"}
    flows = cleaned.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(c).alias(name) for name, c in measures.items()]
    )
    zones = read_table(spark, data_dir, "taxi_zones")
    for zone, borough in (("PULocationID", "pickup_borough"), ("DOLocationID", "dropoff_borough")):
        lookup = zones.select(F.col("LocationID").alias(zone), F.col("Borough").alias(borough))
        flows = flows.join(lookup, zone, "left").fillna(NO_BOROUGH, [borough])
    return flows.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("trips").alias("trips"),
        F.sum("fares").alias("fares"),
        (F.sum("miles") / F.sum("trips")).alias("mean_miles"),
        (F.sum("minutes") / F.sum("trips")).alias("mean_minutes"),
    )


def reconcile_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that only the raw or only the relational table holds, or that differ.

    Of the raw table the earliest message of a trip counts.  `differing` names the
    columns that disagree.  NaN is a missing value, and the raw table's passenger
    counts and rate codes are cut to whole numbers, as the relational table is typed.
    Both sides are joined on trip_id, by which the raw rows are already dealt.
    """
    raw = cleaning.dedupe_by_key(read_table(spark, data_dir, "landed_trips"))
    sql = read_table(spark, data_dir, "sql_trips")
    partner = {"pickup_ts": PICKUP_TEXT, "dropoff_ts": DROPOFF_TEXT}
    compared = [c for c in raw.columns if c != "trip_id" and partner.get(c, c) in sql.columns]

    def value(df: DataFrame, name: str) -> Column:
        c = F.col(name)
        if df.schema[name].dataType == DoubleType():
            c = missing_as_null(c)
            if name in ("passenger_count", "RatecodeID"):
                c = c - c % 1  # toward zero
        return c

    left = raw.select("trip_id", F.struct(*[value(raw, c).alias(c) for c in compared]).alias("raw"))
    right = sql.select("trip_id", F.struct(*[value(sql, partner.get(c, c)).alias(c) for c in compared]).alias("sql"))
    unlike = [F.when(~F.col(f"raw.{c}").eqNullSafe(F.col(f"sql.{c}")), F.lit(c)) for c in compared]
    status = F.when(F.col("sql").isNull(), "raw_only").when(F.col("raw").isNull(), "sql_only").otherwise("differs")
    found = left.join(right, "trip_id", "full").select("trip_id", status.alias("status"), F.array_compact(F.array(*unlike)).alias("differing"))
    none = F.array().cast("array<string>")
    return found.where((F.col("status") != "differs") | (F.size("differing") > 0)).withColumn(
        "differing", F.when(F.col("status") == "differs", F.col("differing")).otherwise(none)
    )
