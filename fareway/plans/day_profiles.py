"""Profiles of the raw table from stored daily summaries.

Each day's rows are summarised once.  Distinct trips and medians are kept as sketches,
which can be merged, so that a profile of any span reads one row per day and no trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions.codec import missing_as_null
from fareway.plans.raw_trips import RAW_TABLE
from fareway.session import fresh_dir
from fareway.sources.tables import read_table
from fareway.sources.versions import ROWS, Version, latest, read_version, switch, write_blocks

#: Size of the sketches: distinct counts are within 1% and ranks within 1% as a rule.
DISTINCT_BITS, QUANTILE_ITEMS = 14, 800
MEASURES = {"dist": "trip_distance", "fare": "fare_amount"}

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("trips", T.BinaryType()),
        *[
            T.StructField(name.format(m), kind)
            for m in MEASURES
            for name, kind in (("min_{}", T.DoubleType()), ("max_{}", T.DoubleType()), ("{}_zero_or_negative", T.LongType()), ("values_{}", T.BinaryType()))
        ],
    ]
)


def _utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / F.lit(86_400)).cast("int"))


def summarise_days(raw: DataFrame) -> DataFrame:
    """One row per UTC day of ingestion."""
    counts = [F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("trip_id", F.lit(DISTINCT_BITS)).alias("trips")]
    for m, column in MEASURES.items():
        counts += [
            F.min(column).alias(f"min_{m}"),
            F.max(column).alias(f"max_{m}"),
            F.count_if(F.col(column) <= 0).alias(f"{m}_zero_or_negative"),
            F.kll_sketch_agg_double(missing_as_null(F.col(column)), F.lit(QUANTILE_ITEMS)).alias(f"values_{m}"),
        ]
    return raw.groupBy(_utc_day("ingestion_time").alias("day")).agg(*counts)


def store_days(raw: DataFrame, path: str) -> None:
    """Write the summaries of all days in `raw`; they replace those stored for the same days.

    Rows only ever land on the current day, so a daily run passes that day's rows alone.
    """
    spark = raw.sparkSession
    written = write_blocks(summarise_days(raw), path, F.date_format("day", "yyyy-MM-dd"), "day")
    switch(spark, path, Version({ROWS: latest(spark, path).blocks() | written}))


def profile_spans(days: DataFrame) -> DataFrame:
    """Profiles of every day and month, and of all days together, from their summaries."""
    spans = F.array(
        F.struct(F.lit("day").alias("level"), F.col("day").alias("start")),
        F.struct(F.lit("month").alias("level"), F.trunc("day", "month").alias("start")),
        F.struct(F.lit("all").alias("level"), F.lit(None).cast("date").alias("start")),
    )
    merged = [F.min("day").alias("first_day"), F.sum("rows").alias("rows"), F.hll_union_agg("trips").alias("trips")]
    columns: list[Column] = []
    for m in MEASURES:
        merged += [
            F.min(f"min_{m}").alias(f"min_{m}"),
            F.max(f"max_{m}").alias(f"max_{m}"),
            F.sum(f"{m}_zero_or_negative").alias(f"{m}_zero_or_negative"),
            F.kll_merge_agg_double(f"values_{m}").alias(f"values_{m}"),
        ]
        some = F.kll_sketch_get_n_double(f"values_{m}") > 0
        median = F.when(some, F.kll_sketch_get_quantile_double(F.col(f"values_{m}"), F.lit(0.5))).alias(f"median_{m}")
        columns += [F.col(f"min_{m}"), F.col(f"max_{m}"), F.col(f"{m}_zero_or_negative"), median]
    grouped = days.select("*", F.inline(spans)).groupBy("level", "start").agg(*merged)
    start = F.coalesce("start", "first_day").alias("span_start")
    return grouped.select("level", start, "rows", F.hll_sketch_estimate("trips").alias("approx_trips"), *columns)


def profile_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary for each day of the raw table; profile days, months and the whole from these alone."""
    path = f"{fresh_dir(spark, 'day-profiles')}/days"
    store_days(read_table(spark, data_dir, RAW_TABLE), path)
    return profile_spans(read_version(spark, latest(spark, path), SUMMARY_SCHEMA))
