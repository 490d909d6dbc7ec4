"""Cabs in use, unusual fares and demand to expect: views for running the fleet."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.functions.codec import utc_instant
from fareway.operators import cleaning
from fareway.plans.raw_trips import RAW_TABLE
from fareway.schema import PICKUP_TEXT
from fareway.sources.tables import read_table

HOUR_MICROS = 3_600_000_000
HOUR_SECONDS = 3600
DAY_HOURS, WEEK_HOURS = 24, 168
#: Stands for a missing tariff, which no decoded number can equal.
NO_CODE = float("-inf")
#: Whole weeks to learn from, and how many weeks of a zone's own hours the general pattern is worth.
LEARNED_WEEKS, PATTERN_WEEKS = 3, 4


def cabs_in_use(trips: DataFrame) -> DataFrame:
    """Per UTC day and vendor: trips under way, the most at one moment, and the first such moment.

    Trips are cut at full hours.  Each hour then stands for itself, with the trips carried
    into it counted at its start, and no window spans more than a vendor's hour.
    """
    times = trips.select("VendorID", F.unix_micros("pickup_ts").alias("start"), F.unix_micros("dropoff_ts").alias("end")).filter("end > start")
    hours = F.sequence(F.floor(F.col("start") / HOUR_MICROS), F.floor((F.col("end") - 1) / HOUR_MICROS))
    parts = times.withColumn("hour", F.explode(hours))
    begins = F.greatest(F.col("start"), F.col("hour") * HOUR_MICROS)
    new_on_day = ((F.col("start") == begins) | (F.col("hour") % DAY_HOURS == 0)).cast("long")
    events = F.array(
        F.struct(begins.alias("moment"), F.lit(1).alias("change"), new_on_day.alias("new")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("new")),
    )
    moments = (
        parts.select("VendorID", "hour", F.inline(events))
        .filter(F.col("moment") < (F.col("hour") + 1) * HOUR_MICROS)
        .groupBy("VendorID", "hour", "moment")
        .agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    )
    in_hour = Window.partitionBy("VendorID", "hour").orderBy("moment")
    under_way = moments.withColumn("cabs", F.sum("change").over(in_hour))
    day = F.floor(F.col("hour") / DAY_HOURS).cast("int")
    best = F.max(F.struct("cabs", (-F.col("moment")).alias("before"))).alias("best")
    return (
        under_way.groupBy(F.date_from_unix_date(day).alias("day"), "VendorID")
        .agg(F.sum("new").alias("trips"), best)
        .select("day", "VendorID", "trips", F.col("best.cabs").alias("peak"), F.timestamp_micros(-F.col("best.before")).alias("peak_at"))
    )


def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cabs carried passengers at once, by day and vendor, over the cleaned trips."""
    return cabs_in_use(cleaning.clean_trips(read_table(spark, data_dir, RAW_TABLE)))


def fares_outside(trips: DataFrame) -> DataFrame:
    """Trips whose fare lies far outside the middle half of those with the same tariff and whole miles.

    Quartiles come from the number of trips at each different fare, so even the most
    common kind of trip is only a list of fares to any task.
    """
    code = F.when(F.isnull("RatecodeID") | F.isnan("RatecodeID"), F.lit(NO_CODE)).otherwise(F.col("RatecodeID"))
    usable = trips.filter(~F.isnan("trip_distance") & ~F.isnan("fare_amount"))
    usable = usable.select("trip_id", code.alias("code"), F.floor("trip_distance").alias("miles"), "fare_amount")
    alike = Window.partitionBy("code", "miles")
    fares = usable.groupBy("code", "miles", "fare_amount").agg(F.count(F.lit(1)).alias("n"))
    fares = fares.withColumns({"up_to": F.sum("n").over(alike.orderBy("fare_amount")), "all": F.sum("n").over(alike)})

    def quartile(k: int) -> Column:
        return F.min(F.when(4 * F.col("up_to") >= k * F.col("all"), F.col("fare_amount")))

    bounds = fares.groupBy("code", "miles").agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    bounds = bounds.select("code", "miles", (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    outside = usable.join(bounds, ["code", "miles"]).filter("fare_amount < low OR fare_amount > high")
    rate = F.when(F.col("code") != NO_CODE, F.col("code")).alias("RatecodeID")
    return outside.select("trip_id", rate, "miles", "fare_amount", "low", "high")


def unusual_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips to look at for refunds and fraud."""
    return fares_outside(cleaning.clean_trips(read_table(spark, data_dir, RAW_TABLE)))


def forecast_demand(spark: SparkSession, data_dir: str, start: _dt.datetime = _dt.datetime(2026, 3, 25)) -> DataFrame:
    """Pickups to expect in each zone and hour of the week from `start` (UTC), beside those recorded.

    A zone's pickups in the same hour of past weeks are few, so they are weighed with the
    general pattern: the zone's share of all pickups times the hour's usual number.
    """
    first = int(start.replace(tzinfo=_dt.timezone.utc).timestamp()) // HOUR_SECONDS
    learned_from = first - LEARNED_WEEKS * WEEK_HOURS
    hour = F.floor(F.unix_seconds(utc_instant(F.col(PICKUP_TEXT))) / HOUR_SECONDS) - first
    pickups = (
        read_table(spark, data_dir, "trip_source")
        .select(F.col("PULocationID").cast("long").alias("LocationID"), hour.alias("hour"))
        .filter(F.col("hour").between(learned_from - first, WEEK_HOURS - 1))
        .groupBy("LocationID", F.pmod("hour", F.lit(WEEK_HOURS)).alias("hour"))
        .agg(F.count_if(F.col("hour") < 0).alias("past"), F.count_if(F.col("hour") >= 0).alias("trips"))
    )
    zones = read_table(spark, data_dir, "taxi_zones").select("LocationID")
    slots = zones.select("LocationID", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(WEEK_HOURS - 1).cast("long"))).alias("hour"))
    counted = slots.join(pickups, ["LocationID", "hour"], "left").fillna(0, ["past", "trips"])
    of_zone, of_hour = counted.groupBy("LocationID").agg(F.sum("past").alias("in_zone")), counted.groupBy("hour").agg(F.sum("past").alias("in_hour"))
    everything = counted.agg(F.sum("past")).scalar()
    pattern = F.coalesce(F.try_divide(F.col("in_zone") * F.col("in_hour"), everything), F.lit(0.0)) / LEARNED_WEEKS
    expected = (F.col("past") + PATTERN_WEEKS * pattern) / (LEARNED_WEEKS + PATTERN_WEEKS)
    hour_start = F.timestamp_seconds((F.col("hour") + first) * HOUR_SECONDS)
    return counted.join(of_zone, "LocationID").join(of_hour, "hour").select("LocationID", hour_start.alias("hour_start"), "trips", expected.alias("expected"))
