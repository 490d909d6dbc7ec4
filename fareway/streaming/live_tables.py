"""Small tables of counts that follow the topic while it streams in.

Each micro-batch brings its counts into the blocks of the table that they touch, and
the table changes in one step.  Its version names the stream and the batch: a batch
offered again after a crash counts once, and a stream that begins anew, with a new
checkpoint, begins a new table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareway.operators.messages import REASONS, judged_messages
from fareway.sources.versions import ROWS, Replaced, Version, latest, merge_blocks, read_current, switch
from fareway.streaming.first_messages import CHANGE, with_first
from fareway.streaming.ingest import TRIGGER_INTERVAL, _with_trigger

HOUR_SECONDS = 3600
#: Micro-batches whose records lie in one block.
BLOCK_BATCHES = 1000


def _sent() -> Column:
    return F.unix_micros("kafka_timestamp").alias("sent")


def _hour(time: str) -> Column:
    """The full UTC hour of a time, counted from 1970."""
    return F.floor(F.unix_seconds(time) / F.lit(HOUR_SECONDS))


def _hour_start() -> Column:
    return F.timestamp_seconds(F.col("hour") * F.lit(HOUR_SECONDS)).alias("hour_start")


def _summed(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Adds up all columns but `keys`, which keep their place."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def _follow(
    changes: DataFrame,
    counts: Callable[[DataFrame, int], DataFrame],
    keys: list[str],
    block: Column,
    path: str,
    checkpoint: str,
    trigger: str | None,
) -> StreamingQuery:
    """Add up `counts` of every micro-batch of `changes` in the table at `path`."""

    replaced = Replaced()

    def add(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        version = latest(spark, path)
        if version.facts.get("stream") != checkpoint:
            version = Version()
        elif version.facts["batch"] >= number:
            batch.write.format("noop").mode("overwrite").save()  # the stream's own state must still move on
            return
        changed = merge_blocks(version, counts(batch, number), path, _summed(keys), block, keys[0])
        now = Version({ROWS: version.blocks() | changed}, {"stream": checkpoint, "batch": number})
        switch(spark, path, now)
        replaced.note(spark, version, now)

    return _with_trigger(changes.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger).start()


DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.LongType()),
        T.StructField("zone", T.IntegerType()),
        T.StructField("trips", T.LongType()),
        T.StructField("billed", T.DoubleType()),
        T.StructField("unbilled", T.LongType()),
    ]
)


def start_zone_demand(env: DataFrame, path: str, checkpoint: str, trigger: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Count trips and billed amounts per pickup hour and zone while messages stream in.

    Only a trip's earliest accepted message counts.  When an earlier one arrives late,
    the trip is taken out of its former hour and zone and counted in the new ones.
    """
    total = F.coalesce("total_amount", F.lit(0.0))
    accepted = judged_messages(env).filter(F.col("reason").isNull()).select(
        "trip_id",
        _sent(),
        "offset",
        "partition",
        _hour("pickup_ts").alias("hour"),
        F.coalesce("PULocationID", F.lit(0)).alias("zone"),
        F.col("PULocationID").isNull().alias("no_zone"),
        F.when(F.isnan(total), 0.0).otherwise(total).alias("billed"),
        F.isnan(total).alias("no_number"),
    )

    def counts(changes: DataFrame, _: int) -> DataFrame:
        return changes.filter(F.col(CHANGE) != 0).select(
            "hour",
            F.when(~F.col("no_zone"), F.col("zone")).alias("zone"),
            F.col(CHANGE).alias("trips"),
            (F.col(CHANGE) * F.col("billed")).alias("billed"),
            (F.col(CHANGE) * F.col("no_number").cast("long")).alias("unbilled"),
        )

    month = F.date_format(_hour_start(), "yyyy-MM")
    return _follow(with_first(accepted), counts, ["hour", "zone"], month, path, checkpoint, trigger)


def zone_demand(spark: SparkSession, path: str) -> DataFrame:
    """The live table: hour_start, PULocationID, trips, billed.  A sum with NaN is NaN."""
    billed = F.when(F.col("unbilled") > 0, F.lit(float("nan"))).otherwise(F.col("billed"))
    rows = read_current(spark, path, DEMAND_SCHEMA).filter("trips > 0")
    return rows.select(_hour_start(), F.col("zone").alias("PULocationID"), "trips", billed.alias("billed"))


HEALTH_COUNTS = ["messages", "accepted", *REASONS, "resent"]
HEALTH_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("batch_id", "hour", *HEALTH_COUNTS)])


def start_feed_health(env: DataFrame, path: str, checkpoint: str, trigger: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Record, for every micro-batch and hour of sending, how messages fared.

    A message is resent if an earlier one names the same trip, whichever is read first.
    """
    judged = judged_messages(env).select(
        "trip_id", _sent(), "offset", "partition", _hour("kafka_timestamp").alias("hour"), F.coalesce("reason", F.lit("accepted")).alias("outcome")
    )

    def counts(changes: DataFrame, batch: int) -> DataFrame:
        new = F.col(CHANGE) >= 0  # a row with -1 is a known message that has become a resent one
        return changes.select(
            F.lit(batch).cast("long").alias("batch_id"),
            "hour",
            new.cast("long").alias("messages"),
            *[(new & (F.col("outcome") == o)).cast("long").alias(o) for o in ("accepted", *REASONS)],
            (F.col("trip_id").isNotNull() & (F.col(CHANGE) < 1)).cast("long").alias("resent"),
        )

    block = F.floor(F.col("batch_id") / F.lit(BLOCK_BATCHES)).cast("string")
    return _follow(with_first(judged), counts, ["batch_id", "hour"], block, path, checkpoint, trigger)


def feed_health(spark: SparkSession, path: str) -> DataFrame:
    """Messages by the hour in which they were sent: accepted, rejected by reason, resent."""
    sums = _summed(["hour"])(read_current(spark, path, HEALTH_SCHEMA).drop("batch_id"))
    return sums.select(_hour_start(), *HEALTH_COUNTS)


def batch_records(spark: SparkSession, path: str) -> DataFrame:
    """Messages read, accepted and rejected by reason in each micro-batch so far."""
    return _summed(["batch_id"])(read_current(spark, path, HEALTH_SCHEMA).drop("hour"))
