"""Trips rebuilt from all the places that hold them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.codec import missing_as_null
from fareway.operators import messages
from fareway.schema import DROPOFF_TEXT, PICKUP_TEXT, RAW_SCHEMA, TRIP_FIELDS
from fareway.sources.tables import read_table, spread

#: The places in the order in which they are believed.
STORES = ["raw", "topic", "sql"]
FIELDS = [c for c in TRIP_FIELDS if c != "trip_id"] + ["pickup_ts", "dropoff_ts"]


def _placed(rows: DataFrame, store: str, order: list[Column]) -> DataFrame:
    """Trips of one store with the raw table's types and their place in the order of belief."""
    rank = F.struct(F.lit(STORES.index(store)).alias("store"), *[c.cast("long").alias(f"o{n}") for n, c in enumerate(order)])
    fields = [F.col(c).cast(RAW_SCHEMA[c].dataType).alias(c) for c in FIELDS]
    return rows.filter(F.col("trip_id").isNotNull()).select("trip_id", rank.alias("rank"), *fields)


def merge_stores(raw: DataFrame, topic: DataFrame, sql: DataFrame) -> DataFrame:
    """One row per trip; each field has the first value that isn't missing, and `stores` says who holds the trip."""
    sent, came = F.unix_micros("kafka_timestamp"), F.unix_micros("ingestion_time")
    nothing = F.lit(0)
    held = [
        _placed(raw, "raw", [sent, F.col("kafka_offset"), came]),
        _placed(topic, "topic", [sent, F.col("offset"), F.col("partition")]),
        _placed(sql.withColumnsRenamed({PICKUP_TEXT: "pickup_ts", DROPOFF_TEXT: "dropoff_ts"}), "sql", [nothing, nothing, nothing]),
    ]

    def first_value(name: str) -> Column:
        value = missing_as_null(F.col(name)) if RAW_SCHEMA[name].dataType.typeName() == "double" else F.col(name)
        return F.min(F.when(value.isNotNull(), F.struct("rank", value.alias("value")))).getField("value").alias(name)

    there = [F.when(F.max((F.col("rank.store") == n).cast("int")) == 1, F.lit(store)) for n, store in enumerate(STORES)]
    found = reduce(DataFrame.unionByName, held).groupBy("trip_id")
    return found.agg(*map(first_value, FIELDS), F.array_compact(F.array(*there)).alias("stores"))


def recover_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month's trips as completely as raw table, topic and relational table allow."""
    topic = messages.decode_messages(spread(read_table(spark, data_dir, "trip_messages")))
    return merge_stores(read_table(spark, data_dir, "landed_trips"), topic, read_table(spark, data_dir, "sql_trips"))
