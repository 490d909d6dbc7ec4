"""Turning numbered source trips into keyed messages, and publish bookkeeping.

Trip numbers are dense (1..N by file position), so a publish batch is a range
of numbers: picking the next batch is a range filter, not a sort, and batch
statistics follow from the numbers without a running window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions.codec import encode_payload, parse_wire_time_ntz
from fareway.operators.messages import read_payloads
from fareway.schema import SOURCE_SCHEMA, TIME_TEXT_COLUMNS


def saved_position(state: DataFrame) -> Column:
    """Scalar: the last published trip number, 0 when there is no saved position."""
    return state.select(F.coalesce(F.max("last_trip_id"), F.lit(0)).cast("bigint")).scalar()


def encode_messages(numbered: DataFrame, key: str = "trip_id") -> DataFrame:
    """trip_id, key (decimal text) and value (JSON text) for every row."""
    return numbered.select(
        F.col(key).alias("trip_id"),
        F.col(key).cast("string").alias("key"),
        encode_payload(F.col(key)).alias("value"),
    )


def batch_progress(numbered: DataFrame, last: Column, size: int = 50, key: str = "trip_id") -> DataFrame:
    """Per batch of `size` after the position: first and last id, rows, totals.

    Numbers are dense, so the running total is `last_trip_id - L`, the row
    count N is the highest trip number (the last batch's last id), and the rows
    still to send are `N - last_trip_id`; no window over the batches is needed,
    and N comes from the same per-batch table, whose shuffle it reuses.
    """
    pending = numbered.filter(F.col(key) > last).withColumn(
        "batch_no", (F.floor((F.col(key) - last - F.lit(1)) / F.lit(size)) + F.lit(1)).cast("int")
    )
    per_batch = pending.groupBy("batch_no").agg(
        F.min(key).alias("first_trip_id"),
        F.max(key).alias("last_trip_id"),
        F.count(F.lit(1)).alias("rows"),
    )
    total = per_batch.select(F.max("last_trip_id")).scalar()
    return per_batch.select(
        "batch_no",
        "first_trip_id",
        "last_trip_id",
        "rows",
        (F.col("last_trip_id") - last).alias("total_sent"),
        (total - F.col("last_trip_id")).alias("remaining"),
    )


def source_payload_schema(source_schema: T.StructType = SOURCE_SCHEMA) -> T.StructType:
    """The payload schema with the source's own column types; times as text."""
    fields = [T.StructField("trip_id", T.LongType())]
    for f in source_schema.fields:
        dtype = T.StringType() if f.name in TIME_TEXT_COLUMNS else f.dataType
        fields.append(T.StructField(f.name, dtype))
    return T.StructType(fields)


def decode_published(messages: DataFrame, source_schema: T.StructType = SOURCE_SCHEMA) -> DataFrame:
    """Decode published values back into source rows (times as zoneless timestamps)."""
    schema = source_payload_schema(source_schema)
    d = read_payloads(messages.select(F.col("value").cast("string").alias("raw_json")), schema)
    cols = [F.col("_d.trip_id").alias("trip_id")]
    for f in source_schema.fields:
        c = F.col(f"_d.{f.name}")
        cols.append((parse_wire_time_ntz(c) if f.name in TIME_TEXT_COLUMNS else c).alias(f.name))
    return d.select(*cols)
