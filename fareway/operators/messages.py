"""Operators on topic messages: decode, lay out as raw or relational rows, audit.

Input is a DataFrame in the shape of Spark's Kafka source (key, value, topic,
partition, offset, timestamp, timestampType), batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions.codec import CORRUPT_FIELD, is_one_object, parse_payload, parse_wire_time
from fareway.functions.repairs import holds
from fareway.schema import (
    DROPOFF_TEXT,
    MONEY_COLUMNS,
    PICKUP_TEXT,
    RAW_COLUMNS,
    SQL_SCHEMA,
    TRIP_FIELDS,
    WIRE_SCHEMA,
)

DECODED_COLUMNS = (
    ["partition", "offset", "kafka_timestamp", "raw_json", "corrupt"] + TRIP_FIELDS + ["pickup_ts", "dropoff_ts"]
)


def read_payloads(df: DataFrame, schema: T.StructType = WIRE_SCHEMA) -> DataFrame:
    """Add the payload struct `_d` of the text column `raw_json`, `corrupt` and `_readable`.

    Text that is not one complete JSON object leaves every field NULL.  An
    infinite float counts as a field of the wrong kind.  The parsed payload
    passes through `inline`, so later filters on its fields cannot make Spark
    parse the text again.
    """
    parsed = df.select("*", F.inline(F.array(parse_payload(F.col("raw_json"), schema))))
    parsed = parsed.withColumn("_readable", is_one_object(F.col("raw_json")))
    fields, wrong = [], F.col(CORRUPT_FIELD).isNotNull()
    for f in schema.fields:
        c = F.col("_body").getField(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            infinite = F.abs(c) == F.lit(float("inf"))
            wrong = wrong | F.coalesce(infinite, F.lit(False))
            c = F.when(infinite, F.lit(None)).otherwise(c)
        fields.append(F.when(F.col("_readable"), c).alias(f.name))
    return parsed.select(
        *df.columns,
        F.struct(*fields).alias("_d"),
        (F.col("raw_json").isNotNull() & (~F.col("_readable") | wrong)).alias("corrupt"),
        "_readable",
    )


def _decode(env: DataFrame, schema: T.StructType = WIRE_SCHEMA) -> DataFrame:
    """All envelope columns plus the parsed payload struct `_d` and flags.

    Fields of a narrower `schema` (see `schema.narrow_floats`) are widened back
    to the wire types after parsing, so every layout keeps its column types.
    """
    d = read_payloads(
        env.select(
            F.col("key").cast("string").alias("_key"),
            "partition",
            "offset",
            F.col("timestamp").alias("kafka_timestamp"),
            F.col("value").cast("string").alias("raw_json"),
        ),
        schema,
    )
    if schema is WIRE_SCHEMA:
        return d
    wide = [F.col(f"_d.{f.name}").cast(f.dataType).alias(f.name) for f in WIRE_SCHEMA.fields]
    return d.withColumn("_d", F.struct(*wide))


def _trip_fields() -> list[Column]:
    return [F.col(f"_d.{f}").alias(f) for f in TRIP_FIELDS]


def _times() -> list[Column]:
    return [
        parse_wire_time(F.col(f"_d.{PICKUP_TEXT}")).alias("pickup_ts"),
        parse_wire_time(F.col(f"_d.{DROPOFF_TEXT}")).alias("dropoff_ts"),
    ]


def decode_messages(env: DataFrame) -> DataFrame:
    """One typed row per message; nothing is filtered.

    Keeps the raw text and marks corrupt payloads: not one JSON object, or a
    field of the wrong kind.  Unknown, absent or wrongly cased keys and
    unparseable time texts are not corrupt.
    """
    d = _decode(env)
    out = d.select("partition", "offset", "kafka_timestamp", "raw_json", "corrupt", *_trip_fields(), *_times())
    return out.select(*DECODED_COLUMNS)


def decode_preview(env: DataFrame) -> DataFrame:
    """Raw JSON beside a few decoded fields, for watching a stream."""
    d = _decode(env)
    return d.select(
        "raw_json",
        F.col("_d.trip_id").alias("trip_id"),
        F.col("_d.passenger_count").alias("passenger_count"),
        F.col("_d.RatecodeID").alias("RatecodeID"),
        F.col("_d.payment_type").alias("payment_type"),
    )


def to_raw_rows(
    env: DataFrame, ingestion_time: Column | None = None, schema: T.StructType = WIRE_SCHEMA
) -> DataFrame:
    """Decoded messages in the raw table layout, before any gate.

    `ingestion_time` defaults to the processing time, one value per
    micro-batch in a stream.  `schema` may narrow the floats (see
    `schema.narrow_floats`) to reproduce 32-bit values.
    """
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    d = _decode(env, schema)
    out = d.select(
        *_trip_fields(),
        F.col("kafka_timestamp"),
        F.col("offset").alias("kafka_offset"),
        *_times(),
        stamp.cast("timestamp").alias("ingestion_time"),
    )
    return out.select(*RAW_COLUMNS)


def _sql_value(name: str, dtype) -> Column:
    if name in (PICKUP_TEXT, DROPOFF_TEXT):
        return parse_wire_time(F.col(f"_d.{name}"))
    c = F.col(f"_d.{name}")
    if name in ("passenger_count", "RatecodeID"):
        # Truncated toward zero; NaN or an out-of-range value becomes NULL.
        return F.when(F.isnan(c), F.lit(None)).otherwise(c).try_cast("int")
    if name in MONEY_COLUMNS or name == "trip_distance":
        return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
    return c.cast(dtype)


def to_sql_rows(env: DataFrame, keep_position: bool = True) -> DataFrame:
    """Each message as a row of the relational table's 21 typed columns."""
    d = _decode(env)
    cols = [_sql_value(f.name, f.dataType).alias(f.name) for f in SQL_SCHEMA.fields]
    lead = [F.col("partition"), F.col("offset")] if keep_position else []
    return d.select(*lead, *cols)


def set_aside(env: DataFrame) -> DataFrame:
    """Messages without a usable trip id, which never reach the relational table."""
    d = _decode(env)
    return d.filter(F.col("_d.trip_id").isNull()).select(
        "partition", "offset", F.col("_key").alias("key"), "raw_json"
    )


# Why the ingest gate drops a message, in the order in which the tests are made.
REASONS = ("unreadable", "no_trip_id", "no_pickup", "no_dropoff", "bad_distance", "bad_fare")


def rejection_reason() -> Column:
    """First failed ingest-gate test of a decoded message, NULL when it passes."""
    return (
        F.when(~F.col("_readable"), F.lit("unreadable"))
        .when(F.col("_d.trip_id").isNull(), F.lit("no_trip_id"))
        .when(F.col("pickup_ts").isNull(), F.lit("no_pickup"))
        .when(F.col("dropoff_ts").isNull(), F.lit("no_dropoff"))
        .when(~holds(F.col("_d.trip_distance") > 0), F.lit("bad_distance"))
        .when(~holds(F.col("_d.fare_amount") > 0), F.lit("bad_fare"))
    )


def judged_messages(env: DataFrame) -> DataFrame:
    """Every decoded message with the `reason` why the ingest gate drops it, NULL if it passes."""
    d = _decode(env).select("*", *_times()).withColumn("reason", rejection_reason())
    envelope = ["partition", "offset", "kafka_timestamp", F.col("_key").alias("key"), "raw_json"]
    return d.select(*envelope, "reason", *_trip_fields(), "pickup_ts", "dropoff_ts")


def rejected_messages(env: DataFrame) -> DataFrame:
    """Every message the ingest gate drops, with the first reason it fails."""
    return judged_messages(env).filter(F.col("reason").isNotNull()).select("partition", "offset", "raw_json", "reason")


def decoded_trip_ids(env: DataFrame) -> DataFrame:
    """The decoded trip_id of every message (NULL when absent or unusable)."""
    return _decode(env).select("_d.trip_id")


def successor(values: DataFrame, col: str, bits: int = 20) -> DataFrame:
    """Each distinct value of `col` with the next larger value (`next`), NULL for the last.

    The ordering is computed block by block instead of with one window over
    all rows.  Distinct values are windowed within blocks of 2**bits (each
    window partition holds at most 2**bits values); every branch below starts
    from that one windowed frame, so the input is read and shuffled once.  The
    last value of a block takes the first value of the next non-empty block,
    found the same way one level up; only the top level, one row per non-empty
    block of 2**(2*bits), is ordered globally, and it is tiny for any key range.
    """
    # Non-nullable after the filter (coalesce makes that visible to the
    # optimizer), so joins on block ids add no filters that would make the
    # branches' shuffles differ and keep Spark from reusing one for all.
    v = (
        values.select(F.col(col).alias("_v"))
        .filter(F.col("_v").isNotNull())
        .select(F.coalesce(F.col("_v"), F.lit(0).cast(values.schema[col].dataType)).alias("_v"))
        .distinct()
    )
    w = Window.partitionBy("_b").orderBy("_v")
    framed = v.withColumn("_b", F.shiftright("_v", bits)).select(
        "_v", "_b", F.lead("_v").over(w).alias("_n"), F.lag("_v").over(w).isNull().alias("_first")
    )
    firsts = framed.filter("_first").select("_b", F.shiftright("_b", bits).alias("_sb"), F.col("_v").alias("_f"))
    firsts = firsts.withColumn("_nf", F.lead("_f").over(Window.partitionBy("_sb").orderBy("_b")))
    supers = firsts.groupBy("_sb").agg(F.min("_f").alias("_sf"))
    supers = supers.withColumn("_nsf", F.lead("_sf").over(Window.orderBy("_sb")))
    next_block = firsts.join(supers.select("_sb", "_nsf"), "_sb").select(
        "_b", F.coalesce("_nf", "_nsf").alias("_next_block")
    )
    inner = framed.filter(F.col("_n").isNotNull()).select(F.col("_v").alias(col), F.col("_n").alias("next"))
    lasts = framed.filter(F.col("_n").isNull()).join(next_block, "_b").select(
        F.col("_v").alias(col), F.col("_next_block").alias("next")
    )
    return inner.unionByName(lasts)


def id_gaps(ids: DataFrame, col: str = "trip_id") -> DataFrame:
    """Maximal runs of integers missing between the lowest and highest id."""
    s = successor(ids, col)
    return s.filter(F.col("next") > F.col(col) + 1).select(
        (F.col(col) + 1).alias("gap_start"),
        (F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col(col) - 1).alias("missing"),
    )


def approx_distinct(df: DataFrame, stage: str, col: str = "trip_id", rsd: float = 0.01) -> DataFrame:
    """Row count and estimated distinct non-NULL ids of one stage, in one pass."""
    return df.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(col, rsd).cast("double").alias("approx_trips"),
    )
