"""Column layouts of the trip record in each of its forms.

A trip travels from a monthly source file, through a keyed JSON message, into a
raw Parquet table (one row per delivered message) and a relational table, and
finally into the cleaned table.  Every form shares the same field names; only
the types and the extra bookkeeping columns differ.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten money fields, in the order the source file stores them.
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

PICKUP_TEXT = "tpep_pickup_datetime"
DROPOFF_TEXT = "tpep_dropoff_datetime"
TIME_TEXT_COLUMNS = [PICKUP_TEXT, DROPOFF_TEXT]

# The 20 columns of a monthly source file, in file order, with their types.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField(PICKUP_TEXT, T.TimestampNTZType()),
        T.StructField(DROPOFF_TEXT, T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MONEY_COLUMNS]
)
SOURCE_COLUMNS = SOURCE_SCHEMA.fieldNames()

# The JSON payload of one message: the source fields plus trip_id, with the two
# times as text.  Integers are strict (a JSON 2.0 is rejected), floats accept a
# bare NaN.  trip_id is 64-bit so that large trip numbers never decode to NULL.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("VendorID", T.IntegerType()),
        T.StructField(PICKUP_TEXT, T.StringType()),
        T.StructField(DROPOFF_TEXT, T.StringType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MONEY_COLUMNS]
)


def narrow_floats(schema: T.StructType) -> T.StructType:
    """The same payload schema with 32-bit floats instead of doubles.

    Decoding with it reproduces the narrower width of the original stream: a
    value such as a 0.01 fare becomes the nearest 32-bit float, which lies below
    the double 0.01.  Doubles remain the default everywhere.
    """
    return T.StructType(
        [T.StructField(f.name, T.FloatType() if isinstance(f.dataType, T.DoubleType) else f.dataType) for f in schema.fields]
    )


# The 19 trip fields of a decoded message that are kept as typed values.
TRIP_FIELDS = [f.name for f in WIRE_SCHEMA.fields if f.name not in TIME_TEXT_COLUMNS]

# The raw table written by the ingest stream: 24 columns.
RAW_COLUMNS = TRIP_FIELDS + [
    "kafka_timestamp",
    "kafka_offset",
    "pickup_ts",
    "dropoff_ts",
    "ingestion_time",
]

RAW_SCHEMA = T.StructType(
    [f for f in WIRE_SCHEMA.fields if f.name not in TIME_TEXT_COLUMNS]
    + [
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("pickup_ts", T.TimestampType()),
        T.StructField("dropoff_ts", T.TimestampType()),
        T.StructField("ingestion_time", T.TimestampType()),
    ]
)

# The cleaned table: 28 columns.  The reported total is replaced by the
# recomputed one, which moves behind the derived metrics.
CLEANED_COLUMNS = [c for c in TRIP_FIELDS if c != "total_amount"] + [
    "kafka_timestamp",
    "kafka_offset",
    "ingestion_time",
    "pickup_ts",
    "dropoff_ts",
    "trip_duration_minutes",
    "total_amount",
    "avg_speed_mph",
    "is_high_quality",
    "processed_at",
]

# The relational table: 21 typed columns keyed by trip_id.  The times are real
# timestamps and the two small counts are integers here.
SQL_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType(), nullable=False),
        T.StructField("VendorID", T.IntegerType()),
        T.StructField(PICKUP_TEXT, T.TimestampType()),
        T.StructField(DROPOFF_TEXT, T.TimestampType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MONEY_COLUMNS]
)
SQL_COLUMNS = SQL_SCHEMA.fieldNames()

# Envelope of one message on the topic, in the shape of Spark's Kafka source.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The publisher's saved position.
POSITION_SCHEMA = T.StructType(
    [
        T.StructField("last_trip_id", T.LongType()),
        T.StructField("last_updated", T.StringType()),
    ]
)
