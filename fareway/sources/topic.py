"""The message topic: Kafka, or an offline folder of Parquet segments.

Both forms yield rows in the shape of Spark's Kafka source (key, value, topic,
partition, offset, timestamp, timestampType), so every decoder and stream runs
unchanged on either.

The offline topic is a folder of Parquet segment files, each holding at most
`segment_rows` messages, like a Kafka log segment.  A stream that reads one segment per
trigger sees at most that many messages per micro-batch.  Segments may be read in any
order: results never depend on which of a trip's messages is read first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.schema import ENVELOPE_SCHEMA
from fareway.sources.tables import path_exists

TOPIC = "taxi_trips"
PARTITIONS = 3
SEGMENT_ROWS = 1000
#: Most segments in one micro-batch of a stream that catches up.
CATCH_UP_SEGMENTS = 5000


def _write_segments(env: DataFrame, topic_dir: str, segment_rows: int) -> None:
    """Append envelope rows as they come, in segments of at most `segment_rows` messages."""
    rows = env.select(*ENVELOPE_SCHEMA.fieldNames())
    rows.write.option("maxRecordsPerFile", segment_rows).mode("append").parquet(topic_dir)


def next_offset(spark: SparkSession, topic_dir: str) -> int:
    """One past the highest offset in the topic (0 for a new topic)."""
    if not path_exists(spark, topic_dir):
        return 0
    top = spark.read.schema(ENVELOPE_SCHEMA).parquet(topic_dir).agg(F.max("offset")).first()[0]
    return 0 if top is None else int(top) + 1


def partition_of(key: Column, partitions: int = PARTITIONS) -> Column:
    """Topic partition of a message key: all messages of one key share one."""
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")


def write_messages(
    spark: SparkSession,
    messages: DataFrame,
    topic_dir: str,
    topic: str = TOPIC,
    partitions: int = PARTITIONS,
    segment_rows: int = SEGMENT_ROWS,
    base: int | None = None,
) -> None:
    """Append keyed messages (trip_id, key, value) to the offline topic.

    Offsets continue after the topic's end and grow with trip_id, so a key's
    messages are ordered by publish run and by trip number within a run.  A run
    of several writes looks up the end (`next_offset`) once and passes it as `base`.
    """
    if base is None:
        base = next_offset(spark, topic_dir)
    env = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        partition_of(F.col("key"), partitions).alias("partition"),
        (F.lit(base) + F.col("trip_id") - F.lit(1)).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    _write_segments(env, topic_dir, segment_rows)


def write_kafka(messages: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Publish keyed messages to Kafka (needs the spark-sql-kafka package)."""
    (
        messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def load_snapshot(snapshot: DataFrame, topic_dir: str, segment_rows: int = SEGMENT_ROWS) -> None:
    """Restore an exported topic (envelope rows) into an offline topic folder."""
    _write_segments(snapshot, topic_dir, segment_rows)


def read_topic(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The whole offline topic as a batch."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(topic_dir)


def stream_topic(spark: SparkSession, topic_dir: str, segments_per_batch: int = 1) -> DataFrame:
    """The offline topic as a stream from its earliest segment.

    A segment that disappears before it is read is skipped rather than failing
    the stream, as the Kafka reader skips offsets lost to retention.
    """
    return (
        spark.readStream.schema(ENVELOPE_SCHEMA)
        .option("maxFilesPerTrigger", segments_per_batch)
        .option("ignoreMissingFiles", "true")
        .parquet(topic_dir)
    )


def catch_up_segments(spark: SparkSession, topic_dir: str, least: int = 10) -> int:
    """Segments per micro-batch for a stream that has a whole topic to catch up with.

    A fifth of the topic, so that the fixed cost of a micro-batch is paid a few times and
    not once for every few segments, but at most `CATCH_UP_SEGMENTS`, which bounds a batch.
    """
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(topic_dir)
    held = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(files).getFileCount()
    return max(least, min(held // 5, CATCH_UP_SEGMENTS))


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topic: str = TOPIC,
    max_offsets: int = SEGMENT_ROWS,
    starting: str = "earliest",
) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset, tolerating lost offsets."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "false")
        .option("maxOffsetsPerTrigger", str(max_offsets))
        .option("kafka.session.timeout.ms", "30000")
        .option("kafka.request.timeout.ms", "40000")
        .load()
    )
