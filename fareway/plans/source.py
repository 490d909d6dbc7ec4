"""Queries over the monthly source file and the publisher's saved position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.operators import keying, publishing, reports
from fareway.sources.tables import read_position, read_table, spread, table_path

SOURCE_TABLE = "trip_source"
STATE_TABLE = "publish_state"


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    return keying.number_source(spark, table_path(data_dir, SOURCE_TABLE))


def _position(spark: SparkSession, data_dir: str):
    return publishing.saved_position(read_position(spark, table_path(data_dir, STATE_TABLE)))


def number_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source row with its gap-free 1-based file position as trip_id."""
    return _numbered(spark, data_dir)


def source_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.missing_counts(read_table(spark, data_dir, SOURCE_TABLE), ["passenger_count", "RatecodeID"])


def next_publish_batch(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """The next batch of source trips after the saved position.

    The position and the per-file row counts are read first (two small jobs),
    so only the source files holding trips L+1..L+size are opened.
    """
    from fareway.plans import publisher

    last = publisher.current_position(spark, table_path(data_dir, STATE_TABLE))
    offsets = publisher.file_table(spark, table_path(data_dir, SOURCE_TABLE))
    total = sum(n for _, _, n in offsets)
    if last >= total:
        return _numbered(spark, data_dir).limit(0)
    return publisher.numbered_range(spark, offsets, last, min(last + size, total))


def publish_progress(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    return publishing.batch_progress(_numbered(spark, data_dir), _position(spark, data_dir), size)


def publish_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every numbered trip, decode it back with the source's types."""
    return publishing.decode_published(publishing.encode_messages(spread(_numbered(spark, data_dir))))
