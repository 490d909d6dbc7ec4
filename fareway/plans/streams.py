"""Runs of the publisher, the ingest stream and the relational loader.

Each function runs the real job against a fresh folder below the shared work
folder (`spark.checkpoint.dir`) and returns what the job left behind, read
back as a DataFrame: the topic, the raw table, the relational table, the saved
position or the stream's audit.  The given tables are only read.

Streams run with the available-now trigger, which drains everything present
and stops; in production the same queries run on the 10-second processing-time
trigger.  The raw table's own stream reads at most one topic segment (1000 messages)
per micro-batch; the others catch up with the topic in a few large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators import messages
from fareway.operators.cleaning import clean_trips
from fareway.plans.cleaning_job import bring_in, cleaned_table, read_cleaned
from fareway.plans.publisher import latest_position, publish
from fareway.schema import ENVELOPE_SCHEMA, RAW_SCHEMA, TRIP_FIELDS
from fareway.session import fresh_dir
from fareway.sources.tables import path_exists, read_table, scan_parquet, table_path
from fareway.sources.topic import catch_up_segments, load_snapshot, read_topic, stream_topic
from fareway.sources.versions import Version
from fareway.streaming import cleaning_updates, ingest, live_tables, sql_loader

AVAILABLE_NOW = "available-now"


def _landed(spark: SparkSession, path: str) -> DataFrame:
    """The raw table a stream wrote; empty (raw layout) when no batch landed rows."""
    if path_exists(spark, f"{path}/_spark_metadata"):
        return scan_parquet(spark, path)
    return spark.createDataFrame([], RAW_SCHEMA)


def _stage_topic(spark: SparkSession, data_dir: str, run: str) -> str:
    """Restore the exported topic into an offline topic folder of this run."""
    topic_dir = f"{run}/topic"
    load_snapshot(read_table(spark, data_dir, "trip_messages"), topic_dir)
    return topic_dir


def _catch_up(spark: SparkSession, topic_dir: str, least: int = 10) -> DataFrame:
    """The whole topic as a stream of a few large micro-batches."""
    return stream_topic(spark, topic_dir, catch_up_segments(spark, topic_dir, least))


def _messages_back(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The published messages (trip_id, key, value); empty when nothing was sent."""
    if not path_exists(spark, topic_dir):
        return spark.createDataFrame([], "trip_id bigint, key string, value string")
    return read_topic(spark, topic_dir).select(
        F.col("key").cast("string").cast("bigint").alias("trip_id"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def publish_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh publisher run over the source file; the published messages."""
    run = fresh_dir(spark, "publish")
    publish(spark, table_path(data_dir, "trip_source"), f"{run}/topic", f"{run}/position")
    return _messages_back(spark, f"{run}/topic")


def _resumed_run(spark: SparkSession, data_dir: str) -> str:
    """Publish from a copy of the saved position; no saved position means 0."""
    run = fresh_dir(spark, "resume-publish")
    state = table_path(data_dir, "publish_state")
    if path_exists(spark, state):
        read_table(spark, data_dir, "publish_state").write.parquet(f"{run}/position")
    publish(spark, table_path(data_dir, "trip_source"), f"{run}/topic", f"{run}/position")
    return run


def resume_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """A publisher restarted from the saved position; the messages it sent."""
    run = _resumed_run(spark, data_dir)
    return _messages_back(spark, f"{run}/topic")


def saved_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved position after a resumed run delivered every remaining trip."""
    run = _resumed_run(spark, data_dir)
    return latest_position(spark, f"{run}/position")


def publish_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly file, then an older month that arrives late; the topic's trips read back.

    Each file is offered twice, which publishes nothing more.
    """
    run = fresh_dir(spark, "publish-files")
    for name in ("trip_source", "trip_source", "trip_archive", "trip_archive"):
        publish(spark, table_path(data_dir, name), f"{run}/topic", f"{run}/position", ledger_path=f"{run}/ledger")
    sent = read_topic(spark, f"{run}/topic") if path_exists(spark, f"{run}/topic") else spark.createDataFrame([], ENVELOPE_SCHEMA)
    return messages.judged_messages(sent).select("key", *TRIP_FIELDS, "pickup_ts", "dropoff_ts")


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the gate into the raw table; the table read back."""
    run = fresh_dir(spark, "ingest")
    topic_dir = _stage_topic(spark, data_dir, run)
    raw, ckpt = f"{run}/raw", f"{run}/checkpoint"
    with ingest.small_batches(spark, raw, ckpt):
        ingest.start_ingest(stream_topic(spark, topic_dir), raw, ckpt, AVAILABLE_NOW).awaitTermination()
    return _landed(spark, raw)


def resume_ingest(spark: SparkSession, data_dir: str, stop_after: int = 2) -> DataFrame:
    """Stop the ingest stream after some batches, restart it from its checkpoint."""
    run = fresh_dir(spark, "resume-ingest")
    topic_dir = _stage_topic(spark, data_dir, run)
    raw, ckpt = f"{run}/raw", f"{run}/checkpoint"
    with ingest.small_batches(spark, raw, ckpt):
        first = ingest.start_ingest(stream_topic(spark, topic_dir), raw, ckpt, "0 seconds")
        ingest.run_until(first, stop_after)
        second = ingest.start_ingest(stream_topic(spark, topic_dir), raw, ckpt, AVAILABLE_NOW)
        second.awaitTermination()
    return _landed(spark, raw)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per non-empty micro-batch of the ingest stream."""
    run = fresh_dir(spark, "audit")
    topic_dir = _stage_topic(spark, data_dir, run)
    raw, ckpt = f"{run}/raw", f"{run}/checkpoint"
    audit = ingest.BatchAudit(spark, f"{run}/audit")
    spark.streams.addListener(audit)
    try:
        with ingest.small_batches(spark, raw, ckpt):
            q = ingest.start_ingest(stream_topic(spark, topic_dir), raw, ckpt, AVAILABLE_NOW)
            q.awaitTermination()
        audit.wait_for(q)
    finally:
        spark.streams.removeListener(audit)
    return audit.records(q)


def decode_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print a few decoded rows per micro-batch; return the preview of every message."""
    run = fresh_dir(spark, "preview")
    topic_dir = _stage_topic(spark, data_dir, run)
    q = ingest.start_preview(_catch_up(spark, topic_dir), 3, AVAILABLE_NOW, f"{run}/checkpoint")
    q.awaitTermination()
    return messages.decode_preview(read_topic(spark, topic_dir))


# Fewest topic segments that the relational loader reads per micro-batch when it catches up.
# Its merge costs a few fixed jobs and writes every block that a batch touches.
LOADER_SEGMENTS_PER_BATCH = 50


def _load(
    spark: SparkSession,
    data_dir: str,
    run: str,
    topic_dir: str,
    trigger: str,
    stop_after: int | None = None,
    checkpoint: str | None = None,
    segments_per_batch: int | None = None,
):
    table, aside = f"{run}/sql_trips", f"{run}/set_aside"
    sql_loader.ensure_table(spark, table, read_table(spark, data_dir, "sql_trips"))
    source = stream_topic(spark, topic_dir, segments_per_batch or catch_up_segments(spark, topic_dir, LOADER_SEGMENTS_PER_BATCH))
    q = sql_loader.start_sql_load(source, table, aside, checkpoint or f"{run}/checkpoint", trigger)
    if stop_after is None:
        q.awaitTermination()
    else:
        ingest.run_until(q, stop_after)
    return table


def load_trips_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every trip message into the relational table, insert-if-absent."""
    run = fresh_dir(spark, "sql-load")
    topic_dir = _stage_topic(spark, data_dir, run)
    table = _load(spark, data_dir, run, topic_dir, AVAILABLE_NOW)
    return sql_loader.read_trips(spark, table)


def resume_sql_load(spark: SparkSession, data_dir: str, stop_after: int = 2) -> DataFrame:
    """Stop the loader, restart it from its checkpoint, then replay the whole topic."""
    run = fresh_dir(spark, "sql-resume")
    topic_dir = _stage_topic(spark, data_dir, run)
    _load(spark, data_dir, run, topic_dir, "0 seconds", stop_after=stop_after, segments_per_batch=1)
    _load(spark, data_dir, run, topic_dir, AVAILABLE_NOW)
    table = _load(spark, data_dir, run, topic_dir, AVAILABLE_NOW, checkpoint=f"{run}/replay-checkpoint")
    return sql_loader.read_trips(spark, table)


def fan_out_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One topic feeding the preview, the raw table and the relational table at once.

    Each sink is its own query with its own checkpoint, so each keeps its own
    position in the topic.  Returns the rows each sink holds afterwards.
    """
    run = fresh_dir(spark, "fan-out")
    topic_dir = _stage_topic(spark, data_dir, run)
    table, aside = f"{run}/sql_trips", f"{run}/set_aside"
    sql_loader.ensure_table(spark, table, read_table(spark, data_dir, "sql_trips"))
    audit = ingest.BatchAudit(spark, f"{run}/audit")
    spark.streams.addListener(audit)
    try:
        preview = ingest.start_preview(_catch_up(spark, topic_dir), 3, AVAILABLE_NOW, f"{run}/ckpt-preview")
        raw = ingest.start_ingest(_catch_up(spark, topic_dir), f"{run}/raw", f"{run}/ckpt-raw", AVAILABLE_NOW)
        sql = sql_loader.start_sql_load(
            _catch_up(spark, topic_dir, LOADER_SEGMENTS_PER_BATCH), table, aside, f"{run}/ckpt-sql", AVAILABLE_NOW
        )
        for q in (preview, raw, sql):
            q.awaitTermination()
        audit.wait_for(preview)
    finally:
        spark.streams.removeListener(audit)
    previewed = audit.records(preview).agg(F.coalesce(F.sum("input_rows"), F.lit(0)).alias("rows"))
    counts = (
        _landed(spark, f"{run}/raw").agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw").alias("sink"), "rows")
    )
    counts = counts.unionByName(
        sql_loader.read_trips(spark, table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("sql").alias("sink"), "rows")
    )
    return counts.unionByName(previewed.select(F.lit("preview").alias("sink"), "rows"))


def end_to_end_trips(
    spark: SparkSession, data_dir: str, segments_per_batch: int | None = None
) -> DataFrame:
    """Publish the source file, stream it through the gate, clean; the cleaned table."""
    run = fresh_dir(spark, "end-to-end")
    topic_dir, raw, cleaned = f"{run}/topic", f"{run}/raw", f"{run}/cleaned"
    publish(spark, table_path(data_dir, "trip_source"), topic_dir, f"{run}/position")
    if not path_exists(spark, topic_dir):
        return clean_trips(spark.createDataFrame([], RAW_SCHEMA))
    source = stream_topic(spark, topic_dir, segments_per_batch or catch_up_segments(spark, topic_dir))
    q = ingest.start_ingest(source, raw, f"{run}/checkpoint", AVAILABLE_NOW)
    q.awaitTermination()
    landed = _landed(spark, raw)
    if landed.isEmpty():
        return clean_trips(landed)
    return cleaned_table(spark, raw, cleaned)


def update_cleaned(spark: SparkSession, data_dir: str, files_per_update: int | None = None) -> DataFrame:
    """Clean the raw table, land the topic's messages behind it, and bring only those in; the cleaned table."""
    run = fresh_dir(spark, "update-cleaned")
    raw, cleaned = f"{run}/raw", f"{run}/cleaned"
    bring_in(read_table(spark, data_dir, "landed_trips"), cleaned, Version())
    source = _catch_up(spark, _stage_topic(spark, data_dir, run))
    ingest.start_ingest(source, raw, f"{run}/ingest-checkpoint", AVAILABLE_NOW).awaitTermination()
    if path_exists(spark, f"{raw}/_spark_metadata"):
        updates = cleaning_updates.start_updates(spark, raw, cleaned, f"{run}/checkpoint", files_per_update, AVAILABLE_NOW)
        updates.awaitTermination()
    return read_cleaned(spark, cleaned)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages that the gate drops into a table of their own; the table read back."""
    run = fresh_dir(spark, "rejected")
    source = _catch_up(spark, _stage_topic(spark, data_dir, run))
    ingest.start_rejects(source, f"{run}/rejected", f"{run}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return spark.read.schema("partition int, offset long, raw_json string, reason string").parquet(f"{run}/rejected")


def live_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup hour and zone while the topic streams in; the live table at its end."""
    run = fresh_dir(spark, "zone-demand")
    source = _catch_up(spark, _stage_topic(spark, data_dir, run))
    live_tables.start_zone_demand(source, f"{run}/demand", f"{run}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return live_tables.zone_demand(spark, f"{run}/demand")


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch how messages fare while the topic streams in; the counts by hour of sending."""
    run = fresh_dir(spark, "feed-health")
    source = _catch_up(spark, _stage_topic(spark, data_dir, run))
    live_tables.start_feed_health(source, f"{run}/health", f"{run}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return live_tables.feed_health(spark, f"{run}/health")
