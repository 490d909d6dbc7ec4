"""Live counts against one batch pass over the same messages, in any order and after restarts."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fareway.operators.messages import REASONS, judged_messages
from fareway.plans import streams
from fareway.sources.topic import stream_topic
from fareway.streaming import first_messages, live_tables


def rows_of(df):
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())


def plain_demand(topic):
    earliest = Window.partitionBy("trip_id").orderBy("kafka_timestamp", "offset", "partition")
    first = judged_messages(topic).where("reason IS NULL").withColumn("n", F.row_number().over(earliest)).where("n = 1")
    grouped = first.groupBy(F.date_trunc("hour", "pickup_ts").alias("hour_start"), "PULocationID")
    return grouped.agg(F.count(F.lit(1)).alias("trips"), F.sum(F.coalesce("total_amount", F.lit(0.0))).alias("billed"))


def plain_health(topic):
    earliest = Window.partitionBy("trip_id").orderBy("kafka_timestamp", "offset", "partition")
    judged = judged_messages(topic).withColumn("again", F.col("trip_id").isNotNull() & (F.row_number().over(earliest) > 1))
    reasons = [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    counts = [F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNull()).alias("accepted"), *reasons]
    return judged.groupBy(F.date_trunc("hour", "kafka_timestamp").alias("hour_start")).agg(*counts, F.count_if("again").alias("resent"))


def test_registered_runs_match_one_pass(spark, odd):
    topic = spark.read.parquet(f"{odd}/trip_messages.parquet")
    assert rows_of(streams.live_zone_demand(spark, odd)) == rows_of(plain_demand(topic))
    assert rows_of(streams.feed_health(spark, odd)) == rows_of(plain_health(topic))
    rejected = judged_messages(topic).where("reason IS NOT NULL").select("partition", "offset", "raw_json", "reason")
    assert rows_of(streams.rejected_messages(spark, odd)) == rows_of(rejected)


@pytest.fixture(scope="module")
def late_first(spark, odd, tmp_path_factory):
    """The topic in many files, the latest messages first, and then the whole topic once more."""
    folder = str(tmp_path_factory.mktemp("topic") / "topic")
    topic = spark.read.parquet(f"{odd}/trip_messages.parquet")
    cut = topic.agg(F.percentile_approx("offset", F.array(F.lit(0.3), F.lit(0.6)))).first()[0]
    for low, high in ((cut[1], 1 << 60), (cut[0], cut[1]), (-1, cut[0]), (-1, 1 << 60)):
        topic.where((F.col("offset") > low) & (F.col("offset") <= high)).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_late_and_replayed_messages_and_restarts(spark, odd, late_first, tmp_path, monkeypatch):
    monkeypatch.setattr(first_messages, "BLOCK_TRIPS", 50)
    path, checkpoint = str(tmp_path / "demand"), str(tmp_path / "checkpoint")
    calls = []

    def interrupted(*args):
        calls.append(args)
        if len(calls) in (2, 3):  # after the table's blocks are written, and again at the next start
            raise OSError("made up for the test: stopped here")
        return switch(*args)

    switch = live_tables.switch
    monkeypatch.setattr(live_tables, "switch", interrupted)
    for stopped in (True, True, False):
        query = live_tables.start_zone_demand(stream_topic(spark, late_first), path, checkpoint, "available-now")
        if stopped:
            with pytest.raises(Exception, match="stopped here"):
                query.awaitTermination()
        else:
            query.awaitTermination()
    assert len(calls) == 6
    expected = rows_of(plain_demand(spark.read.parquet(f"{odd}/trip_messages.parquet")))
    assert rows_of(live_tables.zone_demand(spark, path)) == expected
    for name in (tmp_path / "checkpoint" / "commits").glob("*3*"):
        name.unlink()  # as if stopped between the table's change and the stream's own note of it
    live_tables.start_zone_demand(stream_topic(spark, late_first), path, checkpoint, "available-now").awaitTermination()
    assert len(calls) == 6 and rows_of(live_tables.zone_demand(spark, path)) == expected


def test_health_of_messages_read_out_of_order(spark, odd, late_first, tmp_path):
    path = str(tmp_path / "health")
    topic = spark.read.parquet(f"{odd}/trip_messages.parquet")
    query = live_tables.start_feed_health(stream_topic(spark, late_first), path, str(tmp_path / "checkpoint"), "available-now")
    query.awaitTermination()
    found = {r.hour_start: r for r in live_tables.feed_health(spark, path).collect()}
    for r in plain_health(topic).collect():
        assert found[r.hour_start].messages == 2 * r.messages and found[r.hour_start].accepted == 2 * r.accepted
    records = live_tables.batch_records(spark, path).orderBy("batch_id").collect()
    assert [r.batch_id for r in records] == [0, 1, 2, 3] and records[3].messages == topic.count()
    assert all(r.messages == r.accepted + sum(r[reason] for reason in REASONS) for r in records)
