"""Laws of the stream and publisher runs over the given tables."""

from pyspark.sql import functions as F

from fareway.operators import messages
from fareway.operators.cleaning import gate
from fareway.plans import streams


def test_ingest_audit_laws(spark, odd):
    rows = sorted(streams.ingest_audit(spark, odd).collect(), key=lambda r: r["batch_id"])
    ids = [r["batch_id"] for r in rows]
    assert len(ids) == len(set(ids))
    times = [r["batch_time"] for r in rows]
    assert times == sorted(times)
    assert all(1 <= r["input_rows"] <= 1000 for r in rows)
    assert sum(r["input_rows"] for r in rows) == spark.read.parquet(f"{odd}/trip_messages.parquet").count()


def test_fan_out_sinks_each_see_the_whole_topic(spark, odd):
    sinks = {r["sink"]: r["rows"] for r in streams.fan_out_ingest(spark, odd).collect()}
    topic = spark.read.parquet(f"{odd}/trip_messages.parquet")
    assert sinks["preview"] == topic.count()
    assert sinks["raw"] == gate(messages.to_raw_rows(topic)).count()
    assert sinks["sql"] == streams.load_trips_sql(spark, odd).count()


def test_resumed_publish_and_saved_position(spark, sf001):
    n = spark.read.parquet(f"{sf001}/trip_source.parquet").count()
    last = spark.read.parquet(f"{sf001}/publish_state.parquet").agg(F.max("last_trip_id")).first()[0]
    sent = streams.resume_publish(spark, sf001)
    ids = sorted(r["trip_id"] for r in sent.select("trip_id").collect())
    assert ids == list(range(last + 1, n + 1))
    position = streams.saved_position(spark, sf001).collect()
    assert len(position) == 1 and position[0]["last_trip_id"] == max(n, last)


def _folder_with_state(tmp_path, data_dir, spark, last):
    """A data folder with the real source file and a made-up saved position."""
    import os

    folder = tmp_path / f"state-{last}"
    folder.mkdir()
    os.symlink(f"{data_dir}/trip_source.parquet", folder / "trip_source.parquet")
    if last is not None:
        spark.createDataFrame([(last, "2026-01-01 00:00:00")], "last_trip_id bigint, last_updated string").write.parquet(
            str(folder / "publish_state.parquet")
        )
    return str(folder)


def test_publisher_queries_at_the_edges(spark, odd, tmp_path):
    from fareway.plans import source

    n = spark.read.parquet(f"{odd}/trip_source.parquet").count()
    fresh = _folder_with_state(tmp_path, odd, spark, None)
    assert [r["trip_id"] for r in source.next_publish_batch(spark, fresh).collect()] == list(range(1, 51))
    progress = source.publish_progress(spark, fresh).collect()
    assert max(r["total_sent"] for r in progress) == n and min(r["remaining"] for r in progress) == 0
    near_end = _folder_with_state(tmp_path, odd, spark, n - 7)
    assert sorted(r["trip_id"] for r in source.next_publish_batch(spark, near_end).collect()) == list(range(n - 6, n + 1))
    done = _folder_with_state(tmp_path, odd, spark, n)
    assert source.next_publish_batch(spark, done).count() == 0
    assert source.publish_progress(spark, done).count() == 0
    assert streams.resume_publish(spark, done).count() == 0
    assert streams.saved_position(spark, done).first()["last_trip_id"] == n


def test_resume_without_saved_position_starts_at_zero(spark, odd, tmp_path):
    n = spark.read.parquet(f"{odd}/trip_source.parquet").count()
    fresh = _folder_with_state(tmp_path, odd, spark, None)
    assert streams.resume_publish(spark, fresh).count() == n
    assert streams.saved_position(spark, fresh).first()["last_trip_id"] == n


def test_empty_topic_lands_nothing(spark, tmp_path):
    from fareway.schema import ENVELOPE_SCHEMA, RAW_COLUMNS

    folder = tmp_path / "empty"
    folder.mkdir()
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(str(folder / "trip_messages.parquet"))
    landed = streams.ingest_trips(spark, str(folder))
    assert landed.count() == 0 and landed.columns == RAW_COLUMNS


def test_empty_source_publishes_nothing(spark, tmp_path):
    from fareway.plans import source
    from fareway.schema import SOURCE_SCHEMA

    folder = tmp_path / "empty-source"
    folder.mkdir()
    spark.createDataFrame([], SOURCE_SCHEMA).write.parquet(str(folder / "trip_source.parquet"))
    d = str(folder)
    assert source.number_trips(spark, d).count() == 0
    assert streams.publish_trips(spark, d).count() == 0
    assert streams.end_to_end_trips(spark, d).count() == 0
    assert source.next_publish_batch(spark, d).count() == 0
