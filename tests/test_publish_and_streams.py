"""Numbering, the resumable publisher and the restart laws of the streams."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fareway.operators import keying, messages, publishing
from fareway.plans import publisher, streams
from fareway.schema import SQL_COLUMNS
from fareway.sources.topic import read_topic


def _key_rows(df, drop=()):
    return sorted(str(tuple(r)) for r in df.drop(*drop).collect())


def test_numbering_follows_file_path_order(spark, odd, tmp_path):
    table = pq.read_table(f"{odd}/trip_source.parquet")
    folder = tmp_path / "source"
    folder.mkdir()
    cuts = [0, 700, 701, table.num_rows]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(table.slice(a, b - a), folder / f"part-{i:03d}.parquet", row_group_size=128)
    numbered = keying.number_source(spark, str(folder))
    got = {r["trip_id"]: r["fare_amount"] for r in numbered.select("trip_id", "fare_amount").collect()}
    fares = []
    for path in sorted(glob.glob(str(folder / "*.parquet"))):
        fares += pq.read_table(path).column("fare_amount").to_pylist()
    assert sorted(got) == list(range(1, len(fares) + 1))
    assert all(got[i + 1] == f or (f != f and got[i + 1] != got[i + 1]) for i, f in enumerate(fares))


def test_numbering_does_not_depend_on_split_size(spark, sf001):
    path = f"{sf001}/trip_source.parquet"
    a = keying.number_source(spark, path).select("trip_id", "tpep_pickup_datetime", "fare_amount")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        b = keying.number_source(spark, path).select("trip_id", "tpep_pickup_datetime", "fare_amount")
        assert _key_rows(a) == _key_rows(b)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_round_trip_returns_source_values(spark, odd):
    from fareway.plans import source

    back = source.publish_round_trip(spark, odd)
    numbered = source.number_trips(spark, odd)
    nan_as_null = [
        F.when(F.isnan(c), F.lit(None)).otherwise(F.col(c)).alias(c) if t == "double" else F.col(c)
        for c, t in numbered.dtypes
    ]
    assert _key_rows(back) == _key_rows(numbered.select(*nan_as_null))


def test_interrupted_publish_resumes_without_gap(spark, odd, tmp_path):
    src = f"{odd}/trip_source.parquet"
    topic, pos = str(tmp_path / "topic"), str(tmp_path / "position")
    first = publisher.publish(spark, src, topic, pos, batch_size=50, batches_per_commit=3, max_commits=2)
    assert first.last_trip_id == 300
    assert publisher.current_position(spark, pos) == 300
    rest = publisher.publish(spark, src, topic, pos, batch_size=50, batches_per_commit=40)
    total = spark.read.parquet(src).count()
    assert rest.last_trip_id == total
    ids = [int(r[0]) for r in read_topic(spark, topic).select(F.col("key").cast("string")).collect()]
    assert sorted(ids) == list(range(1, total + 1))
    again = publisher.publish(spark, src, topic, pos)
    assert again.rows == 0 and again.commits == 0


def test_publish_progress_laws(spark, sf001):
    from fareway.plans import source

    rows = sorted(source.publish_progress(spark, sf001).collect(), key=lambda r: r["batch_no"])
    n = spark.read.parquet(f"{sf001}/trip_source.parquet").count()
    last = spark.read.parquet(f"{sf001}/publish_state.parquet").first()["last_trip_id"]
    assert rows[-1]["remaining"] == 0 and rows[-1]["total_sent"] == n - last
    assert all(r["rows"] == 50 for r in rows[:-1]) and 1 <= rows[-1]["rows"] <= 50
    assert rows[0]["first_trip_id"] == last + 1


def test_resumed_ingest_equals_uninterrupted(spark, odd):
    whole = streams.ingest_trips(spark, odd)
    resumed = streams.resume_ingest(spark, odd, stop_after=1)
    assert _key_rows(resumed, ["ingestion_time"]) == _key_rows(whole, ["ingestion_time"])


def _load_by_rule(spark, data_dir):
    """The relational table as the loader must leave it, built in one batch pass."""
    original = spark.read.parquet(f"{data_dir}/sql_trips.parquet")
    rows = messages.to_sql_rows(spark.read.parquet(f"{data_dir}/trip_messages.parquet"))
    w = Window.partitionBy("trip_id").orderBy("partition", "offset")
    first = rows.filter(F.col("trip_id").isNotNull()).withColumn("_n", F.row_number().over(w)).filter("_n = 1")
    new = first.join(original.select("trip_id"), "trip_id", "left_anti")
    return original.select(*SQL_COLUMNS).unionByName(new.select(*SQL_COLUMNS))


def test_sql_load_matches_rule_and_survives_replay(spark, odd):
    expected = _key_rows(_load_by_rule(spark, odd))
    loaded = streams.load_trips_sql(spark, odd)
    assert _key_rows(loaded) == expected
    resumed = streams.resume_sql_load(spark, odd, stop_after=1)
    assert _key_rows(resumed) == expected
    assert resumed.groupBy("trip_id").count().filter("count > 1").count() == 0


def test_end_to_end_equals_batch_chain(spark, odd):
    from fareway.operators import cleaning
    from fareway.operators.messages import to_raw_rows

    open_cols = ["kafka_timestamp", "kafka_offset", "ingestion_time", "processed_at"]
    streamed = streams.end_to_end_trips(spark, odd)
    published = streams.publish_trips(spark, odd).select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(0).alias("partition"),
        F.col("trip_id").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    batch = cleaning.clean_trips(cleaning.gate(to_raw_rows(published)))
    assert _key_rows(streamed, open_cols) == _key_rows(batch, open_cols)


@pytest.mark.parametrize("cores", [1, 8])
def test_segments_hold_rising_trip_ids(spark, sf0001, tmp_path, monkeypatch, cores):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    src, topic, pos = f"{sf0001}/trip_source.parquet", str(tmp_path / "topic"), str(tmp_path / "position")
    total = publisher.publish(spark, src, topic, pos, segment_rows=100).last_trip_id
    found = 0
    for path in (tmp_path / "topic").glob("*.parquet"):
        ids = [int(k) for k in pq.read_table(path, columns=["key"])["key"].to_pylist()]
        assert ids == list(range(ids[0], ids[0] + len(ids))) and len(ids) <= 100
        found += len(ids)
    assert found == total == spark.read.parquet(src).count()
    saved = sorted(r[0] for r in spark.read.parquet(pos).select("last_trip_id").collect())
    assert saved == [*range(50, total, 50), total]


def test_commits_take_whole_files_and_any_sender(spark, odd, tmp_path, monkeypatch):
    src, pos = str(tmp_path / "source"), str(tmp_path / "position")
    spark.read.parquet(f"{odd}/trip_source.parquet").repartition(4).write.parquet(src)
    ends = [base + rows for _, base, rows in publisher.file_table(spark, src)]
    monkeypatch.setattr(publisher, "ROWS_PER_TASK", 1)
    sent = []

    def deliver(messages):
        if len(sent) == 2:
            raise ConnectionError("made up for the test: the broker is gone")
        sent.append([int(r["key"]) for r in messages.collect()])

    with pytest.raises(ConnectionError):
        publisher.publish(spark, src, deliver, pos)
    assert [ids[-1] for ids in sent] == ends[:2] and publisher.current_position(spark, pos) == ends[1]
    rest = []
    publisher.publish(spark, src, lambda messages: rest.extend(int(r["key"]) for r in messages.collect()), pos)
    assert sent[0] + sent[1] + rest == list(range(1, ends[-1] + 1))


def test_numbering_without_broadcast_is_the_same(spark, odd, monkeypatch):
    monkeypatch.setattr(keying, "BLOCK_ROWS", 70)
    scan = spark.read.parquet(f"{odd}/trip_source.parquet")
    assert _key_rows(keying.number_rows(scan, max_broadcast=0)) == _key_rows(keying.number_rows(scan))
