"""Files that arrive over time, and delivery from the tasks batch by batch."""

import json
import os

import pytest
from pyspark.sql import functions as F

from fareway.functions.codec import missing_as_null, utc_instant
from fareway.operators import keying
from fareway.plans import publisher, streams
from fareway.plans.publisher import BatchTarget, current_position, file_table, publish
from fareway.schema import DROPOFF_TEXT, PICKUP_TEXT
from fareway.streaming.file_publisher import start_publishing


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_older_month_goes_on_behind_the_newer_one(spark, odd):
    got = streams.publish_files(spark, odd)
    newer, older = (keying.number_source(spark, f"{odd}/{name}.parquet") for name in ("trip_source", "trip_archive"))
    older = older.withColumn("trip_id", F.col("trip_id") + newer.count())
    both = newer.unionByName(older, allowMissingColumns=True)
    both = both.withColumns({c: missing_as_null(F.col(c)) for c, kind in both.dtypes if kind == "double"})
    both = both.withColumns({"pickup_ts": utc_instant(F.col(PICKUP_TEXT)), "dropoff_ts": utc_instant(F.col(DROPOFF_TEXT)), "key": F.col("trip_id").cast("string")})
    expected = both.withColumn("payment_type", F.col("payment_type").cast("int")).select(*got.columns)
    assert got.columns[:3] == ["key", "trip_id", "VendorID"] and rows_of(got) == rows_of(expected)


def test_late_file_changes_no_number(spark, odd, tmp_path):
    source, ledger = tmp_path / "source", str(tmp_path / "ledger")
    rows = spark.read.parquet(f"{odd}/trip_source.parquet")
    rows.limit(70).coalesce(1).write.parquet(str(source / "month=03"))
    before = file_table(spark, str(source), ledger)
    rows.limit(30).coalesce(1).write.parquet(str(source / "month=01"))
    after = file_table(spark, str(source), ledger)
    assert after[0] == before[0] and [row[1:] for row in after] == [(0, 70), (70, 30)]
    assert file_table(spark, str(source), ledger) == after


@pytest.fixture
def receiver(tmp_path):
    """A made-up receiver that keeps each batch in a file, and is gone while the file `down` names its first trip."""
    folder = tmp_path / "received"
    folder.mkdir()

    def deliver(batch):
        first = batch[0][0]
        down = folder / "down"
        if down.exists() and int(down.read_text()) == int(first):
            raise ConnectionError("made up for the test: the receiver is gone")
        with open(folder / f"{first}-{os.getpid()}-{len(os.listdir(folder))}.json", "w") as out:
            json.dump(batch, out)

    return folder, deliver


def test_stopped_run_goes_on_behind_the_last_confirmed_batch(spark, odd, tmp_path, monkeypatch, receiver):
    folder, deliver = receiver
    monkeypatch.setattr(publisher, "ROWS_PER_TASK", 100)
    source, position = f"{odd}/trip_source.parquet", str(tmp_path / "position")
    total = spark.read.parquet(source).count()
    target = BatchTarget(deliver, str(tmp_path / "log"))
    (folder / "down").write_text("451")
    with pytest.raises(Exception, match="receiver is gone"):
        publish(spark, source, target, position, segment_rows=100)
    saved = target.confirmed(spark, 0).agg(F.max("last_trip_id")).first()[0] or 0
    assert saved <= 450 and saved % 50 == 0
    (folder / "down").unlink()
    assert publish(spark, source, target, position, segment_rows=100).first_trip_id == saved + 1
    batches = [json.loads(path.read_text()) for path in folder.glob("*.json")]
    assert {int(key) for batch in batches for key, _ in batch} == set(range(1, total + 1))
    assert all(len(batch) <= 50 and json.loads(value)["trip_id"] == int(key) for batch in batches for key, value in batch)
    assert current_position(spark, position) == total
    log = spark.read.parquet(position).select("last_trip_id").distinct().collect()
    assert {r[0] for r in log} == {*range(50, total, 50), total}
    assert publish(spark, source, target, position).rows == 0


def test_watched_folder_is_published_as_files_arrive(spark, odd, tmp_path):
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    rows = spark.read.parquet(f"{odd}/trip_source.parquet")
    sent = []

    def deliver(messages):
        if len(sent) == 1:
            sent.append([])
            raise ConnectionError("made up for the test: the broker is gone")
        sent.append([int(r["key"]) for r in messages.collect()])

    def run():
        start_publishing(spark, source, deliver, state, "available-now").awaitTermination()

    rows.limit(60).coalesce(1).write.parquet(source)
    run()
    rows.limit(25).coalesce(1).write.mode("append").parquet(source)
    with pytest.raises(Exception, match="broker is gone"):
        run()
    run()
    run()
    assert sent == [[*range(1, 61)], [], [*range(61, 86)]]
