"""The resumable publisher: numbered source trips into the topic.

A ledger keeps each source file's first trip number and row count from the moment the
file is first seen.  Files seen later get the numbers behind all others, also an older
month whose path sorts first, so a published trip never changes its number.

Trips are published in trip_id order: each task of a write gets a range of trip
numbers and sends it in rising order.  A commit is one Spark write, by default
of whole source files, so that each file is read once.

* Into a topic folder, a commit arrives as a whole or not at all; the position log then
  gets an entry for every batch of `batch_size` trips.
* `BatchTarget` delivers from the tasks, batch by batch, and logs each as it is
  confirmed.  A run that stopped inside a commit goes on behind the last batch up to which
  all were confirmed.

So a stopped run may send trips again (delivery is at least once) but never skips one.

The saved position is an append-only log of (last_trip_id, last_updated)
rows; the position is its highest last_trip_id.  Appending never destroys the
previous position, so a crash while saving leaves the old one readable.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.operators.keying import file_offsets, with_file_base
from fareway.operators.publishing import encode_messages
from fareway.schema import POSITION_SCHEMA, SOURCE_SCHEMA
from fareway.sources.tables import path_exists, read_position
from fareway.sources.topic import PARTITIONS, SEGMENT_ROWS, TOPIC, next_offset, write_messages

# Most trips that one task encodes and sends; a commit gives every core as many.
ROWS_PER_TASK = 1_000_000
# Entries of the position log in one file.
POSITIONS_PER_FILE = 1_000_000
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
LOG_SCHEMA = "first_trip_id long, last_trip_id long, last_updated string"
LEDGER_SCHEMA = "file string, base long, rows long"


@dataclass(frozen=True)
class PublishResult:
    first_trip_id: int | None
    last_trip_id: int
    commits: int
    rows: int


@dataclass(frozen=True)
class BatchTarget:
    """A target reached from the tasks.

    `deliver` gets a batch of (key, value) texts and returns once it is confirmed, such as
    a producer's send and flush.  `log_path` is the folder for what was confirmed when.
    """

    deliver: Callable[[list[tuple[str, str]]], None]
    log_path: str

    def send(self, messages: DataFrame, batch_size: int) -> None:
        """Deliver messages that lie in trip order within each task."""
        deliver = self.deliver

        def each_batch(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for frame in frames for row in zip(*(frame.column(c).to_pylist() for c in ("trip_id", "key", "value"))))
            for batch in iter(lambda: list(islice(rows, batch_size)), []):
                deliver([(key, value) for _, key, value in batch])
                now = _dt.datetime.now().strftime(TIME_FORMAT)
                confirmed = {"first_trip_id": [batch[0][0]], "last_trip_id": [batch[-1][0]], "last_updated": [now]}
                yield pa.RecordBatch.from_pydict(confirmed)

        # With this setting each task's log stays when a later task ends the run.
        log = messages.mapInArrow(each_batch, LOG_SCHEMA).write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        log.mode("append").parquet(self.log_path)

    def confirmed(self, spark: SparkSession, position: int) -> DataFrame:
        """Logged batches behind `position` as far as no trip is missing, as positions."""
        if not path_exists(spark, self.log_path):
            return spark.createDataFrame([], POSITION_SCHEMA)
        log = spark.read.schema(LOG_SCHEMA).parquet(self.log_path).filter(F.col("last_trip_id") > position)
        # Only the batches of one commit lie behind the position.
        order = Window.orderBy("first_trip_id", "last_trip_id")
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        reached = F.coalesce(F.max("last_trip_id").over(before), F.lit(position))
        gap = F.col("first_trip_id") > F.col("reached") + 1
        gaps = F.sum(gap.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
        return log.withColumn("reached", reached).withColumn("gaps", gaps).filter("gaps = 0").select("last_trip_id", "last_updated")


def file_table(spark: SparkSession, source_path: str, ledger_path: str | None = None) -> list[tuple[str, int, int]]:
    """(file, base, rows) of every source file, by number.  One row per file.

    Without a ledger, files are numbered in path order.  With one, files that it lacks
    are numbered behind all others, in path order, and added to it.
    """
    known: list[tuple[str, int, int]] = []
    if ledger_path and path_exists(spark, ledger_path):
        known = sorted(map(tuple, spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).collect()), key=itemgetter(1, 2))
    numbered, end = {file for file, _, _ in known}, sum(rows for _, _, rows in known)
    added = []
    for r in file_offsets(spark.read.parquet(source_path)).orderBy("_file").collect():
        if r["_file"] not in numbered:
            added.append((r["_file"], end, int(r["_rows"])))
            end += int(r["_rows"])
    if ledger_path and added:
        spark.createDataFrame(added, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger_path)
    return known + added


def current_position(spark: SparkSession, position_path: str | None) -> int:
    top = read_position(spark, position_path).agg(F.max("last_trip_id")).first()[0]
    return 0 if top is None else int(top)


def save_positions(
    spark: SparkSession, position_path: str, lo: int, hi: int, batch_size: int, now: _dt.datetime | None = None
) -> None:
    """Log the last trip of every batch delivered between trips lo+1 and hi."""
    stamp = (now or _dt.datetime.now()).strftime(TIME_FORMAT)
    batches = -(-(hi - lo) // batch_size)
    last = F.least(F.lit(lo) + (F.col("id") + 1) * batch_size, F.lit(hi)).cast("bigint")
    spark.range(0, batches, 1, -(-batches // POSITIONS_PER_FILE)).select(
        last.alias("last_trip_id"), F.lit(stamp).alias("last_updated")
    ).write.mode("append").parquet(position_path)


def latest_position(spark: SparkSession, position_path: str) -> DataFrame:
    """The saved position as one row (the entry with the highest last_trip_id)."""
    return read_position(spark, position_path).orderBy(F.col("last_trip_id").desc(), F.col("last_updated").desc()).limit(1)


def numbered_range(spark: SparkSession, offsets: list[tuple[str, int, int]], lo: int, hi: int) -> DataFrame:
    """Source rows numbered lo+1..hi, reading only the files that hold them."""
    files = [(f, b, n) for f, b, n in offsets if b < hi and b + n > lo]
    paths = [f for f, _, _ in files]
    scan = spark.read.schema(SOURCE_SCHEMA).parquet(*paths)  # columns that an older file lacks are NULL
    bases = spark.createDataFrame(files, "_file string, _base bigint, _rows bigint")
    numbered = with_file_base(scan, bases, paths).select(
        (F.col("_base") + F.col("_row") + F.lit(1)).cast("bigint").alias("trip_id"), *scan.columns
    )
    return numbered.filter((F.col("trip_id") > F.lit(lo)) & (F.col("trip_id") <= F.lit(hi)))


def in_trip_order(numbered: DataFrame, lo: int, hi: int, rows_per_task: int) -> DataFrame:
    """Trips lo+1..hi dealt to tasks by range of trip_id, rising within each task.

    The numbers have no gaps, so equal ranges are equal shares and need no sampling.
    """
    share = F.floor((F.col("trip_id") - F.lit(lo + 1)) / F.lit(rows_per_task)).cast("int")
    return numbered.repartitionById(-(-(hi - lo) // rows_per_task), share).sortWithinPartitions("trip_id")


def commit_ends(offsets: list[tuple[str, int, int]], lo: int, least_rows: int) -> Iterator[int]:
    """Last trip of each commit past `lo`: whole files, at least `least_rows` trips if there are as many."""
    total = sum(n for _, _, n in offsets)
    for _, base, rows in offsets:
        end = base + rows
        if end > lo and (end - lo >= least_rows or end == total):
            yield end
            lo = end


def publish(
    spark: SparkSession,
    source_path: str,
    target: str | BatchTarget | Callable[[DataFrame], None],
    position_path: str,
    batch_size: int = 50,
    batches_per_commit: int | None = None,
    max_commits: int | None = None,
    topic: str = TOPIC,
    partitions: int = PARTITIONS,
    segment_rows: int = SEGMENT_ROWS,
    ledger_path: str | None = None,
) -> PublishResult:
    """Publish every source trip past the saved position; stop when none remain.

    `target` is the folder of an offline topic, a `BatchTarget`, or a function that
    delivers a frame of messages and returns once they are confirmed, such as
    `partial(write_kafka, servers="...")`.  `ledger_path` keeps the files' numbers from one
    run to the next; it is needed where files arrive over time, and may then serve
    several source folders in turn.  `batches_per_commit` confirms after so
    many batches instead of after whole files, at the price of reading a file
    once for each commit in it.  `max_commits` stops the run early, as an
    interrupted publisher would.
    """
    offsets = file_table(spark, source_path, ledger_path)
    total = sum(n for _, _, n in offsets)
    start = current_position(spark, position_path)
    batched = isinstance(target, BatchTarget)
    if batched:
        target.confirmed(spark, start).write.mode("append").parquet(position_path)
        start = current_position(spark, position_path)
    cores = spark.sparkContext.defaultParallelism
    if batches_per_commit is None:
        ends = commit_ends(offsets, start, cores * ROWS_PER_TASK)
    else:
        step = batch_size * batches_per_commit
        ends = (min(lo + step, total) for lo in range(start, total, step))
    if isinstance(target, str):
        base = next_offset(spark, target)

        def send(messages: DataFrame) -> None:
            write_messages(spark, messages, target, topic, partitions, segment_rows, base)

    elif batched:
        send = partial(target.send, batch_size=batch_size)
    else:
        send = target
    lo, commits = start, 0
    for hi in islice(ends, max_commits):
        # Whole segments for each task, at most ROWS_PER_TASK rows.
        segments = -(-(hi - lo) // (cores * segment_rows))
        rows_per_task = min(segments * segment_rows, max(ROWS_PER_TASK, segment_rows))
        messages = encode_messages(in_trip_order(numbered_range(spark, offsets, lo, hi), lo, hi, rows_per_task))
        send(messages)
        if batched:
            target.confirmed(spark, lo).write.mode("append").parquet(position_path)
        else:
            save_positions(spark, position_path, lo, hi, batch_size)
        commits += 1
        lo = hi
    return PublishResult(start + 1 if commits else None, lo, commits, lo - start)
