"""Publish monthly files as they arrive in a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareway.plans.publisher import BatchTarget, publish
from fareway.schema import SOURCE_SCHEMA
from fareway.streaming.ingest import TRIGGER_INTERVAL, _with_trigger


def start_publishing(
    spark: SparkSession,
    source_dir: str,
    target: str | BatchTarget | Callable[[DataFrame], None],
    state_dir: str,
    trigger: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Watch a folder and publish what its new files hold.

    The stream only notices that files have come.  What is sent follows from the ledger of
    file numbers and the saved position, both kept below `state_dir` with the stream's
    checkpoint.  A run that stopped anywhere therefore goes on where its position stands,
    and a file noticed twice is published once.
    """

    def send(_: DataFrame, batch: int) -> None:
        publish(spark, source_dir, target, f"{state_dir}/position", ledger_path=f"{state_dir}/ledger")

    files = spark.readStream.schema(SOURCE_SCHEMA).parquet(source_dir)
    writer = files.writeStream.foreachBatch(send).option("checkpointLocation", f"{state_dir}/checkpoint")
    return _with_trigger(writer, trigger).start()
