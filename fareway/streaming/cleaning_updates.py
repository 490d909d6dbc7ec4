"""Keep the cleaned table up to date while the raw table grows.

The raw table is read as a stream of files, so every update sees only the files landed
since the last one.  Their rows are merged into the blocks of trip numbers that they
touch; all other blocks are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareway.plans.cleaning_job import bring_in
from fareway.rules import DEFAULT_RULES, CleaningRules
from fareway.schema import RAW_SCHEMA
from fareway.sources.versions import Replaced, latest
from fareway.streaming.ingest import TRIGGER_INTERVAL, _with_trigger


def start_updates(
    spark: SparkSession,
    raw_dir: str,
    cleaned_path: str,
    checkpoint: str,
    files_per_update: int | None = None,
    trigger: str | None = TRIGGER_INTERVAL,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start bringing newly landed rows into the cleaned table, which need not exist yet.

    The table's version names the last update in it.  If the stream stopped between
    writing the table and noting its own progress, it offers that update again,
    and it is passed over.
    """

    replaced = Replaced()

    def update(rows: DataFrame, batch: int) -> None:
        version = latest(spark, cleaned_path)
        if version.facts.get("stream") == checkpoint and version.facts["batch"] >= batch:
            return
        bring_in(rows, cleaned_path, version, rules, facts={"stream": checkpoint, "batch": batch})
        replaced.note(spark, version, latest(spark, cleaned_path))

    landed = spark.readStream.schema(RAW_SCHEMA)
    if files_per_update:
        landed = landed.option("maxFilesPerTrigger", files_per_update)
    writer = landed.parquet(raw_dir).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()
