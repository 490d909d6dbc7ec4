"""Shared helpers: numbered rows, materialised steps and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.session import work_dir


def numbered(docs: DataFrame) -> DataFrame:
    """`row` (unique per input row), `doc_id` and `text` (null: empty).

    Keys may repeat or be null, so operators tell rows apart by `row`.  Over
    the same files the numbers are the same on every evaluation.  Only these
    three columns go on, so no further input column can clash with a result.
    """
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Later steps read them from there, also after an executor is lost.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The whole rows of `docs` whose number is in `decisions.row`.

    `decisions` must come from `numbered(docs)` over the same files.
    """
    whole = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("kept_document"))
    return whole.join(decisions.select("row"), "row", "left_semi").select("kept_document.*")


def highest(df: DataFrame, step: Column, most: int) -> DataFrame:
    """The rows on the highest steps that together are at most `most`.

    `step` maps rows to a few thousand numbers at most.  Only their counts come to
    the driver, and no task gathers the candidates of all others.
    """
    left, lowest = most, None
    for found in sorted(df.groupBy(step.alias("step")).count().collect(), reverse=True):
        left -= found["count"]
        if left < 0:
            break
        lowest = found["step"]
    return df.where(step >= lowest) if lowest is not None else df.limit(0)


def often(uses: str) -> Column:
    """Steps for counts above 0, eight for each doubling."""
    return F.floor(F.log2(uses) * 8)


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch without its text, with further columns."""
    kept = {name: batch.column(name) for name in batch.schema.names if name != "text"}
    return pa.RecordBatch.from_pydict(kept | columns)


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of about `max_bytes` of text, so that
    what a task holds beside a batch is bounded by that or one long text."""
    for batch in batches:
        start, size = 0, 0
        lengths = pc.binary_length(batch.column("text")).to_pylist()
        for at, length in enumerate(lengths):
            if size and size + (length or 0) > max_bytes:
                yield batch.slice(start, at - start)
                start, size = at, 0
            size += length or 0
        if start < batch.num_rows:
            yield batch.slice(start)
