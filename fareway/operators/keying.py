"""Gap-free numbering of source rows by file position.

A trip's number is its 1-based position in the table read file by file in path
order, row by row.  `monotonically_increasing_id` leaves gaps and a global
`row_number` funnels every row through one task, so the number is built from
two parts instead:

* `_metadata.row_index`, the row's position inside its Parquet file, read by
  the scan itself;
* the file's base, the number of rows in all files that sort before it.

The per-file table (one row per input file) is the only thing ordered
globally.  It is joined back by broadcast while its size in bytes is within a
bound, otherwise by a shuffle on file and block of rows, so that no task gets a
whole file.  The numbering does not depend on how the files are split into tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Per-file tables up to this size are broadcast (about three million files).
MAX_BROADCAST_BYTES = 512 << 20
# Bytes of a per-file entry besides its path.
ENTRY_BYTES = 64
# Rows of a file that meet in one task when the table is too large to broadcast.
BLOCK_ROWS = 1_000_000


def file_offsets(scan: DataFrame) -> DataFrame:
    """One row per input file: path, row count and the count of rows before it."""
    per_file = (
        scan.select(F.col("_metadata.file_path").alias("_file"))
        .groupBy("_file")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    return per_file.withColumn("_base", F.coalesce(F.sum("_rows").over(before), F.lit(0)).cast("bigint"))


def with_file_base(
    scan: DataFrame, offsets: DataFrame, paths: Iterable[str], max_broadcast: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add `_base` (rows before the row's file) and `_row` (place in the file) to `scan`.

    `offsets` holds `_file`, `_base` and `_rows` for each of `paths`.
    """
    cols = scan.columns
    located = scan.select(
        *cols, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    if sum(len(path) + ENTRY_BYTES for path in paths) <= max_broadcast:
        joined = located.join(F.broadcast(offsets), "_file")
    else:
        last_block = F.floor((F.col("_rows") - 1) / BLOCK_ROWS)
        blocks = offsets.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), last_block)))
        located = located.withColumn("_block", F.floor(F.col("_row") / BLOCK_ROWS))
        joined = located.join(blocks.hint("shuffle_hash"), ["_file", "_block"])
    return joined.select(*cols, "_base", "_row")


def number_rows(
    scan: DataFrame, name: str = "trip_id", start: int = 1, max_broadcast: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """`scan` (a Parquet read) with `name` = file position + `start`, placed first."""
    placed = with_file_base(scan, file_offsets(scan), scan.inputFiles(), max_broadcast)
    return placed.select((F.col("_base") + F.col("_row") + F.lit(start)).cast("bigint").alias(name), *scan.columns)


def number_source(spark: SparkSession, path: str, name: str = "trip_id") -> DataFrame:
    return number_rows(spark.read.parquet(path), name)
