"""Compaction of the raw table into one folder per pickup day.

A stream leaves a small file for each micro-batch.  Jobs over a few days would
open all of them; in the compacted table Spark lists only the days asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.plans.raw_trips import RAW_TABLE
from fareway.session import fresh_dir
from fareway.sources.tables import read_table

DAY = "pickup_date"


def compact(rows: DataFrame, out_path: str) -> DataFrame:
    """Write `rows` to the new table `out_path` by UTC pickup day; the table read back.

    Rows are kept as they are, and rows without a pickup time have no day.  The
    rebalancing shuffle gathers a day's rows in one task, and so one file, until they
    exceed Spark's advisory partition size; a busy day is split into several.  Each file
    gets a Bloom filter of its trip ids, by which a look-up passes over most files whose
    range of ids holds the one it wants.
    """
    epoch_day = F.floor(F.unix_seconds("pickup_ts") / F.lit(86_400)).cast("int")
    kept = [c for c in rows.columns if c != DAY]
    dated = rows.select(*kept, F.date_from_unix_date(epoch_day).alias(DAY))
    writer = dated.hint("rebalance", DAY).write.partitionBy(DAY)
    writer.option("parquet.bloom.filter.enabled#trip_id", "true").parquet(out_path)
    schema = T.StructType([*[rows.schema[c] for c in kept], T.StructField(DAY, T.DateType())])
    return rows.sparkSession.read.schema(schema).parquet(out_path)


def compact_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table compacted into a table of its own; the stream's stays untouched."""
    return compact(read_table(spark, data_dir, RAW_TABLE), f"{fresh_dir(spark, 'compact')}/trips")
