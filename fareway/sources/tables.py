"""Parquet tables: reading with the stored schema, and spreading narrow ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.schema import POSITION_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a table with the schema stored in its footers (no inference)."""
    return spark.read.parquet(*paths)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_position(spark: SparkSession, path: str | None) -> DataFrame:
    """The publisher's saved position; an empty frame when there is none."""
    if path is None or not path_exists(spark, path):
        return spark.createDataFrame([], POSITION_SCHEMA)
    return spark.read.parquet(path).select("last_trip_id", "last_updated")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a narrowly split input over the cluster before costly per-row work.

    A table stored as a few large row groups is read by a few tasks; JSON
    encoding or decoding of its rows then runs on a few cores only.  When the
    input has fewer partitions than the cluster has cores, its rows are dealt
    round-robin over that many partitions; an input already split wider (any
    large table) is returned unchanged, with no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
