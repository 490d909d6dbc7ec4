"""Profiles, checks and summaries of the raw and cleaned trip tables.

Each report is one aggregate pass over its input (plus a grouped pass where a
per-key count is needed), reshaped into rows with `inline`, so a report never
triggers more than a couple of Spark jobs and never pulls table data to the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.operators.cleaning import dedupe_by_key, drop_wire_columns


def _rows(fields: Sequence[tuple[str, str]], values: Sequence[Sequence[Column]]) -> Column:
    """inline(array(struct(...))) turning one aggregate row into many rows."""
    return F.inline(
        F.array(*[F.struct(*[v.alias(name) for (name, _), v in zip(fields, row)]) for row in values])
    )


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column with its position and SQL type (NaN is not NULL)."""
    cols = df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"n{i}") for i, c in enumerate(cols)])
    types = [f.dataType.simpleString() for f in df.schema.fields]
    return agg.select(
        _rows(
            [("position", "int"), ("column", "string"), ("data_type", "string"), ("nulls", "bigint")],
            [
                [F.lit(i + 1).cast("int"), F.lit(c), F.lit(types[i]), F.col(f"n{i}")]
                for i, c in enumerate(cols)
            ],
        )
    )


def non_null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Non-NULL values per column (NaN counts as a value)."""
    cols = df.columns
    agg = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)])
    return agg.select(
        _rows(
            [("table_name", "string"), ("column", "string"), ("non_null", "bigint")],
            [[F.lit(table_name), F.lit(c), F.col(f"n{i}")] for i, c in enumerate(cols)],
        )
    )


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where each column is NULL or NaN, against the table's row count."""
    agg = df.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(c).isNull() | F.isnan(c)).cast("bigint").alias(f"m{i}") for i, c in enumerate(columns)],
    )
    return agg.select(
        _rows(
            [("column", "string"), ("missing", "bigint"), ("total", "bigint")],
            [[F.lit(c), F.col(f"m{i}"), F.col("total")] for i, c in enumerate(columns)],
        )
    )


def profile(df: DataFrame) -> DataFrame:
    """Row count, NULLs per column, zone ranges, distance and fare extremes.

    One row per metric with a DOUBLE value.  The non-positive counts count
    neither NULL nor NaN; one NaN makes a maximum NaN.
    """
    metrics: list[tuple[str, Column]] = [("rows", F.count(F.lit(1)))]
    metrics += [(f"null_{c}", F.count_if(F.col(c).isNull())) for c in df.columns]
    metrics += [
        ("min_pickup_loc", F.min("PULocationID")),
        ("max_pickup_loc", F.max("PULocationID")),
        ("min_dropoff_loc", F.min("DOLocationID")),
        ("max_dropoff_loc", F.max("DOLocationID")),
        ("min_dist", F.min("trip_distance")),
        ("max_dist", F.max("trip_distance")),
        ("dist_zero_or_negative", F.count_if(F.col("trip_distance") <= 0)),
        ("min_fare", F.min("fare_amount")),
        ("max_fare", F.max("fare_amount")),
        ("fare_zero_or_negative", F.count_if(F.col("fare_amount") <= 0)),
    ]
    agg = df.agg(*[c.cast("double").alias(f"m{i}") for i, (_, c) in enumerate(metrics)])
    return agg.select(
        _rows(
            [("metric", "string"), ("value", "double")],
            [[F.lit(name), F.col(f"m{i}")] for i, (name, _) in enumerate(metrics)],
        )
    )


def duplicate_keys(df: DataFrame, key: str = "trip_id") -> DataFrame:
    """Key values on more than one row, with how often (NULL keys form one group)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("counter"))
        .filter(F.col("counter") > 1)
    )


def lookup(df: DataFrame, key_value: int | None, key: str = "trip_id") -> DataFrame:
    """Every row of one key; the equality filter reaches the Parquet scan."""
    if key_value is None:
        return df.filter(F.lit(False))
    return df.filter(F.col(key) == F.lit(key_value).cast("bigint"))


def preview(df: DataFrame, cols: Sequence[str] | None = None, n: int = 5) -> DataFrame:
    """A few rows of all or chosen columns, in no set order; reads only what it needs."""
    return (df.select(*cols) if cols else df).limit(n)


def first_by_key(df: DataFrame, n: int = 20, key: str = "trip_id") -> DataFrame:
    """The n lowest keys; planned as a top-k, not a full sort."""
    return df.orderBy(F.col(key).asc()).limit(n)


def quality_distribution(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("is_high_quality").agg(F.count(F.lit(1)).alias("count"))


def quality_billing(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("is_high_quality").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("billed")
    )


def describe_metrics(df: DataFrame, columns: Sequence[str] = ("trip_distance", "fare_amount", "total_amount")) -> DataFrame:
    """count, mean, sample stddev, min and max per column, as numbers."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"c{i}"),
            F.avg(c).alias(f"a{i}"),
            F.stddev_samp(c).alias(f"s{i}"),
            F.min(c).cast("double").alias(f"lo{i}"),
            F.max(c).cast("double").alias(f"hi{i}"),
        ]
    return df.agg(*aggs).select(
        _rows(
            [("column", "string"), ("count", "bigint"), ("mean", "double"), ("stddev", "double"), ("min", "double"), ("max", "double")],
            [
                [F.lit(c), F.col(f"c{i}"), F.col(f"a{i}"), F.col(f"s{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")]
                for i, c in enumerate(columns)
            ],
        )
    )


def removal_summary(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Original, cleaned and removed rows and the removal percentage.

    The percentage is NULL when nothing survived (the cleaning job then reports
    that every row was filtered out) or the raw table is empty.
    """
    cleaned_rows = cleaned.select(F.count(F.lit(1))).scalar()
    out = raw.agg(F.count(F.lit(1)).alias("original_rows")).withColumn("cleaned_rows", cleaned_rows)
    out = out.withColumn("removed_rows", F.col("original_rows") - F.col("cleaned_rows"))
    pct = F.round(F.try_divide(F.col("removed_rows") * F.lit(100.0), F.col("original_rows")), 2)
    return out.withColumn(
        "removal_pct",
        F.when((F.col("cleaned_rows") == 0) | (F.col("original_rows") == 0), F.lit(None).cast("double")).otherwise(pct),
    )


def timestamp_null_check(raw: DataFrame) -> DataFrame:
    """Missing pickup and dropoff times before and after deduplication."""
    def one(df: DataFrame, stage: str) -> DataFrame:
        agg = df.agg(
            F.count_if(F.col("pickup_ts").isNull()).cast("bigint").alias("p"),
            F.count_if(F.col("dropoff_ts").isNull()).cast("bigint").alias("d"),
            F.coalesce(
                F.bool_or(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull()), F.lit(False)
            ).alias("both"),
        )
        fields = [("stage", "string"), ("column", "string"), ("nulls", "bigint"), ("has_both", "boolean")]
        return agg.select(
            _rows(
                fields,
                [
                    [F.lit(stage), F.lit("pickup_ts"), F.col("p"), F.col("both")],
                    [F.lit(stage), F.lit("dropoff_ts"), F.col("d"), F.col("both")],
                ],
            )
        )

    raw = drop_wire_columns(raw)
    return one(raw, "raw").unionByName(one(dedupe_by_key(raw), "deduplicated"))


def validation_checks(raw: DataFrame, cleaned: DataFrame, known_trip: int = 430) -> DataFrame:
    """The manual checks on the raw and cleaned tables, one row per check.

    Both tables are first reduced to one row per trip_id (row count, plus the
    cleaned rows missing a required value).  The two per-id tables are
    partitioned alike, so the full outer join on trip_id adds no shuffle, and
    one final aggregate yields every check: counts, highest ids, duplicate ids,
    cleaned ids absent from the raw table, missing values and the known trip.
    """
    required = ["trip_id", "pickup_ts", "dropoff_ts", "trip_distance", "fare_amount", "total_amount"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    raw_ids = raw.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_raw_n"))
    clean_ids = cleaned.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("_clean_n"), F.count_if(missing).cast("bigint").alias("_missing")
    )
    both = raw_ids.join(clean_ids, "trip_id", "full_outer")
    key = F.col("trip_id")
    in_raw, in_clean = F.col("_raw_n").isNotNull(), F.col("_clean_n").isNotNull()
    checks = [
        ("raw_rows", F.coalesce(F.sum("_raw_n"), F.lit(0))),
        ("raw_max_trip_id", F.max(F.when(in_raw, key))),
        ("raw_duplicate_ids", F.count_if(key.isNotNull() & (F.col("_raw_n") > 1))),
        ("cleaned_rows", F.coalesce(F.sum("_clean_n"), F.lit(0))),
        ("cleaned_max_trip_id", F.max(F.when(in_clean, key))),
        ("cleaned_duplicate_ids", F.count_if(key.isNotNull() & (F.col("_clean_n") > 1))),
        ("cleaned_ids_not_in_raw", F.count_if(key.isNotNull() & in_clean & ~in_raw)),
        ("cleaned_missing_required", F.coalesce(F.sum("_missing"), F.lit(0))),
        (f"trip_{known_trip}_rows", F.coalesce(F.sum(F.when(key == F.lit(known_trip), F.col("_clean_n"))), F.lit(0))),
    ]
    agg = both.agg(*[c.cast("bigint").alias(f"c{i}") for i, (_, c) in enumerate(checks)])
    return agg.select(
        _rows(
            [("check", "string"), ("value", "bigint")],
            [[F.lit(name), F.col(f"c{i}")] for i, (name, _) in enumerate(checks)],
        )
    )
