"""Queries over the raw trip table that the ingest stream lands.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.operators import cleaning, reports
from fareway.sources.tables import read_table

RAW_TABLE = "landed_trips"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(_raw(spark, data_dir))


def _rule_inputs(spark: SparkSession, data_dir: str, columns: int = len(cleaning.RULE_COLUMNS)) -> DataFrame:
    """The raw table for reports that depend on the rules alone: fewer columns to read and shuffle."""
    return cleaning.rule_inputs(_raw(spark, data_dir), columns)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, repaired, filtered and enriched trips (28 columns)."""
    return _cleaned(spark, data_dir)


def quality_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips and their billed total by quality flag."""
    return reports.quality_billing(_cleaned(spark, data_dir))


def quality_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quality_distribution(cleaning.clean_trips(_rule_inputs(spark, data_dir)))


def cleaned_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min, max of distance, fare and recomputed total."""
    return reports.describe_metrics(_cleaned(spark, data_dir))


def first_trips(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n lowest-numbered cleaned trips."""
    return reports.first_by_key(_cleaned(spark, data_dir), n)


def lookup_trip(spark: SparkSession, data_dir: str, trip_id: int | None = 430) -> DataFrame:
    """Every raw row of one trip."""
    return reports.lookup(_raw(spark, data_dir), trip_id)


def duplicate_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids found on more than one raw row, with their row count."""
    return reports.duplicate_keys(_raw(spark, data_dir))


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per trip id: the earliest delivered message."""
    return cleaning.dedupe_by_key(_raw(spark, data_dir))


def gate_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest gate re-applied to the raw table in batch."""
    return cleaning.gate(_raw(spark, data_dir))


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.trip_metrics(_rule_inputs(spark, data_dir, 3))


def recompute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.recompute_totals(_raw(spark, data_dir))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rule_violations(_rule_inputs(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(_rule_inputs(spark, data_dir))


def removal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _rule_inputs(spark, data_dir)
    return reports.removal_summary(raw, cleaning.clean_trips(raw))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.null_counts(_raw(spark, data_dir))


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return reports.non_null_counts(raw, "raw").unionByName(
        reports.non_null_counts(cleaning.clean_trips(raw), "cleaned")
    )


def timestamp_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.timestamp_null_check(_rule_inputs(spark, data_dir, 2))


def profile_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the raw table before cleaning, one row per metric."""
    return reports.profile(_raw(spark, data_dir))


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return reports.validation_checks(raw, cleaning.clean_trips(raw))
