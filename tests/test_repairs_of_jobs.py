"""Times in zones that skip an hour, replays, timeouts and rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareway.functions.codec import format_wire_time, parse_wire_time
from fareway.plans.cleaning_job import CleaningReport


def test_skipped_hour_keeps_its_digits(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 02:30:00' AS a, TIMESTAMP_NTZ'2026-03-08 02:30:00.5' AS b")
        assert times.select(format_wire_time(F.col("a")), format_wire_time(F.col("b"))).first()[:] == (
            "2026-03-08 02:30:00",
            "2026-03-08 02:30:00.500000",
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_times_take_up_to_nine_fraction_digits(spark):
    texts = [("2026-02-01 10:00:00.123456789",), ("2026-02-01 10:00:00.5",), ("2026-02-01 10:00:00",), ("NaT",)]
    found = spark.createDataFrame(texts, "v string").select(parse_wire_time(F.col("v")).cast("string")).collect()
    assert [r[0] for r in found] == ["2026-02-01 10:00:00.123456", "2026-02-01 10:00:00.5", "2026-02-01 10:00:00", None]


def test_removal_percentage_rounds_half_up():
    report = CleaningReport(funnel=[], original_rows=800, cleaned_rows=799, written=True)
    assert report.removal_pct == 0.13
