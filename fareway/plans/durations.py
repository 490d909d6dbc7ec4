"""Expected trip durations, learned from cleaned trips.

Minutes grow with a power of the distance, so a straight line through the logarithms
of past trips gives a new trip's expected minutes.  Neither the dropoff time nor any
amount is used, as meters follow the clock: a recorded duration far from the
expected one hints at a faulty clock.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.codec import utc_instant
from fareway.functions.repairs import duration_minutes
from fareway.operators import cleaning, keying
from fareway.rules import DEFAULT_RULES, CleaningRules
from fareway.schema import DROPOFF_TEXT, PICKUP_TEXT
from fareway.sources.tables import read_table, table_path

SHORTEST_MINUTES = 1 / 60


@dataclass(frozen=True)
class Durations:
    """exp(`intercept`) times miles to the power of `slope`; `usual` without a plausible distance."""

    slope: float
    intercept: float
    usual: float


def plausible(miles: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Distances that a taxi drives; false for NULL and NaN."""
    return F.coalesce(miles.between(rules.quality_min_miles, rules.quality_max_miles), F.lit(False))


def learn_durations(cleaned: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Durations:
    """The line through all cleaned trips of a plausible distance, in one aggregate.

    Without trips, or with a single distance, the usual minutes hold for all.
    """
    miles, minutes = F.col("trip_distance"), F.col("trip_duration_minutes")
    x = F.when(plausible(miles, rules) & (minutes > 0), F.ln(miles))
    y = F.ln(F.when(minutes > 0, minutes))
    # Durations are whole seconds of at most a day, so the median's memory is bounded.
    found = cleaned.agg(F.regr_slope(y, x), F.regr_intercept(y, x), F.median(minutes)).first()
    usual = rules.default_minutes if found[2] is None else found[2]
    if found[0] is None:
        return Durations(0.0, math.log(usual), usual)
    return Durations(found[0], found[1], usual)


def expect_minutes(miles: Column, learned: Durations, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Expected minutes over `miles`: never NULL, above 0 and at most the longest valid trip."""
    line = F.exp(F.lit(learned.intercept) + F.lit(learned.slope) * F.ln(miles))
    minutes = F.when(plausible(miles, rules), line).otherwise(F.lit(learned.usual))
    return F.greatest(F.least(minutes, F.lit(float(rules.max_duration_minutes))), F.lit(SHORTEST_MINUTES))


def expected_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded and expected minutes of every trip of the next monthly file."""
    learned = learn_durations(cleaning.clean_trips(read_table(spark, data_dir, "landed_trips")))
    pickup, dropoff = utc_instant(F.col(PICKUP_TEXT)), utc_instant(F.col(DROPOFF_TEXT))
    return keying.number_source(spark, table_path(data_dir, "trip_source")).select(
        "trip_id",
        F.abs(duration_minutes(pickup, dropoff)).alias("recorded_minutes"),
        expect_minutes(F.col("trip_distance"), learned).alias("expected_minutes"),
    )
