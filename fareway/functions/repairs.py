"""Row-level repairs, derived metrics and rule predicates of the trip cleaner.

Each function returns a Column.  NaN follows Spark's ordering (it ranks above
every number), so NaN passes `> 0` tests and fails upper caps, and it survives
`abs` and `coalesce`.  Division uses `try_divide` so that a zero duration never
raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareway.rules import DEFAULT_RULES, CleaningRules


def holds(predicate: Column) -> Column:
    """A rule predicate where NULL counts as failing, as a filter treats it."""
    return F.coalesce(predicate, F.lit(False))


def repair_passengers(c: Column) -> Column:
    """Negative counts become positive, zero becomes one, NULL stays NULL."""
    return F.when(c < 0, F.abs(c)).when(c == 0, F.lit(1.0)).otherwise(c)


def ordered_times(pickup: Column, dropoff: Column) -> tuple[Column, Column]:
    """Swap the two times when dropoff is earlier; keep both if either is NULL."""
    swapped = dropoff < pickup
    return (
        F.when(swapped, dropoff).otherwise(pickup),
        F.when(swapped, pickup).otherwise(dropoff),
    )


def duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Difference of whole epoch seconds (fractions dropped) over 60."""
    return (F.unix_seconds(dropoff) - F.unix_seconds(pickup)) / F.lit(60.0)


def speed_mph(distance: Column, minutes: Column) -> Column:
    """Average speed: distance over minutes, times 60; NULL for a zero duration."""
    return F.try_divide(distance, minutes) * F.lit(60.0)


def repaired_charge(c: Column) -> Column:
    """A charge made non-negative, with NULL read as 0."""
    return F.coalesce(F.abs(c), F.lit(0.0))


def recomputed_total(fare: Column, parts: list[Column]) -> Column:
    """Fare plus every part, a NULL part counting as 0, summed left to right."""
    total = fare
    for p in parts:
        total = total + F.coalesce(p, F.lit(0.0))
    return total


def high_quality(distance: Column, fare: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Plausible distance and a real fare; never NULL."""
    return holds(
        (distance >= F.lit(rules.quality_min_miles))
        & (distance <= F.lit(rules.quality_max_miles))
        & (fare >= F.lit(rules.quality_min_fare))
    )


def zone_valid(zone: Column, lo: int, hi: int) -> Column:
    return (zone >= F.lit(lo)) & (zone <= F.lit(hi))


def gate_predicate() -> Column:
    """The ingest gate: an id, both parsed times, positive distance and fare."""
    return holds(
        F.col("trip_id").isNotNull()
        & F.col("pickup_ts").isNotNull()
        & F.col("dropoff_ts").isNotNull()
        & (F.col("trip_distance") > 0)
        & (F.col("fare_amount") > 0)
    )
