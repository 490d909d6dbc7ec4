"""Thresholds of the ingest gate and the cleaning rules, in one frozen object.

The defaults are the values the trip pipeline has always used.  Every filter,
the per-rule funnel and the violation report read the same object, so a change
of threshold changes all three together.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CleaningRules:
    # Speed and duration caps, applied only when the trips carry real times.
    max_speed_mph: float = 150.0
    max_duration_minutes: float = 1440.0
    # Kept zone range (inclusive).  Zones 264 and 265 mean "unknown" and stay.
    zone_lo: int = 1
    zone_hi: int = 999
    # Range that the violation report treats as a valid taxi zone.
    report_zone_lo: int = 1
    report_zone_hi: int = 263
    # Used instead of real metrics when no deduplicated trip has both times.
    default_minutes: float = 10.0
    default_mph: float = 15.0
    # High-quality flag bounds.
    quality_min_miles: float = 0.1
    quality_max_miles: float = 200.0
    quality_min_fare: float = 0.01
    # Charges made non-negative with NULL read as 0 before the total is summed.
    repaired_charges: tuple[str, ...] = field(
        default=(
            "extra",
            "mta_tax",
            "tip_amount",
            "tolls_amount",
            "improvement_surcharge",
            "Airport_fee",
        )
    )
    # Parts of the recomputed total, in summation order after the fare.  The
    # congestion surcharge enters signed and is only repaired afterwards; the
    # CBD fee is never repaired.
    total_parts: tuple[str, ...] = field(
        default=(
            "extra",
            "mta_tax",
            "tip_amount",
            "tolls_amount",
            "improvement_surcharge",
            "congestion_surcharge",
            "Airport_fee",
            "cbd_congestion_fee",
        )
    )


DEFAULT_RULES = CleaningRules()
