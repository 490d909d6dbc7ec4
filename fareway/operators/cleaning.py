"""Deduplicate, repair, filter and enrich raw trips.

The cleaner is written as one evaluation pass: after deduplication every
repair, derived metric and rule outcome is computed as a column, and the
cleaned table keeps the rows that pass every rule.  Because each rule is a
row-level predicate on repaired values, the sequential filter chain equals the
conjunction of the rules, and the per-rule funnel and violation counts come
from the same columns in a single aggregate.

Two rules depend on the whole table:

* the time rules apply only when some deduplicated trip carries both times;
* the payment rule applies only when some trip that survived the zone rule has
  a payment type.

Both come from one aggregate over the deduplicated rows (`rule_counts`),
used as a single scalar subquery, so the plan stays lazy and needs no cross
join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions import repairs as R
from fareway.rules import DEFAULT_RULES, CleaningRules
from fareway.schema import CLEANED_COLUMNS, TIME_TEXT_COLUMNS

DEDUPE_ORDER = ("kafka_timestamp", "kafka_offset", "ingestion_time")
# What the rules look at.  These break ties first, so a report that needs only the
# first of them gets the same values without reading any other column.
RULE_COLUMNS = (
    "pickup_ts",
    "dropoff_ts",
    "trip_distance",
    "fare_amount",
    "PULocationID",
    "DOLocationID",
    "payment_type",
)

# Funnel stages in rule order: (step, stage name).
FUNNEL_STAGES = [
    (1, "input"),
    (2, "key_not_null"),
    (3, "deduplicated"),
    (4, "duration_positive"),
    (5, "distance_positive"),
    (6, "fare_positive"),
    (7, "speed_max"),
    (8, "duration_max"),
    (9, "zones_valid"),
    (10, "payment_present"),
]

# Stages of the rules that look at one row alone.
_ROW_RULES = [stage for _, stage in FUNNEL_STAGES[3:-1]]
# Whether the time rules apply, by the ending of the columns counted for that case.
_OUTCOMES = {"_timed": True, "_untimed": False}

# Rule outcome columns added by evaluate_rules, in rule order.
_RULE_FLAGS = [
    "_ok_duration",
    "_ok_distance",
    "_ok_fare",
    "_ok_speed",
    "_ok_max_duration",
    "_ok_zones",
    "_ok_payment",
]


def drop_wire_columns(df: DataFrame) -> DataFrame:
    """Drop the two wire time texts if the table still carries them."""
    if TIME_TEXT_COLUMNS[0] in df.columns:
        return df.drop(*TIME_TEXT_COLUMNS)
    return df


def require_key(df: DataFrame, key: str = "trip_id") -> DataFrame:
    return df.filter(F.col(key).isNotNull())


def rule_inputs(raw: DataFrame, columns: int = len(RULE_COLUMNS)) -> DataFrame:
    """`raw` with only its key, its order and the first `columns` columns of the rules."""
    return raw.select(*[c for c in ("trip_id", *DEDUPE_ORDER, *RULE_COLUMNS[:columns]) if c in raw.columns])


def dedupe_by_key(df: DataFrame, key: str = "trip_id", order: Sequence[str] = DEDUPE_ORDER) -> DataFrame:
    """One row per non-NULL key: the lowest by `order` (NULLs first).

    Rows that tie on `order` are told apart by the columns of the rules, then by the
    others in table order, so the survivor never depends on how the input was split.
    `row_number() = 1` lets Spark insert a per-partition group limit ahead of
    the shuffle, so a key repeated millions of times sends at most one row per
    map task across the network.
    """
    ties = [c for c in RULE_COLUMNS if c in df.columns]
    ties += [c for c in df.columns if c != key and c not in order and c not in ties]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in [*order, *ties]])
    return (
        require_key(df, key)
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def _derived(t: Column, present: set[str], rules: CleaningRules) -> dict[str, Column]:
    """Repaired and derived values of a deduplicated row, as expressions of its
    stored columns and of `t`, whether the time rules apply to the table."""
    pickup, dropoff = R.ordered_times(F.col("pickup_ts"), F.col("dropoff_ts"))
    pickup = F.when(t, pickup).otherwise(F.col("pickup_ts"))
    dropoff = F.when(t, dropoff).otherwise(F.col("dropoff_ts"))
    minutes = F.when(t, R.duration_minutes(pickup, dropoff)).otherwise(F.lit(rules.default_minutes))
    fare = F.abs(F.col("fare_amount"))
    charges = {c: R.repaired_charge(F.col(c)) for c in rules.repaired_charges if c in present}
    # An absent part counts as 0; the congestion surcharge is summed signed.
    parts = [charges.get(c, F.col(c)) for c in rules.total_parts if c in present]
    out = {
        "pickup_ts": pickup,
        "dropoff_ts": dropoff,
        "trip_duration_minutes": minutes,
        "fare_amount": fare,
        **charges,
        "total_amount": R.recomputed_total(fare, parts),
        "avg_speed_mph": F.when(t, R.speed_mph(F.col("trip_distance"), minutes)).otherwise(
            F.lit(rules.default_mph)
        ),
    }
    if "passenger_count" in present:
        out["passenger_count"] = R.repair_passengers(F.col("passenger_count"))
    if "congestion_surcharge" in present:
        out["congestion_surcharge"] = R.repaired_charge(F.col("congestion_surcharge"))
    return out


def _row_flags(t: Column, v: dict[str, Column], rules: CleaningRules) -> dict[str, Column]:
    """Outcome of every row-level rule, given the derived values `v`."""
    dur = v["trip_duration_minutes"]
    return {
        "_ok_duration": ~t | R.holds(dur > 0),
        "_ok_distance": R.holds(F.col("trip_distance") > 0),
        "_ok_fare": R.holds(v["fare_amount"] > 0),
        "_ok_speed": ~t | R.holds(v["avg_speed_mph"] <= F.lit(rules.max_speed_mph)),
        "_ok_max_duration": ~t | R.holds(dur <= F.lit(rules.max_duration_minutes)),
        "_ok_zones": R.holds(
            R.zone_valid(F.col("PULocationID"), rules.zone_lo, rules.zone_hi)
            & R.zone_valid(F.col("DOLocationID"), rules.zone_lo, rules.zone_hi)
        ),
    }


def rule_totals(deduped: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One row of counts over deduplicated rows, from which `settle_rules` tells what holds.

    What passes depends on whether any row has both times, so both outcomes are counted
    in the same pass.  The counts of two sets of trips add up to those of both.
    """
    present = set(deduped.columns)
    paid = F.col("payment_type").isNotNull() if "payment_type" in present else F.lit(False)
    checks = {"_both": F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull(), "_paid": paid}
    for suffix, t in _OUTCOMES.items():
        derived = _derived(F.lit(t), present, rules)
        flags = _row_flags(F.lit(t), derived, rules).values()
        checks |= {stage + suffix: flag for stage, flag in zip(_ROW_RULES, flags, strict=True)}
        checks["_fine" + suffix] = R.high_quality(F.col("trip_distance"), derived["fare_amount"], rules)

    counts = {"deduplicated": F.count(F.lit(1)), "_both": _count_if(F.col("_both"))}
    for suffix in _OUTCOMES:
        for n, stage in enumerate(_ROW_RULES, 1):
            counts[stage + suffix] = _count_if(_all([s + suffix for s in _ROW_RULES[:n]]))
        passed = _all([s + suffix for s in _ROW_RULES])
        counts["_paid" + suffix] = _count_if(passed & F.col("_paid"))
        counts["_fine" + suffix] = _count_if(passed & F.col("_fine" + suffix))
        counts["_paid_fine" + suffix] = _count_if(passed & F.col("_paid") & F.col("_fine" + suffix))
    return deduped.select(*[c.alias(name) for name, c in checks.items()]).agg(
        *[c.alias(name) for name, c in counts.items()]
    )


def settle_rules(totals: DataFrame) -> DataFrame:
    """One row: the two whole-table conditions and the rows left after every stage.

    `time_rules`: some deduplicated row has both times.  `payment_rule`: some row
    passing every earlier rule has a payment type.  The columns named like the
    funnel stages, and `high_quality`, count rows.
    """

    def kept(name: str) -> Column:
        return F.when(F.col("_both") > 0, F.col(name + "_timed")).otherwise(F.col(name + "_untimed"))

    any_paid = kept("_paid") > 0
    return totals.select(
        (F.col("_both") > 0).alias("time_rules"),
        any_paid.alias("payment_rule"),
        "deduplicated",
        *[kept(stage).alias(stage) for stage in _ROW_RULES],
        F.when(any_paid, kept("_paid")).otherwise(kept(_ROW_RULES[-1])).alias(FUNNEL_STAGES[-1][1]),
        F.when(any_paid, kept("_paid_fine")).otherwise(kept("_fine")).alias("high_quality"),
    )


def rule_counts(deduped: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The conditions and counts of `settle_rules` for `deduped`, which is read once."""
    return settle_rules(rule_totals(deduped, rules))


def evaluate_rules(
    deduped: DataFrame, rules: CleaningRules = DEFAULT_RULES, conditions: tuple[Column, Column] | None = None
) -> DataFrame:
    """Apply every repair and derive every metric; add one flag per rule.

    No row is removed.  `_ok_*` columns tell whether the row passes each rule,
    `_time_rules` whether the time rules apply to the table.  `conditions`
    (time rules, payment rule) defaults to a scalar subquery over `deduped`,
    evaluated once per query.
    """
    if conditions is None:
        cond = rule_counts(deduped, rules).select(F.struct("time_rules", "payment_rule")).scalar()
        conditions = (cond.getField("time_rules"), cond.getField("payment_rule"))
    time_rules, payment_rule = conditions
    base = deduped.withColumns({"_time_rules": time_rules, "_payment_rule": payment_rule})
    t = F.col("_time_rules")
    present = set(deduped.columns)
    v = _derived(t, present, rules)
    flags = _row_flags(t, v, rules)
    if "payment_type" in present:
        flags["_ok_payment"] = ~F.col("_payment_rule") | F.col("payment_type").isNotNull()
    else:
        flags["_ok_payment"] = F.lit(True)
    return base.withColumns({**v, **flags})


def _all(flags: Sequence[str]) -> Column:
    out = F.lit(True)
    for f in flags:
        out = out & F.col(f)
    return out


def passes_all_rules() -> Column:
    return _all(_RULE_FLAGS)


def with_outputs(
    evaluated: DataFrame, rules: CleaningRules = DEFAULT_RULES, now: _dt.datetime | None = None
) -> DataFrame:
    """Add the quality flag and the processing time to evaluated rows."""
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return evaluated.withColumns(
        {
            "is_high_quality": R.high_quality(F.col("trip_distance"), F.col("fare_amount"), rules),
            "processed_at": stamp,
        }
    )


def finish_cleaned(
    evaluated: DataFrame, rules: CleaningRules = DEFAULT_RULES, now: _dt.datetime | None = None
) -> DataFrame:
    """Keep rows that pass every rule, flag quality, stamp the processing time."""
    return with_outputs(evaluated.filter(passes_all_rules()), rules, now).select(
        *[c for c in CLEANED_COLUMNS if c in evaluated.columns or c in ("is_high_quality", "processed_at")]
    )


def clean_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, now: _dt.datetime | None = None) -> DataFrame:
    """The cleaned table: one row per surviving trip_id, 28 columns.

    A charge or payment type column that `raw` lacks is absent here too, and its
    repair or rule is skipped.
    """
    deduped = dedupe_by_key(drop_wire_columns(raw))
    return finish_cleaned(evaluate_rules(deduped, rules), rules, now)


def _count_if(c: Column) -> Column:
    return F.count_if(c).cast("bigint")


def _stage_rows(rows: list[tuple[int, str, Column]]) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(step).cast("int").alias("step"), F.lit(stage).alias("stage"), c.alias("rows"))
                for step, stage, c in rows
            ]
        )
    )


def cleaning_funnel(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, with_quality: bool = False) -> DataFrame:
    """Rows left after each cleaning stage (step, stage, rows), in rule order.

    `with_quality` adds step 11, the cleaned rows flagged high quality, from the
    same aggregate pass.
    """
    raw = drop_wire_columns(raw)
    head = raw.agg(F.count(F.lit(1)).alias("input"), F.count("trip_id").alias("key_not_null"))
    stages = [(step, stage, F.col(stage)) for step, stage in FUNNEL_STAGES]
    tail = stages[2:] + ([(11, "high_quality", F.col("high_quality"))] if with_quality else [])
    return head.select(_stage_rows(stages[:2])).unionByName(
        rule_counts(dedupe_by_key(raw), rules).select(_stage_rows(tail))
    )


def rule_violations(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows violating each rule among the rows that reach it (rule, violations).

    NULL is never a violation.  The zone counts use the narrower taxi-zone
    range and are taken before the zone filter.
    """
    ev = evaluate_rules(dedupe_by_key(drop_wire_columns(raw)), rules)
    t = F.col("_time_rules")
    reach = {name: _all(_RULE_FLAGS[:i]) for i, name in enumerate(_RULE_FLAGS)}

    def outside(zone: str) -> Column:
        return R.holds(~R.zone_valid(F.col(zone), rules.report_zone_lo, rules.report_zone_hi))

    speed_name = f"speed_over_{rules.max_speed_mph:g}"
    duration_name = f"duration_over_{rules.max_duration_minutes:g}"
    zone_suffix = f"outside_{rules.report_zone_lo}_{rules.report_zone_hi}"
    counts = [
        ("distance_not_positive", reach["_ok_distance"] & R.holds(F.col("trip_distance") <= 0)),
        ("fare_not_positive", reach["_ok_fare"] & R.holds(F.col("fare_amount") <= 0)),
        (speed_name, reach["_ok_speed"] & t & R.holds(F.col("avg_speed_mph") > F.lit(rules.max_speed_mph))),
        (
            duration_name,
            reach["_ok_max_duration"] & t & R.holds(F.col("trip_duration_minutes") > F.lit(rules.max_duration_minutes)),
        ),
        (f"pickup_zone_{zone_suffix}", reach["_ok_zones"] & outside("PULocationID")),
        (f"dropoff_zone_{zone_suffix}", reach["_ok_zones"] & outside("DOLocationID")),
        ("payment_type_present", reach["_ok_payment"] & F.col("payment_type").isNotNull()),
    ]
    agg = ev.agg(*[_count_if(c).alias(f"v{i}") for i, (_, c) in enumerate(counts)])
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("rule"), F.col(f"v{i}").alias("violations"))
                    for i, (name, _) in enumerate(counts)
                ]
            )
        )
    )


def gate(df: DataFrame) -> DataFrame:
    """The ingest gate as a batch filter; idempotent, repairs nothing."""
    return df.filter(R.gate_predicate())


def trip_metrics(raw: DataFrame) -> DataFrame:
    """Time order repair, duration and speed for every deduplicated trip, no filter."""
    d = dedupe_by_key(drop_wire_columns(raw))
    pickup, dropoff = R.ordered_times(F.col("pickup_ts"), F.col("dropoff_ts"))
    d = d.withColumns({"pickup_ts": pickup, "dropoff_ts": dropoff})
    d = d.withColumn("trip_duration_minutes", R.duration_minutes(F.col("pickup_ts"), F.col("dropoff_ts")))
    d = d.withColumn("avg_speed_mph", R.speed_mph(F.col("trip_distance"), F.col("trip_duration_minutes")))
    return d.select("trip_id", "trip_distance", "pickup_ts", "dropoff_ts", "trip_duration_minutes", "avg_speed_mph")


def recompute_totals(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Repaired fare and charges and the recomputed total beside the reported one.

    `extra_columns` of the deduplicated row are carried along unchanged.
    """
    d = dedupe_by_key(drop_wire_columns(raw)).withColumn("reported_total", F.col("total_amount"))
    present = set(d.columns)
    d = d.withColumn("fare_amount", F.abs(F.col("fare_amount")))
    d = d.withColumns({c: R.repaired_charge(F.col(c)) for c in rules.repaired_charges if c in present})
    parts = [F.col(c) for c in rules.total_parts if c in present]
    d = d.withColumn("total_amount", R.recomputed_total(F.col("fare_amount"), parts))
    d = d.withColumn("congestion_surcharge", R.repaired_charge(F.col("congestion_surcharge")))
    return d.select(
        "trip_id",
        "fare_amount",
        *rules.repaired_charges,
        "congestion_surcharge",
        "cbd_congestion_fee",
        "total_amount",
        "reported_total",
        *extra_columns,
    )
