"""Reference SQL (DuckDB dialect) for the queries over the raw trip table.

Each constant states what one query returns, written independently of the
DataFrame code in `raw_trips`, over a view named `landed_trips`.  The tests run
both and compare them.  Columns the queries leave open (the processing time)
are produced as NULL here.
"""

from __future__ import annotations

# Columns of the raw table in table order.  Ties in the deduplication order are
# broken by the columns of the rules, then by the remaining ones.
_RAW_ORDER = [
    "trip_id", "VendorID", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
    "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
    "cbd_congestion_fee", "kafka_timestamp", "kafka_offset", "pickup_ts", "dropoff_ts", "ingestion_time",
]
_FIRST_KEYS = [
    "kafka_timestamp", "kafka_offset", "ingestion_time", "pickup_ts", "dropoff_ts", "trip_distance", "fare_amount",
    "PULocationID", "DOLocationID", "payment_type",
]
_DEDUPE_KEYS = _FIRST_KEYS + [c for c in _RAW_ORDER if c != "trip_id" and c not in _FIRST_KEYS]

# Rows that survive deduplication: per trip_id the lowest by message time,
# offset and ingestion time (NULLs first), ties broken by the other columns.
DEDUPED_TRIPS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY trip_id ORDER BY {", ".join(f'"{c}" NULLS FIRST' for c in _DEDUPE_KEYS)}) AS rn
  FROM landed_trips WHERE trip_id IS NOT NULL)
WHERE rn = 1
"""

# Every deduplicated row with its repairs, derived metrics and rule outcomes.
EVALUATED_TRIPS_SQL = f"""
WITH dedup AS ({DEDUPED_TRIPS_SQL}),
flags AS (
  SELECT coalesce(bool_or(pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL), false) AS t FROM dedup),
timed AS (SELECT *, (SELECT t FROM flags) AS t FROM dedup),
fixed AS (
  SELECT *,
    CASE WHEN t AND dropoff_ts < pickup_ts THEN dropoff_ts ELSE pickup_ts END AS p2,
    CASE WHEN t AND dropoff_ts < pickup_ts THEN pickup_ts ELSE dropoff_ts END AS d2
  FROM timed),
m AS (
  SELECT *,
    CASE WHEN passenger_count < 0 THEN abs(passenger_count)
         WHEN passenger_count = 0 THEN 1.0 ELSE passenger_count END AS pc,
    CASE WHEN t THEN (floor(epoch(d2)) - floor(epoch(p2))) / 60.0 ELSE 10.0 END AS dur,
    abs(fare_amount) AS fare,
    coalesce(abs(extra), 0) AS r_extra,
    coalesce(abs(mta_tax), 0) AS r_mta_tax,
    coalesce(abs(tip_amount), 0) AS r_tip_amount,
    coalesce(abs(tolls_amount), 0) AS r_tolls_amount,
    coalesce(abs(improvement_surcharge), 0) AS r_improvement_surcharge,
    coalesce(abs(Airport_fee), 0) AS r_Airport_fee
  FROM fixed),
m2 AS (
  SELECT *,
    fare + r_extra + r_mta_tax + r_tip_amount + r_tolls_amount + r_improvement_surcharge
      + coalesce(congestion_surcharge, 0) + r_Airport_fee + coalesce(cbd_congestion_fee, 0) AS total,
    CASE WHEN t THEN (CASE WHEN dur = 0 THEN NULL ELSE trip_distance / dur END) * 60 ELSE 15.0 END AS speed
  FROM m),
r AS (
  SELECT *,
    (NOT t OR coalesce(dur > 0, false)) AS ok1,
    coalesce(trip_distance > 0, false) AS ok2,
    coalesce(fare > 0, false) AS ok3,
    (NOT t OR coalesce(speed <= 150, false)) AS ok4,
    (NOT t OR coalesce(dur <= 1440, false)) AS ok5,
    coalesce(PULocationID BETWEEN 1 AND 999 AND DOLocationID BETWEEN 1 AND 999, false) AS ok6
  FROM m2),
pay AS (
  SELECT coalesce(bool_or(ok1 AND ok2 AND ok3 AND ok4 AND ok5 AND ok6 AND payment_type IS NOT NULL), false)
    AS applies FROM r)
SELECT r.*, (NOT (SELECT applies FROM pay) OR payment_type IS NOT NULL) AS ok7 FROM r
"""

CLEANED_TRIPS_SQL = f"""
SELECT trip_id, VendorID, pc AS passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
  PULocationID, DOLocationID, payment_type, fare AS fare_amount, r_extra AS extra, r_mta_tax AS mta_tax,
  r_tip_amount AS tip_amount, r_tolls_amount AS tolls_amount,
  r_improvement_surcharge AS improvement_surcharge,
  coalesce(abs(congestion_surcharge), 0) AS congestion_surcharge, r_Airport_fee AS Airport_fee,
  cbd_congestion_fee, kafka_timestamp, kafka_offset, ingestion_time, p2 AS pickup_ts, d2 AS dropoff_ts,
  dur AS trip_duration_minutes, total AS total_amount, speed AS avg_speed_mph,
  coalesce(trip_distance >= 0.1 AND trip_distance <= 200 AND fare >= 0.01, false) AS is_high_quality,
  CAST(NULL AS TIMESTAMP) AS processed_at
FROM ({EVALUATED_TRIPS_SQL})
WHERE ok1 AND ok2 AND ok3 AND ok4 AND ok5 AND ok6 AND ok7
"""

QUALITY_BILLING_SQL = f"""
SELECT is_high_quality, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS billed
FROM ({CLEANED_TRIPS_SQL}) GROUP BY is_high_quality
"""

QUALITY_DISTRIBUTION_SQL = f"""
SELECT is_high_quality, CAST(count(*) AS BIGINT) AS count FROM ({CLEANED_TRIPS_SQL}) GROUP BY is_high_quality
"""

FIRST_TRIPS_SQL = f"SELECT * FROM ({CLEANED_TRIPS_SQL}) ORDER BY trip_id LIMIT 20"

CLEANED_METRICS_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL})
SELECT 'trip_distance' AS "column", CAST(count(trip_distance) AS BIGINT) AS count, avg(trip_distance) AS mean,
  stddev_samp(trip_distance) AS stddev, min(trip_distance) AS min, max(trip_distance) AS max FROM c
UNION ALL
SELECT 'fare_amount', CAST(count(fare_amount) AS BIGINT), avg(fare_amount), stddev_samp(fare_amount),
  min(fare_amount), max(fare_amount) FROM c
UNION ALL
SELECT 'total_amount', CAST(count(total_amount) AS BIGINT), avg(total_amount), stddev_samp(total_amount),
  min(total_amount), max(total_amount) FROM c
"""

CLEANING_FUNNEL_SQL = f"""
WITH e AS ({EVALUATED_TRIPS_SQL}),
raw AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(trip_id) AS BIGINT) AS k FROM landed_trips),
s AS (
  SELECT CAST(count(*) AS BIGINT) AS s3,
    CAST(count_if(ok1) AS BIGINT) AS s4,
    CAST(count_if(ok1 AND ok2) AS BIGINT) AS s5,
    CAST(count_if(ok1 AND ok2 AND ok3) AS BIGINT) AS s6,
    CAST(count_if(ok1 AND ok2 AND ok3 AND ok4) AS BIGINT) AS s7,
    CAST(count_if(ok1 AND ok2 AND ok3 AND ok4 AND ok5) AS BIGINT) AS s8,
    CAST(count_if(ok1 AND ok2 AND ok3 AND ok4 AND ok5 AND ok6) AS BIGINT) AS s9,
    CAST(count_if(ok1 AND ok2 AND ok3 AND ok4 AND ok5 AND ok6 AND ok7) AS BIGINT) AS s10
  FROM e)
SELECT 1 AS step, 'input' AS stage, n AS rows FROM raw
UNION ALL SELECT 2, 'key_not_null', k FROM raw
UNION ALL SELECT 3, 'deduplicated', s3 FROM s
UNION ALL SELECT 4, 'duration_positive', s4 FROM s
UNION ALL SELECT 5, 'distance_positive', s5 FROM s
UNION ALL SELECT 6, 'fare_positive', s6 FROM s
UNION ALL SELECT 7, 'speed_max', s7 FROM s
UNION ALL SELECT 8, 'duration_max', s8 FROM s
UNION ALL SELECT 9, 'zones_valid', s9 FROM s
UNION ALL SELECT 10, 'payment_present', s10 FROM s
"""

RULE_VIOLATIONS_SQL = f"""
WITH e AS ({EVALUATED_TRIPS_SQL})
SELECT 'distance_not_positive' AS rule, CAST(count_if(ok1 AND trip_distance <= 0) AS BIGINT) AS violations FROM e
UNION ALL SELECT 'fare_not_positive', CAST(count_if(ok1 AND ok2 AND fare <= 0) AS BIGINT) FROM e
UNION ALL SELECT 'speed_over_150', CAST(count_if(ok1 AND ok2 AND ok3 AND t AND speed > 150) AS BIGINT) FROM e
UNION ALL SELECT 'duration_over_1440',
  CAST(count_if(ok1 AND ok2 AND ok3 AND ok4 AND t AND dur > 1440) AS BIGINT) FROM e
UNION ALL SELECT 'pickup_zone_outside_1_263',
  CAST(count_if(ok1 AND ok2 AND ok3 AND ok4 AND ok5 AND NOT (PULocationID BETWEEN 1 AND 263)) AS BIGINT) FROM e
UNION ALL SELECT 'dropoff_zone_outside_1_263',
  CAST(count_if(ok1 AND ok2 AND ok3 AND ok4 AND ok5 AND NOT (DOLocationID BETWEEN 1 AND 263)) AS BIGINT) FROM e
UNION ALL SELECT 'payment_type_present',
  CAST(count_if(ok1 AND ok2 AND ok3 AND ok4 AND ok5 AND ok6 AND payment_type IS NOT NULL) AS BIGINT) FROM e
"""

REMOVAL_SUMMARY_SQL = f"""
WITH o AS (SELECT CAST(count(*) AS BIGINT) AS original_rows FROM landed_trips),
c AS (SELECT CAST(count(*) AS BIGINT) AS cleaned_rows FROM ({CLEANED_TRIPS_SQL}))
SELECT original_rows, cleaned_rows, original_rows - cleaned_rows AS removed_rows,
  CASE WHEN cleaned_rows = 0 OR original_rows = 0 THEN NULL
       ELSE round((original_rows - cleaned_rows) * 100.0 / original_rows, 2) END::DOUBLE AS removal_pct
FROM (SELECT original_rows, (SELECT cleaned_rows FROM c) AS cleaned_rows FROM o)
"""

DEDUPE_TRIPS_SQL = DEDUPED_TRIPS_SQL

GATE_LANDED_SQL = """
SELECT * FROM landed_trips
WHERE trip_id IS NOT NULL AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
  AND trip_distance > 0 AND fare_amount > 0
"""

LOOKUP_TRIP_SQL = "SELECT * FROM landed_trips WHERE trip_id = 430"

DUPLICATE_TRIP_IDS_SQL = """
SELECT trip_id, CAST(count(*) AS BIGINT) AS counter FROM landed_trips GROUP BY trip_id HAVING count(*) > 1
"""

TRIP_METRICS_SQL = f"""
WITH d AS ({DEDUPED_TRIPS_SQL}),
o AS (
  SELECT trip_id, trip_distance,
    CASE WHEN dropoff_ts < pickup_ts THEN dropoff_ts ELSE pickup_ts END AS pickup_ts,
    CASE WHEN dropoff_ts < pickup_ts THEN pickup_ts ELSE dropoff_ts END AS dropoff_ts
  FROM d),
m AS (SELECT *, (floor(epoch(dropoff_ts)) - floor(epoch(pickup_ts))) / 60.0 AS trip_duration_minutes FROM o)
SELECT *, (CASE WHEN trip_duration_minutes = 0 THEN NULL ELSE trip_distance / trip_duration_minutes END) * 60
  AS avg_speed_mph
FROM m
"""

RECOMPUTE_TOTALS_SQL = f"""
WITH d AS ({DEDUPED_TRIPS_SQL}),
r AS (
  SELECT trip_id, abs(fare_amount) AS fare_amount, coalesce(abs(extra), 0) AS extra,
    coalesce(abs(mta_tax), 0) AS mta_tax, coalesce(abs(tip_amount), 0) AS tip_amount,
    coalesce(abs(tolls_amount), 0) AS tolls_amount,
    coalesce(abs(improvement_surcharge), 0) AS improvement_surcharge,
    coalesce(abs(Airport_fee), 0) AS Airport_fee, congestion_surcharge AS signed_congestion,
    cbd_congestion_fee, total_amount AS reported_total
  FROM d)
SELECT trip_id, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, Airport_fee,
  coalesce(abs(signed_congestion), 0) AS congestion_surcharge, cbd_congestion_fee,
  fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
    + coalesce(signed_congestion, 0) + Airport_fee + coalesce(cbd_congestion_fee, 0) AS total_amount,
  reported_total
FROM r
"""

TIMESTAMP_NULL_CHECK_SQL = f"""
WITH d AS ({DEDUPED_TRIPS_SQL}),
a AS (
  SELECT 'raw' AS stage, CAST(count_if(pickup_ts IS NULL) AS BIGINT) AS p, CAST(count_if(dropoff_ts IS NULL) AS BIGINT) AS q,
    coalesce(bool_or(pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL), false) AS b FROM landed_trips
  UNION ALL
  SELECT 'deduplicated', CAST(count_if(pickup_ts IS NULL) AS BIGINT), CAST(count_if(dropoff_ts IS NULL) AS BIGINT),
    coalesce(bool_or(pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL), false) FROM d)
SELECT stage, 'pickup_ts' AS "column", p AS nulls, b AS has_both FROM a
UNION ALL SELECT stage, 'dropoff_ts', q, b FROM a
"""

VALIDATE_TRIPS_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL})
SELECT 'raw_rows' AS "check", CAST(count(*) AS BIGINT) AS value FROM landed_trips
UNION ALL SELECT 'raw_max_trip_id', max(trip_id) FROM landed_trips
UNION ALL SELECT 'raw_duplicate_ids', CAST(count(*) AS BIGINT) FROM (
  SELECT trip_id FROM landed_trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1)
UNION ALL SELECT 'cleaned_rows', CAST(count(*) AS BIGINT) FROM c
UNION ALL SELECT 'cleaned_max_trip_id', max(trip_id) FROM c
UNION ALL SELECT 'cleaned_duplicate_ids', CAST(count(*) AS BIGINT) FROM (
  SELECT trip_id FROM c GROUP BY trip_id HAVING count(*) > 1)
UNION ALL SELECT 'cleaned_ids_not_in_raw', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT trip_id FROM c WHERE trip_id NOT IN (SELECT trip_id FROM landed_trips WHERE trip_id IS NOT NULL))
UNION ALL SELECT 'cleaned_missing_required', CAST(count_if(trip_id IS NULL OR pickup_ts IS NULL OR dropoff_ts IS NULL
  OR trip_distance IS NULL OR fare_amount IS NULL OR total_amount IS NULL) AS BIGINT) FROM c
UNION ALL SELECT 'trip_430_rows', CAST(count_if(trip_id = 430) AS BIGINT) FROM c
"""

RAW_COLUMN_TYPES = [
    ("trip_id", "bigint"), ("VendorID", "int"), ("passenger_count", "double"), ("trip_distance", "double"),
    ("RatecodeID", "double"), ("store_and_fwd_flag", "string"), ("PULocationID", "int"), ("DOLocationID", "int"),
    ("payment_type", "int"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"), ("Airport_fee", "double"),
    ("cbd_congestion_fee", "double"), ("kafka_timestamp", "timestamp"), ("kafka_offset", "bigint"),
    ("pickup_ts", "timestamp"), ("dropoff_ts", "timestamp"), ("ingestion_time", "timestamp"),
]

_PROFILE_METRICS = (
    [("rows", "count(*)")]
    + [(f"null_{c}", f'count_if("{c}" IS NULL)') for c, _ in RAW_COLUMN_TYPES]
    + [
        ("min_pickup_loc", "min(PULocationID)"),
        ("max_pickup_loc", "max(PULocationID)"),
        ("min_dropoff_loc", "min(DOLocationID)"),
        ("max_dropoff_loc", "max(DOLocationID)"),
        ("min_dist", "min(trip_distance)"),
        ("max_dist", "max(trip_distance)"),
        ("dist_zero_or_negative", "count_if(trip_distance <= 0)"),
        ("min_fare", "min(fare_amount)"),
        ("max_fare", "max(fare_amount)"),
        ("fare_zero_or_negative", "count_if(fare_amount <= 0)"),
    ]
)

PROFILE_TRIPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS metric, CAST({expr} AS DOUBLE) AS value FROM landed_trips" for name, expr in _PROFILE_METRICS
)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS \"column\", '{t}' AS data_type, "
    f'CAST(count_if("{c}" IS NULL) AS BIGINT) AS nulls FROM landed_trips'
    for i, (c, t) in enumerate(RAW_COLUMN_TYPES)
)

_CLEANED_NAMES = [
    "trip_id", "VendorID", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID",
    "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee", "kafka_timestamp",
    "kafka_offset", "ingestion_time", "pickup_ts", "dropoff_ts", "trip_duration_minutes", "total_amount",
    "avg_speed_mph", "is_high_quality", "processed_at",
]

NON_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'raw' AS table_name, '{c}' AS \"column\", CAST(count(\"{c}\") AS BIGINT) AS non_null FROM landed_trips"
        for c, _ in RAW_COLUMN_TYPES
    ]
    + [
        f"SELECT 'cleaned', '{c}', CAST(count(\"{c}\") AS BIGINT) FROM c"
        for c in _CLEANED_NAMES
        if c != "processed_at"
    ]
    + ["SELECT 'cleaned', 'processed_at', CAST(count(*) AS BIGINT) FROM c"]
)
NON_NULL_COUNTS_SQL = f"WITH c AS ({CLEANED_TRIPS_SQL})\n" + NON_NULL_COUNTS_SQL

ORACLE_SQL = {
    "clean_trips": CLEANED_TRIPS_SQL,
    "quality_billing": QUALITY_BILLING_SQL,
    "quality_distribution": QUALITY_DISTRIBUTION_SQL,
    "first_trips": FIRST_TRIPS_SQL,
    "cleaned_metrics": CLEANED_METRICS_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "rule_violations": RULE_VIOLATIONS_SQL,
    "removal_summary": REMOVAL_SUMMARY_SQL,
    "dedupe_trips": DEDUPE_TRIPS_SQL,
    "gate_landed": GATE_LANDED_SQL,
    "lookup_trip": LOOKUP_TRIP_SQL,
    "duplicate_trip_ids": DUPLICATE_TRIP_IDS_SQL,
    "trip_metrics": TRIP_METRICS_SQL,
    "recompute_totals": RECOMPUTE_TOTALS_SQL,
    "timestamp_null_check": TIMESTAMP_NULL_CHECK_SQL,
    "validate_trips": VALIDATE_TRIPS_SQL,
    "profile_trips": PROFILE_TRIPS_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "non_null_counts": NON_NULL_COUNTS_SQL,
}
