"""Reference SQL (DuckDB dialect) for the zone view over a `landed_trips` view."""

from fareway.plans.raw_trips_sql import CLEANED_TRIPS_SQL, DEDUPED_TRIPS_SQL, RECOMPUTE_TOTALS_SQL

ZONE_QUALITY_SQL = f"""
SELECT PULocationID, CAST(count(*) AS BIGINT) AS trips,
  CAST(count_if(is_high_quality) AS BIGINT) AS high_quality_trips, sum(total_amount) AS billed,
  avg(trip_distance) AS avg_distance, avg(avg_speed_mph) AS avg_speed_mph
FROM ({CLEANED_TRIPS_SQL}) GROUP BY PULocationID
"""

# Exact columns of the ingest-lag view (the median is a sketch and left out).
INGEST_LAG_EXACT_SQL = """
SELECT CAST(date_trunc('day', ingestion_time AT TIME ZONE 'UTC') AS DATE) AS ingestion_day,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if((epoch_us(ingestion_time) - epoch_us(kafka_timestamp)) / 60000000.0 > 60) AS BIGINT) AS late_rows,
  max((epoch_us(ingestion_time) - epoch_us(kafka_timestamp)) / 60000000.0) AS max_lag_minutes
FROM landed_trips GROUP BY 1
"""

TOTAL_MISMATCH_SQL = f"""
WITH t AS ({RECOMPUTE_TOTALS_SQL}),
v AS (SELECT trip_id, VendorID FROM ({DEDUPED_TRIPS_SQL})),
j AS (
  SELECT v.VendorID, t.total_amount - t.reported_total AS diff,
    (t.total_amount IS NOT NULL AND t.reported_total IS NOT NULL
     AND NOT isnan(t.total_amount) AND NOT isnan(t.reported_total)) AS compared
  FROM t JOIN v USING (trip_id))
SELECT VendorID, CAST(count(*) AS BIGINT) AS trips, CAST(count_if(compared) AS BIGINT) AS compared,
  CAST(count_if(compared AND abs(diff) > 0.005) AS BIGINT) AS mismatched,
  max(CASE WHEN compared THEN abs(diff) END) AS max_abs_difference,
  sum(CASE WHEN compared THEN diff END) AS net_difference
FROM j GROUP BY VendorID
"""

HOURLY_DEMAND_SQL = f"""
SELECT CAST(floor((floor(epoch(pickup_ts)) % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS pickup_hour,
  CAST(count(*) AS BIGINT) AS trips, avg(trip_duration_minutes) AS avg_duration_minutes,
  avg(avg_speed_mph) AS avg_speed_mph, sum(total_amount) AS billed
FROM ({CLEANED_TRIPS_SQL}) GROUP BY 1
"""

PAYMENT_MIX_SQL = f"""
SELECT payment_type, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS billed,
  CASE WHEN sum(fare_amount) = 0 THEN NULL ELSE sum(tip_amount) / sum(fare_amount) END AS tip_rate
FROM ({CLEANED_TRIPS_SQL}) GROUP BY payment_type
"""

BOROUGH_FLOWS_SQL = f"""
SELECT coalesce(p.Borough, 'Unknown') AS pickup_borough, coalesce(d.Borough, 'Unknown') AS dropoff_borough,
  CAST(count(*) AS BIGINT) AS trips, sum(fare_amount) AS fares, avg(trip_distance) AS mean_miles,
  avg(trip_duration_minutes) AS mean_minutes
FROM ({CLEANED_TRIPS_SQL}) t
LEFT JOIN taxi_zones p ON p.LocationID = t.PULocationID
LEFT JOIN taxi_zones d ON d.LocationID = t.DOLocationID
GROUP BY 1, 2
"""

_NUMBERS = (
    "fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge total_amount congestion_surcharge "
    "Airport_fee cbd_congestion_fee"
).split()


def _number(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


_SAME_VALUES = {
    "VendorID": "r.VendorID IS NOT DISTINCT FROM s.VendorID",
    "passenger_count": f"trunc({_number('r.passenger_count')}) IS NOT DISTINCT FROM s.passenger_count",
    "trip_distance": f"{_number('r.trip_distance')} IS NOT DISTINCT FROM {_number('s.trip_distance')}",
    "RatecodeID": f"trunc({_number('r.RatecodeID')}) IS NOT DISTINCT FROM s.RatecodeID",
    **{c: f"r.{c} IS NOT DISTINCT FROM s.{c}" for c in ("store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type")},
    **{c: f"{_number('r.' + c)} IS NOT DISTINCT FROM {_number('s.' + c)}" for c in _NUMBERS},
    "pickup_ts": "epoch_us(r.pickup_ts) IS NOT DISTINCT FROM epoch_us(s.tpep_pickup_datetime)",
    "dropoff_ts": "epoch_us(r.dropoff_ts) IS NOT DISTINCT FROM epoch_us(s.tpep_dropoff_datetime)",
}
# The names of the differing columns are joined by commas.
RECONCILE_SINKS_SQL = f"""
SELECT trip_id, status, CASE WHEN status = 'differs' THEN names ELSE '' END AS differing FROM (
  SELECT coalesce(r.trip_id, s.trip_id) AS trip_id,
    CASE WHEN s.trip_id IS NULL THEN 'raw_only' WHEN r.trip_id IS NULL THEN 'sql_only' ELSE 'differs' END AS status,
    concat_ws(',', {", ".join(f"CASE WHEN NOT ({same}) THEN '{c}' END" for c, same in _SAME_VALUES.items())}) AS names
  FROM ({DEDUPED_TRIPS_SQL}) r FULL JOIN sql_trips s ON r.trip_id = s.trip_id
) WHERE status <> 'differs' OR names <> ''
"""
