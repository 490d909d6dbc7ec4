"""Reference SQL (DuckDB dialect) for queries over the source file."""

SOURCE_MISSING_COUNTS_SQL = """
SELECT 'passenger_count' AS "column",
  CAST(count_if(passenger_count IS NULL OR isnan(passenger_count)) AS BIGINT) AS missing,
  CAST(count(*) AS BIGINT) AS total FROM trip_source
UNION ALL
SELECT 'RatecodeID', CAST(count_if(RatecodeID IS NULL OR isnan(RatecodeID)) AS BIGINT), CAST(count(*) AS BIGINT)
FROM trip_source
"""
