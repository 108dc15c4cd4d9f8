"""DuckDB reference queries for tests: each stream's expected output after processing all input."""

from tripmart.functions.check_sql import (
    validated_records_sql,
    mean,
    total,
    valid_records_sql,
)

INGESTED_MONTHS = f"""
SELECT source_month AS pickup_month, count(*) AS fact_rows, count(*) AS trip_ids,
       {total("fare")} AS total_fare, CAST(sum(minutes) AS BIGINT) AS total_minutes
FROM {valid_records_sql("trip_records")} GROUP BY ALL"""

ZONE_DEMAND = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, lpep_pickup_datetime) AS window_start,
       CASE WHEN pulocationid > 0 THEN pulocationid ELSE -1 END AS pickup_location_key,
       count(*) AS trips, {total("fare")} AS revenue
FROM {valid_records_sql("trip_records")} GROUP BY ALL"""

BOROUGH_REVENUE = f"""
SELECT CAST(lpep_pickup_datetime AS DATE) AS full_date, borough, count(*) AS trips,
       {total("fare")} AS revenue, {mean("fare")} AS avg_fare
FROM {valid_records_sql("trip_records")} kept JOIN zone_lookup ON location_id = pulocationid
WHERE pulocationid > 0 GROUP BY ALL"""

_REJECTION_REASONS = (
    "no_pickup wrong_month bad_distance bad_fare too_short too_long".split()
)

FILE_QUALITY = f"""
SELECT source_file, count(*) AS records,
       {", ".join(f"count(*) FILTER (reason = '{reason}') AS {reason}" for reason in _REJECTION_REASONS)},
       count(*) FILTER (reason IS NULL) AS valid_rows
FROM {validated_records_sql("trip_records")} GROUP BY source_file"""
