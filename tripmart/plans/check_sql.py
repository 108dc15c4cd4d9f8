"""DuckDB reference queries that compute each warehouse job's expected output for the tests."""

from tripmart.functions.check_sql import (
    CALENDAR,
    DISTINCT_TRIPS,
    STORED_MONTHS,
    validated_records_sql,
    landed_month_totals_sql,
    money_sql,
    total,
    valid_records_sql,
)
from tripmart.operators.check_sql import FACT_COLUMNS, code_key
from tripmart.sources.check_sql import (
    CONFORMED_TRIP_FILES,
    LATEST_SNAPSHOTS,
    ZONE_FILE_ENTRIES,
)


def _clean_charges(default: str, *columns: str) -> str:
    return ", ".join(
        money_sql(f"if(isfinite({name}) AND abs({name}) < 99999999, {name}, {default})")
        + f" AS {name}"
        for name in columns
    )


MONTHLY_LOAD_SUMMARY = f"""
SELECT month_key AS source_month, raw_rows, raw_rows AS staged_rows, raw_rows AS archived_rows,
       valid_rows, if(stored_rows IS NULL, 'loaded', 'skipped') AS status,
       if(stored_rows IS NULL, valid_rows, 0) AS loaded_rows,
       coalesce(stored_rows, valid_rows) AS fact_rows,
       CAST(coalesce(stored_fare, valid_fare) AS DOUBLE) AS fact_fare
FROM {landed_month_totals_sql("trip_records")} landed LEFT JOIN {STORED_MONTHS} held USING (month_key)"""

BACKFILL_SUMMARY = f"""
WITH records AS ({CONFORMED_TRIP_FILES}),
months AS (
    SELECT CAST(month_key AS INTEGER) AS month_key FROM range(201801, 202513) AS keys(month_key)
    WHERE month_key % 100 BETWEEN 1 AND 12),
outcomes AS (
    SELECT *,
           CASE WHEN raw_rows IS NULL THEN 'missing'
                WHEN month_key IN (SELECT source_month FROM records WHERE bad_timestamp)
                    THEN 'failed'
                WHEN stored_rows > 0 THEN 'skipped'
                ELSE 'loaded' END AS status
    FROM months
    LEFT JOIN {landed_month_totals_sql("records")} landed USING (month_key)
    LEFT JOIN {STORED_MONTHS} held USING (month_key))
SELECT month_key AS source_month, status, coalesce(raw_rows, 0) AS raw_rows,
       if(status = 'loaded', valid_rows, 0) AS loaded_rows,
       coalesce(stored_rows, loaded_rows) AS fact_rows
FROM outcomes"""

RETRY_SUMMARY = f"""
SELECT month_key AS source_month, last_state,
       CASE WHEN last_state = 'success' THEN 'kept' WHEN raw_rows IS NULL THEN 'missing'
            ELSE 'reloaded' END AS action,
       coalesce(stored_rows, 0) AS rows_before,
       if(action = 'reloaded', valid_rows, rows_before) AS rows_after,
       CAST(if(action = 'reloaded', valid_fare, coalesce(stored_fare, 0)) AS DOUBLE) AS fare_after
FROM (SELECT source_month AS month_key, arg_max(run_state, run_id) AS last_state
      FROM load_runs GROUP BY 1) runs
LEFT JOIN {landed_month_totals_sql("trip_records")} landed USING (month_key)
LEFT JOIN {STORED_MONTHS} held USING (month_key)"""

REPROCESS_SUMMARY = f"""
SELECT month_key AS pickup_month,
       (SELECT max(archived_at) FROM archived_trip_records WHERE source_month = month_key)
           AS archived_at,
       coalesce(stored_rows, 0) AS rows_before, coalesce(valid_rows, stored_rows) AS rows_after,
       CAST(coalesce(stored_fare, 0) AS DOUBLE) AS fare_before,
       CAST(coalesce(valid_fare, stored_fare) AS DOUBLE) AS fare_after
FROM {landed_month_totals_sql(LATEST_SNAPSHOTS)} copied FULL JOIN {STORED_MONTHS} held USING (month_key)"""

REPAIR_SUMMARY = f"""
SELECT pickup_date_key // 100 AS pickup_month, count(*) AS rows_before,
       count(*) FILTER (nth = 1) AS rows_after, count(*) FILTER (nth > 1) AS rows_removed,
       {total("if(nth > 1, fare_amount, 0)")} AS fare_removed
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id) AS nth FROM warehouse_trips)
GROUP BY 1"""

RESET_AUDIT = """
SELECT 'fact_trips' AS object_name, if(count(*) > 0, 'emptied', 'kept') AS action,
       count(*) AS rows_before, 0 AS rows_after,
       min(pickup_date_key) AS min_date, max(pickup_date_key) AS max_date
FROM warehouse_trips
UNION ALL
SELECT 'dim_location', 'kept', count(*), count(*), NULL, NULL FROM zone_lookup
UNION ALL
SELECT 'staging_' || source_month, 'dropped', count(*), 0, NULL, NULL
FROM trip_records GROUP BY source_month"""

_LANDED = """(
    SELECT 'current' AS layout, source_month FROM trip_records
    UNION ALL SELECT 'legacy', source_month FROM legacy_trip_records)"""

STAGED_COUNTS = (
    f"SELECT source_month, count(*) AS staged_rows FROM {_LANDED} GROUP BY ALL"
)

ARCHIVED_COUNTS = f"SELECT *, count(*) AS archived_rows FROM {_LANDED} GROUP BY ALL"

# Excludes ``loaded_at``, which depends on when the job runs.
WIDE_FACT_ROWS = f"""
SELECT {FACT_COLUMNS},
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       CAST(strftime(lpep_dropoff_datetime, '%Y%m%d') AS INTEGER) AS dropoff_date_key,
       {code_key("trip_type", 2)} AS trip_type_key, store_and_fwd_flag,
       {_clean_charges("0", "extra", "mta_tax", "tip_amount", "tolls_amount")},
       {_clean_charges("NULL", "ehail_fee")},
       {_clean_charges("0", "improvement_surcharge", "total_amount", "congestion_surcharge")},
       source_file, source_month AS pickup_month
FROM {valid_records_sql("trip_records")}"""

REJECTED_RECORDS = f"""
SELECT source_row, source_file, source_month, reason
FROM {validated_records_sql("trip_records")} WHERE reason IS NOT NULL"""

REFRESHED_DAILY_SUMMARY = f"""
WITH earlier AS (
    SELECT pickup_date_key, pickup_location_key, count(*) AS trips,
           {total("fare_amount")} AS revenue
    FROM warehouse_trips GROUP BY ALL),
fresh AS (
    SELECT CAST(strftime(lpep_pickup_datetime, '%Y%m%d') AS INTEGER) AS pickup_date_key,
           CASE WHEN pulocationid > 0 THEN pulocationid ELSE -1 END AS pickup_location_key,
           count(*) AS trips, {total("fare")} AS revenue
    FROM {valid_records_sql("trip_records")} GROUP BY ALL)
SELECT *, 'kept' AS merge_action FROM earlier
WHERE pickup_date_key // 100 NOT IN (SELECT source_month FROM trip_records)
UNION ALL
SELECT fresh.*, if(earlier.trips IS NULL, 'inserted', 'updated')
FROM fresh LEFT JOIN earlier USING (pickup_date_key, pickup_location_key)"""

BOOTSTRAPPED_TABLE_SIZES = """
SELECT *, row_count AS rerun_count
FROM (VALUES ('dim_vendor', 3), ('dim_payment_type', 7), ('dim_rate_code', 7), ('dim_trip_type', 3),
             ('dim_location', (SELECT count(*) FROM zone_lookup)),
             ('dim_date', DATE '2031-01-01' - DATE '2018-01-01'), ('dim_time', 24 * 4),
             ('fact_trips', 0)) AS sizes(table_name, row_count)"""

COMPLETED_LOCATIONS = f"""
SELECT location_id AS location_key, zone_name, borough,
       coalesce(service_zone IN ('Airports', 'EWR'), false) AS is_airport, false AS inferred
FROM zone_lookup
UNION
SELECT id, 'Zone ' || id, 'Unknown', false, true
FROM (SELECT unnest([pulocationid, dolocationid]) AS id FROM {valid_records_sql("trip_records")})
WHERE id > 0 AND id NOT IN (264, 265) AND id NOT IN (SELECT location_id FROM zone_lookup)"""

UPDATED_ZONES = f"""
SELECT location_id AS location_key, zone_name, borough, service_zone,
       location_id NOT IN (SELECT location_id FROM zone_lookup) AS added,
       (SELECT count(*) FROM warehouse_trips WHERE pickup_location_key = location_id) AS pickups
FROM (SELECT location_id, zone_name, borough, service_zone FROM ({ZONE_FILE_ENTRIES})
      WHERE is_valid QUALIFY line_no = max(line_no) OVER (PARTITION BY location_id)
      EXCEPT
      SELECT location_id, zone_name, borough, service_zone FROM zone_lookup)"""

COMPLETED_REGISTRY = """
SELECT location_id, location_key, zone_name, borough, false AS created FROM location_registry
UNION ALL
SELECT id,
       row_number() OVER (ORDER BY id)
           + (SELECT coalesce(max(location_key) FILTER (location_key > 0), 0)
              FROM location_registry),
       'Zone ' || id, 'Unknown', true
FROM (SELECT unnest([pulocationid, dolocationid]) AS id FROM trip_records
      EXCEPT SELECT location_id FROM location_registry)
WHERE id > 0"""

LOCATIONS_WITH_COUNTIES = """
SELECT location_id AS location_key, zone_name, coalesce(county, zones.borough) AS borough,
       coalesce(county <> zones.borough, false) AS changed
FROM zone_lookup zones LEFT JOIN borough_counties USING (borough)"""

SEEDED_REGISTRIES = """
SELECT unnest(['if_empty', 'absent_keys']) AS seed_mode, location_id, zone_name, borough,
       false AS added
FROM location_registry
UNION ALL
SELECT 'if_empty', location_id, zone_name, borough, true FROM zone_lookup
WHERE NOT EXISTS (SELECT * FROM location_registry)
UNION ALL
SELECT 'absent_keys', location_id, zone_name, borough, true
FROM zone_lookup ANTI JOIN location_registry USING (location_id)"""

_LINEAGE = "source_row, source_file, source_month"
_LATE_RECORDS_BY_PICKUP_MONTH = """(
    SELECT * REPLACE (year(lpep_pickup_datetime) * 100 + month(lpep_pickup_datetime)
                      AS source_month),
           source_month AS arrival_month
    FROM trip_records)"""

LATE_TRIP_SUMMARY = f"""
WITH equal_records AS (
    SELECT * EXCLUDE (source_row, source_file, arrival_month), list(arrival_month) AS arrivals
    FROM {valid_records_sql(_LATE_RECORDS_BY_PICKUP_MONTH)} WHERE arrival_month >= source_month GROUP BY ALL),
late AS (
    SELECT source_month AS month_key, count(*) AS arrived,
           count(*) FILTER (arrival = list_min(arrivals)) AS added,
           sum(fare) FILTER (arrival = list_min(arrivals)) AS added_fare
    FROM (SELECT *, unnest(arrivals) AS arrival FROM equal_records)
    WHERE arrival > source_month GROUP BY ALL)
SELECT month_key AS pickup_month, valid_rows AS rows_before, coalesce(arrived, 0) AS late_records,
       coalesce(arrived - added, 0) AS resent_records, coalesce(added, 0) AS added_rows,
       valid_rows + added_rows AS rows_after,
       CAST(valid_fare + coalesce(added_fare, 0) AS DOUBLE) AS fare_after
FROM {landed_month_totals_sql("trip_records")} landed LEFT JOIN late USING (month_key)"""

# Excludes trip_key, whose assignment order is unspecified.
MIGRATION_OUTCOMES = f"""
WITH judged AS (
    SELECT *,
           CASE WHEN vendor_key NOT IN (-1, 1, 2) THEN 'fk_vendor'
                WHEN payment_type_key NOT IN (-1, 1, 2, 3, 4, 5, 6) THEN 'fk_payment_type'
                WHEN rate_code_key NOT IN (-1, 1, 2, 3, 4, 5, 6) THEN 'fk_rate_code'
                WHEN pickup_date_key NOT IN (SELECT date_key FROM {CALENDAR}) THEN 'fk_pickup_date'
                ELSE 'migrated' END AS status
    FROM {DISTINCT_TRIPS}),
new_ids AS (
    SELECT unnest([pickup_location_key, dropoff_location_key]) AS location_id
    FROM judged WHERE status = 'migrated'
    EXCEPT SELECT location_id FROM location_registry),
registry AS (
    SELECT location_id, location_key FROM location_registry
    UNION ALL
    SELECT location_id, row_number() OVER (ORDER BY location_id)
                        + (SELECT greatest(max(location_key), 0) FROM location_registry)
    FROM new_ids)
SELECT trip_id, status, if(status = 'migrated', origin.location_key, NULL) AS pickup_location_key,
       if(status = 'migrated', destination.location_key, NULL) AS dropoff_location_key,
       pickup_date_key, fare_amount
FROM judged
LEFT JOIN registry origin ON origin.location_id = judged.pickup_location_key
LEFT JOIN registry destination ON destination.location_id = judged.dropoff_location_key"""

# Excludes run_id, whose values are unspecified.
RECOVERY_ATTEMPTS = f"""
WITH records AS ({CONFORMED_TRIP_FILES}),
landed AS (
    SELECT month_key, valid_rows,
           if(month_key IN (SELECT source_month FROM records WHERE bad_timestamp),
              'load_dwh', 'end') AS task
    FROM {landed_month_totals_sql("records")}),
logged AS (
    SELECT source_month AS month_key, arg_max(run_state, run_id) AS state, max(attempt) AS attempts
    FROM load_runs GROUP BY 1),
backfill AS (
    SELECT CAST(month_key AS INTEGER) AS month_key, coalesce(attempts, 0) + 1 AS attempt,
           coalesce(task, 'extract') AS last_task, if(task = 'end', valid_rows, 0) AS fact_rows
    FROM range(201801, 202513) AS keys(month_key)
    LEFT JOIN landed USING (month_key) LEFT JOIN logged USING (month_key)
    WHERE month_key % 100 BETWEEN 1 AND 12
      AND month_key NOT IN (SELECT month_key FROM {STORED_MONTHS})),
unfinished AS (
    SELECT month_key, attempt FROM backfill WHERE last_task <> 'end'
    UNION ALL
    SELECT month_key, attempts FROM logged ANTI JOIN backfill USING (month_key)
    WHERE state <> 'success'),
retry AS (
    SELECT month_key, attempt + 1,
           if(copies.raw_rows > 0, 'end', coalesce(task, 'extract')) AS last_task,
           if(last_task = 'end', coalesce(copies.valid_rows, landed.valid_rows),
              coalesce(stored_rows, 0))
    FROM unfinished LEFT JOIN landed USING (month_key)
    LEFT JOIN {landed_month_totals_sql(LATEST_SNAPSHOTS)} copies USING (month_key)
    LEFT JOIN {STORED_MONTHS} held USING (month_key))
SELECT phase, month_key AS source_month, attempt,
       if(last_task = 'end', 'success', 'failed') AS run_state, last_task, fact_rows
FROM (SELECT 'backfill' AS phase, * FROM backfill UNION ALL SELECT 'retry', * FROM retry)"""


def _column_profiles(layout: str, table: str) -> str:
    return f"""
SELECT '{layout}' AS layout, source_month, column_name,
       coalesce(MAP {{'INTEGER': 'int', 'VARCHAR': 'string', 'TIMESTAMP': 'timestamp_ntz'}}[type],
                lower(type)) AS data_type,
       count(*) AS records, count(*) - count(cell) AS null_count,
       count(*) FILTER (isnan(number)) AS nan_count,
       count(DISTINCT if(number = 0, '0', cell)) FILTER (isnan(number) IS NOT TRUE)
           AS distinct_values,
       min(number) FILTER (NOT isnan(number)) AS min_number,
       max(number) FILTER (NOT isnan(number)) AS max_number
FROM (
    SELECT *, if(type IN ('VARCHAR', 'TIMESTAMP'), NULL, TRY_CAST(cell AS DOUBLE)) AS number
    FROM (SELECT source_month, COLUMNS(* EXCLUDE ({_LINEAGE}))::VARCHAR FROM {table})
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_month))))
    JOIN pragma_table_info('{table}') ON name = column_name)
GROUP BY ALL"""


STAGED_COLUMN_PROFILES = f"""{_column_profiles("current", "trip_records")}
UNION ALL {_column_profiles("legacy", "legacy_trip_records")}"""
