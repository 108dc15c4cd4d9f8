"""DuckDB reference queries used to test the data quality checks."""

from tripmart.functions.check_sql import (
    CALENDAR,
    STORED_MONTHS,
    landed_month_totals_sql,
    mean,
    is_valid_time_key_sql,
    total,
    valid_records_sql,
)

TRIP_METRICS = f"""
SELECT count(*) AS total_trips, {mean("trip_distance_miles")} AS avg_distance,
       {mean("trip_duration_minutes")} AS avg_duration, {mean("fare_amount")} AS avg_fare
FROM warehouse_trips"""

FACT_COVERAGE = """
SELECT count(*) AS records, min(pickup_date_key) AS min_date, max(pickup_date_key) AS max_date
FROM warehouse_trips"""

TABLE_ROW_COUNTS = """
SELECT * FROM (VALUES ('dim_location', (SELECT count(*) FROM zone_lookup)), ('dim_time', 24 * 4),
                      ('fact_trips', (SELECT count(*) FROM warehouse_trips)))
    AS counts(table_name, records)
ORDER BY 1"""

ORPHANED_PICKUP_TIMES = f"""
SELECT count(*) FILTER (NOT {is_valid_time_key_sql("pickup_time_key")}) AS orphaned_pickup_times
FROM warehouse_trips"""

_UNKNOWN_COUNTS = ", ".join(
    f"count(*) FILTER ({role}_key = -1) AS missing_{role}"
    for role in ("vendor", "pickup_location", "dropoff_location", "payment_type")
)
DATA_COMPLETENESS = f"""
SELECT source_file, count(*) AS total_records, {_UNKNOWN_COUNTS},
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM warehouse_trips GROUP BY 1 ORDER BY 1"""

_UNIQUE_CONSTRAINTS = {
    "pk_fact_trips": ("warehouse_trips", "trip_id"),
    "pk_dim_location": ("zone_lookup", "location_id"),
    "unique_location_id": ("location_registry", "location_id"),
}
_VIOLATION_PREDICATES = {
    "not_null_trip_id": "trip_id IS NULL",
    "fk_vendor": "vendor_key NOT IN (1, 2, -1)",
    "fk_payment_type": "payment_type_key NOT IN (1, 2, 3, 4, 5, 6, -1)",
    "fk_rate_code": "rate_code_key NOT IN (1, 2, 3, 4, 5, 6, -1)",
    "fk_pickup_location": "pickup_location_key NOT IN (SELECT location_id FROM zone_lookup)",
    "fk_dropoff_location": "dropoff_location_key NOT IN (SELECT location_id FROM zone_lookup)",
    "fk_pickup_date": f"pickup_date_key NOT IN (SELECT date_key FROM {CALENDAR})",
}
CONSTRAINT_VIOLATIONS = "\nUNION ALL\n".join(
    [
        f"SELECT '{rule}' AS rule_name, count(*) - count(DISTINCT {key}) AS violations FROM {table}"
        for rule, (table, key) in _UNIQUE_CONSTRAINTS.items()
    ]
    + [
        f"SELECT '{rule}', count(*) FROM warehouse_trips WHERE {predicate}"
        for rule, predicate in _VIOLATION_PREDICATES.items()
    ]
)

LOAD_RECONCILIATION = f"""
SELECT month_key AS load_month, coalesce(raw_rows, 0) AS raw_rows,
       coalesce(valid_rows, 0) AS valid_rows, coalesce(stored_rows, 0) AS stored_rows,
       coalesce(stored_trips, 0) AS stored_trips,
       CAST(coalesce(valid_fare, 0) AS DOUBLE) AS valid_fare,
       CAST(coalesce(stored_fare, 0) AS DOUBLE) AS stored_fare,
       CASE WHEN landed.raw_rows IS NULL THEN 'no_file'
            WHEN held.stored_rows IS NULL THEN 'not_loaded'
            WHEN (landed.valid_rows, landed.valid_fare) = (held.stored_rows, held.stored_fare)
                THEN 'match'
            ELSE 'differs' END AS status
FROM {landed_month_totals_sql("trip_records")} landed FULL JOIN {STORED_MONTHS} held USING (month_key)"""

FILE_COPY_DIFFERENCES = """
WITH copies AS (
    SELECT source_month, archived_at, count(*) AS archived_rows
    FROM archived_trip_records GROUP BY ALL),
sides AS (
    SELECT * EXCLUDE (source_row, source_file), true AS is_copy FROM archived_trip_records
    UNION ALL BY NAME
    SELECT * EXCLUDE (source_row, source_file, archived_rows), false AS is_copy
    FROM trip_records JOIN copies USING (source_month)),
common AS (
    SELECT * EXCLUDE (is_copy) FROM sides WHERE is_copy
    INTERSECT ALL
    SELECT * EXCLUDE (is_copy) FROM sides WHERE NOT is_copy)
SELECT *, archived_rows - common_rows AS only_archived, landed_rows - common_rows AS only_landed
FROM (SELECT *,
             (SELECT count(*) FROM trip_records WHERE source_month = copies.source_month)
                 AS landed_rows,
             (SELECT count(*) FROM common
              WHERE source_month = copies.source_month AND archived_at = copies.archived_at)
                 AS common_rows
      FROM copies)"""

REPEATED_RECORDS = """
SELECT first_row, last_row, copies, first_month, last_month
FROM (SELECT * EXCLUDE (source_row, source_file, source_month),
             min(source_row) AS first_row, max(source_row) AS last_row, count(*) AS copies,
             min(source_month) AS first_month, max(source_month) AS last_month
      FROM trip_records GROUP BY ALL)
WHERE copies > 1"""

FARE_REVERSALS = """
WITH numbered AS (
    SELECT *, abs(fare_amount) AS reversed_fare,
           row_number() OVER (PARTITION BY vendorid, lpep_pickup_datetime, lpep_dropoff_datetime,
                                           pulocationid, dolocationid, fare_amount
                              ORDER BY source_row) AS turn
    FROM trip_records WHERE NOT isnan(fare_amount))
SELECT reversal.source_row AS reversal_row, reversal.source_month,
       original.source_row AS original_row, reversal.reversed_fare
FROM (SELECT * FROM numbered WHERE fare_amount < 0) reversal
LEFT JOIN (SELECT * FROM numbered WHERE fare_amount > 0) original
USING (vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
       reversed_fare, turn)"""

OVERSTATED_REVENUE = f"""
WITH copies AS (
    SELECT unnest(list_sort(list(source_row))[2:]) AS source_row
    FROM (SELECT source_row,
                 struct_pack(*COLUMNS(* EXCLUDE (source_row, source_file, source_month))) AS trip
          FROM trip_records SEMI JOIN {valid_records_sql("trip_records")} kept USING (source_row))
    GROUP BY trip),
labelled AS (
    SELECT kept.source_month, fare, original_row IS NOT NULL AS reversed,
           original_row IS NULL AND source_row IN (SELECT * FROM copies) AS repeated
    FROM {valid_records_sql("trip_records")} kept
    LEFT JOIN ({FARE_REVERSALS}) pairs ON original_row = source_row)
SELECT source_month, count(*) AS loaded_trips, count(*) FILTER (reversed) AS reversed_trips,
       count(*) FILTER (repeated) AS repeated_trips, {total("fare")} AS loaded_fare,
       {total("if(reversed, fare, 0)")} AS reversed_fare,
       {total("if(repeated, fare, 0)")} AS repeated_fare,
       {total("if(reversed OR repeated, 0, fare)")} AS net_fare
FROM labelled GROUP BY 1"""
