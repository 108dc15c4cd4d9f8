"""DuckDB reference SQL for testing the cleaning logic and the location dimension."""

from tripmart.functions.check_sql import money_sql, valid_records_sql


def code_key(column: str, max_code: int) -> str:
    """Build SQL that keeps codes from 1 to ``max_code`` and maps anything else to -1."""
    in_range = f"{column} >= 1 AND {column} < {max_code + 1}"
    return f"CAST(CASE WHEN {in_range} THEN trunc({column}) ELSE -1 END AS INTEGER)"


def _time_key(timestamp_col: str) -> str:
    return f"CAST(strftime(time_bucket(INTERVAL 15 MINUTE, {timestamp_col}), '%H%M') AS INTEGER)"


FACT_COLUMNS = f"""
       source_row, 'current:' || source_file || ':' || source_row AS trip_id,
       {code_key("vendorid", 2)} AS vendor_key,
       CASE WHEN pulocationid > 0 THEN pulocationid ELSE -1 END AS pickup_location_key,
       CASE WHEN dolocationid > 0 THEN dolocationid ELSE -1 END AS dropoff_location_key,
       {code_key("payment_type", 6)} AS payment_type_key,
       {code_key("ratecodeid", 6)} AS rate_code_key,
       CAST(strftime(lpep_pickup_datetime, '%Y%m%d') AS INTEGER) AS pickup_date_key,
       {_time_key("lpep_pickup_datetime")} AS pickup_time_key,
       {_time_key("lpep_dropoff_datetime")} AS dropoff_time_key,
       coalesce(TRY_CAST(trunc(passenger_count) AS INTEGER), 0) AS passenger_count,
       {money_sql("trip_distance")} AS trip_distance_miles,
       CAST(minutes AS INTEGER) AS trip_duration_minutes, fare AS fare_amount"""

FACT_ROWS = f"SELECT {FACT_COLUMNS} FROM {valid_records_sql('trip_records')}"

LOCATION_MEMBERS = """
SELECT location_id AS location_key, zone_name, borough, service_zone,
       coalesce(service_zone IN ('Airports', 'EWR'), false) AS is_airport,
       service_zone IS NOT DISTINCT FROM 'Boro Zone' AS is_boro_zone,
       service_zone IS NOT DISTINCT FROM 'Yellow Zone' AS is_yellow_zone,
       false AS is_downtown, false AS is_tourist_area,
       CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude
FROM zone_lookup"""
