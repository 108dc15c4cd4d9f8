"""DuckDB reference queries used to test the source readers."""


def _parse_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'
                    THEN try_strptime(replace({column}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"""


def _truncate_to_integer_sql(column: str, dtype: str = "INTEGER") -> str:
    return f"TRY_CAST(trunc({column}) AS {dtype})"


def _numbers(default: str, *columns: str) -> str:
    return ", ".join(
        f"coalesce(if(isnan({name}), NULL, {name}), {default}) AS {name}"
        for name in columns
    )


def _conform_sql(layout: str, relation: str) -> str:
    return f"""
SELECT '{layout}' AS layout, source_row, source_file, source_month,
       {_truncate_to_integer_sql("vendorid", "BIGINT")} AS vendorid, lpep_pickup_datetime, lpep_dropoff_datetime,
       store_and_fwd_flag, {_truncate_to_integer_sql("ratecodeid")} AS ratecodeid, pulocationid, dolocationid,
       {_truncate_to_integer_sql("passenger_count")} AS passenger_count, {_truncate_to_integer_sql("payment_type")} AS payment_type,
       coalesce({_truncate_to_integer_sql("trip_type")}, -1) AS trip_type,
       {_numbers("NULL", "trip_distance", "fare_amount")},
       {_numbers("0", "extra", "mta_tax", "tip_amount", "tolls_amount")},
       {_numbers("NULL", "ehail_fee")},
       {_numbers("0", "improvement_surcharge", "total_amount", "congestion_surcharge")},
       bad_timestamp
FROM {relation}"""


def _profile_sql(layout: str, table: str, pickup_expr: str) -> str:
    return f"""
SELECT '{layout}' AS layout, source_file, count(*) AS record_count,
       (SELECT string_agg(name, ',' ORDER BY cid) FROM pragma_table_info('{table}')
        WHERE name NOT IN ('source_row', 'source_file', 'source_month')) AS column_names,
       min({pickup_expr}) AS min_pickup, max({pickup_expr}) AS max_pickup
FROM {table} GROUP BY source_file"""


_PICKUP = _parse_timestamp_sql("lpep_pickup_datetime")
_DROPOFF = _parse_timestamp_sql("lpep_dropoff_datetime")
_PARSED_LEGACY_RECORDS = f"""(
    SELECT * REPLACE ({_PICKUP} AS lpep_pickup_datetime, {_DROPOFF} AS lpep_dropoff_datetime),
           CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS DOUBLE) AS improvement_surcharge,
           CAST(NULL AS DOUBLE) AS congestion_surcharge, CAST(NULL AS DOUBLE) AS trip_type,
           coalesce(lpep_pickup_datetime <> '' AND {_PICKUP} IS NULL
                    OR lpep_dropoff_datetime <> '' AND {_DROPOFF} IS NULL, false) AS bad_timestamp
    FROM legacy_trip_records)"""

CONFORMED_TRIP_FILES = f"""
{_conform_sql("current", "(SELECT *, false AS bad_timestamp FROM trip_records)")}
UNION ALL
{_conform_sql("legacy", _PARSED_LEGACY_RECORDS)}"""

LATEST_SNAPSHOTS = """(
    SELECT * FROM archived_trip_records
    QUALIFY archived_at = max(archived_at) OVER (PARTITION BY source_month))"""

ARCHIVED_OR_LANDED_TRIPS = f"""
SELECT origin, source_row, source_file, source_month, archived_at, vendorid, lpep_pickup_datetime,
       lpep_dropoff_datetime, store_and_fwd_flag, {_numbers("NULL", "ratecodeid")},
       pulocationid, dolocationid,
       {_numbers("NULL", "passenger_count", "payment_type", "trip_type", "trip_distance")},
       {_numbers("NULL", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")},
       {_numbers("NULL", "ehail_fee", "improvement_surcharge", "total_amount")},
       {_numbers("NULL", "congestion_surcharge")}
FROM (SELECT 'archive' AS origin, * FROM {LATEST_SNAPSHOTS}
      UNION ALL BY NAME
      SELECT 'landed' AS origin, * FROM trip_records
      WHERE source_month NOT IN (SELECT source_month FROM archived_trip_records))"""

_ZONE_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 4)
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if({field} LIKE '"%', replace({field}[2:-2], '""', '"'), {field}), '')"""
    for field in ("parts.a", "parts.b", "parts.c", "parts.d")
)

ZONE_FILE_ENTRIES = f"""
WITH unquoted AS (
    SELECT line_no, [{_UNQUOTED_FIELDS}] AS fields,
           coalesce(regexp_full_match(fields[1], '[0-9]{{1,18}}'), false) AS is_valid
    FROM (SELECT line_no,
                 regexp_extract(line_text, '^{_ZONE_LINE_PATTERN}$', ['a', 'b', 'c', 'd']) AS parts
          FROM zone_file_lines
          WHERE line_no > (SELECT min(line_no) FROM zone_file_lines) AND line_text <> ''))
SELECT line_no, CAST(CASE WHEN is_valid THEN fields[1] END AS BIGINT) AS location_id,
       CASE WHEN is_valid THEN fields[2] END AS borough,
       CASE WHEN is_valid THEN fields[3] END AS zone_name,
       CASE WHEN is_valid THEN fields[4] END AS service_zone, is_valid
FROM unquoted"""

FILE_PROFILES = f"""
{_profile_sql("current", "trip_records", "lpep_pickup_datetime")}
UNION ALL
{_profile_sql("legacy", "legacy_trip_records", _PICKUP)}"""
