"""DuckDB reference queries used to test the reports."""

from tripmart.functions.check_sql import (
    DATED_TRIPS,
    DISTINCT_TRIPS,
    SEASON,
    day_part_sql,
    mean,
    is_valid_time_key_sql,
    rounded_ratio_sql,
    total,
    valid_records_sql,
)


def _rounded_mean(column: str) -> str:
    return rounded_ratio_sql(f"sum({column})", "count(*)")


_TRIPS = "count(DISTINCT trip_id)"
_REVENUE = total("fare_amount")
_PASSENGERS = "CAST(sum(passenger_count) AS BIGINT)"
_REVENUE_PER_TRIP = rounded_ratio_sql("sum(fare_amount)", _TRIPS)
_SPEED = rounded_ratio_sql(
    "60 * sum(trip_distance_miles)", "sum(trip_duration_minutes)"
)
_SHARE_OF_ALL = rounded_ratio_sql(
    f"100 * {_TRIPS}", "SELECT count(*) FROM warehouse_trips"
)
_SHARE = rounded_ratio_sql("100 * count(*)", "sum(count(*)) OVER ()")

_PICKUPS = "warehouse_trips JOIN zone_lookup ON location_id = pickup_location_key"
_ROUTES = """warehouse_trips
JOIN zone_lookup pickup ON pickup.location_id = pickup_location_key
JOIN zone_lookup dropoff ON dropoff.location_id = dropoff_location_key"""

# Inline lookup tables that map vendor, payment type and rate codes to names.
_VENDORS = """warehouse_trips JOIN (
    VALUES (1, 'Creative Mobile Technologies'), (2, 'VeriFone Inc.'), (-1, 'Unknown')
) AS vendors(vendor_key, vendor_name) USING (vendor_key)"""
_PAYMENTS = """warehouse_trips JOIN (
    SELECT *, payment_type_key = 1 AS is_electronic
    FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'),
                 (6, 'Voided trip'), (-1, 'Unknown')) AS names(payment_type_key, payment_name)
) AS payments USING (payment_type_key)"""
_RATES = """warehouse_trips JOIN (
    VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
           (5, 'Negotiated fare'), (6, 'Group ride'), (-1, 'Unknown')
) AS rates(rate_code_key, rate_code_desc) USING (rate_code_key)"""

EXECUTIVE_KPIS = f"""
SELECT {_TRIPS} AS total_trips, {_REVENUE} AS total_revenue, {_PASSENGERS} AS total_passengers,
       {_rounded_mean("trip_duration_minutes")} AS avg_duration,
       {_rounded_mean("trip_distance_miles")} AS avg_distance,
       {_rounded_mean("fare_amount")} AS avg_fare_per_trip, {_REVENUE_PER_TRIP} AS revenue_per_trip
FROM warehouse_trips"""

EXECUTIVE_ZONES = f"""
SELECT zone_name, borough, {_TRIPS} AS trips, {_REVENUE} AS revenue, {_SHARE_OF_ALL} AS pct_total
FROM {_PICKUPS} GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10"""

BUSIEST_LANDED_ZONES = f"""
WITH kept AS {valid_records_sql("trip_records")}
SELECT CASE WHEN location_id IS NULL THEN 'Zone ' || pulocationid ELSE zone_name END AS zone_name,
       CASE WHEN location_id IS NULL THEN 'Unknown' ELSE borough END AS borough,
       count(*) AS trips, {total("fare")} AS revenue,
       {rounded_ratio_sql("100 * count(*)", "SELECT count(*) FROM kept")} AS pct_total
FROM kept LEFT JOIN zone_lookup ON location_id = pulocationid
WHERE pulocationid > 0 AND (location_id IS NOT NULL OR pulocationid NOT IN (264, 265))
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10"""

DEMAND_SUMMARY = f"""
SELECT {_TRIPS} AS total_trips, {_PASSENGERS} AS total_passengers,
       {_rounded_mean("passenger_count")} AS avg_passengers_per_trip
FROM warehouse_trips"""

DEMAND_HEATMAP = f"""
SELECT dayname(full_date) AS day_name, pickup_time_key // 100 AS hour, {_TRIPS} AS trip_count
FROM {DATED_TRIPS} GROUP BY 1, 2 ORDER BY min(isodow(full_date)), 2"""

REVENUE_BY_ZONE = f"""
SELECT zone_name, {_TRIPS} AS trip_count, {_REVENUE} AS total_revenue,
       {_rounded_mean("fare_amount")} AS avg_fare,
       {rounded_ratio_sql("sum(fare_amount)", "sum(trip_distance_miles)")} AS revenue_per_mile
FROM {_PICKUPS} GROUP BY 1 ORDER BY 3 DESC, 1 LIMIT 10"""

REVENUE_BY_VENDOR = f"""
SELECT vendor_name, {_TRIPS} AS trips, {_REVENUE} AS total_revenue,
       {_rounded_mean("fare_amount")} AS avg_fare, {_REVENUE_PER_TRIP} AS revenue_per_trip
FROM {_VENDORS} GROUP BY 1 ORDER BY 3 DESC, 1"""

EFFICIENCY_SUMMARY = f"""
SELECT {_rounded_mean("trip_duration_minutes")} AS avg_duration_min,
       {_rounded_mean("trip_distance_miles")} AS avg_distance_miles, {_SPEED} AS avg_speed_mph
FROM warehouse_trips"""

EFFICIENCY_BY_ZONE = f"""
SELECT zone_name, {_rounded_mean("trip_duration_minutes")} AS avg_duration,
       {_rounded_mean("trip_distance_miles")} AS avg_distance, {_SPEED} AS avg_speed
FROM {_PICKUPS} GROUP BY 1 ORDER BY 4 DESC, 1 LIMIT 10"""

SPATIAL_FLOW = f"""
SELECT pickup.zone_name AS pickup_zone, dropoff.zone_name AS dropoff_zone, {_TRIPS} AS trip_count,
       {_rounded_mean("trip_duration_minutes")} AS avg_duration,
       {_rounded_mean("trip_distance_miles")} AS avg_distance, {_REVENUE} AS total_revenue
FROM {_ROUTES} GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10"""

PASSENGER_DISTRIBUTION = f"""
SELECT passenger_count, {_TRIPS} AS trip_count, {_SHARE_OF_ALL} AS pct_total,
       {_rounded_mean("fare_amount")} AS avg_revenue
FROM warehouse_trips GROUP BY 1 ORDER BY 1"""

PAYMENT_ANALYSIS = f"""
SELECT payment_name, {_TRIPS} AS trips, {_REVENUE} AS total_revenue,
       {_rounded_mean("fare_amount")} AS avg_fare, is_electronic
FROM {_PAYMENTS} GROUP BY 1, 5 ORDER BY 3 DESC, 1"""

PAYMENT_BY_RATE = f"""
SELECT rate_code_desc, {_TRIPS} AS trips, {_REVENUE} AS total_revenue,
       {_rounded_mean("fare_amount")} AS avg_fare
FROM {_RATES} GROUP BY 1 ORDER BY 3 DESC, 1"""

VENDOR_PERFORMANCE = f"""
SELECT vendor_name, {_TRIPS} AS total_trips, {_REVENUE} AS total_revenue,
       {_rounded_mean("trip_duration_minutes")} AS avg_duration,
       {_rounded_mean("trip_distance_miles")} AS avg_distance, {_REVENUE_PER_TRIP} AS revenue_per_trip,
       {_PASSENGERS} AS total_passengers, {_rounded_mean("passenger_count")} AS avg_passengers
FROM {_VENDORS} GROUP BY 1 ORDER BY 3 DESC, 1"""

_REPORT_TABLES = (
    ("Executive KPIs", "executive_kpis", EXECUTIVE_KPIS),
    ("Executive KPIs", "executive_zones", EXECUTIVE_ZONES),
    ("Demand", "demand_summary", DEMAND_SUMMARY),
    ("Demand", "demand_heatmap", DEMAND_HEATMAP),
    ("Revenue", "revenue_by_zone", REVENUE_BY_ZONE),
    ("Revenue", "revenue_by_vendor", REVENUE_BY_VENDOR),
    ("Efficiency", "efficiency_summary", EFFICIENCY_SUMMARY),
    ("Efficiency", "efficiency_by_zone", EFFICIENCY_BY_ZONE),
    ("Spatial Flow", "spatial_flow", SPATIAL_FLOW),
    ("Passenger Behavior", "passenger_distribution", PASSENGER_DISTRIBUTION),
    ("Payment", "payment_analysis", PAYMENT_ANALYSIS),
    ("Payment", "payment_by_rate", PAYMENT_BY_RATE),
    ("Vendor Performance", "vendor_performance", VENDOR_PERFORMANCE),
)
REPORT_MANIFEST = "\nUNION ALL\n".join(
    f"SELECT {report_no} AS report_no, '{section}' AS section, '{name}' AS report, "
    f"count(*) AS row_count FROM ({query})"
    for report_no, (section, name, query) in enumerate(_REPORT_TABLES, start=1)
)

_AVG_FARE = f"{mean('fare_amount')} AS avg_fare"
_AVG_DISTANCE = f"{mean('trip_distance_miles')} AS avg_distance"
_AVG_DURATION = f"{mean('trip_duration_minutes')} AS avg_duration"
_DAY = "full_date, dayname(full_date) AS day_name"
_IS_WEEKEND = "isodow(full_date) > 5 AS is_weekend"
_MONTH = "CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month"

DAILY_TRENDS = f"""
SELECT {_DAY}, {_IS_WEEKEND}, count(*) AS total_trips, {_REVENUE} AS daily_revenue,
       {_AVG_FARE}, {_AVG_DISTANCE}
FROM {DATED_TRIPS} WHERE year(full_date) = 2024 GROUP BY ALL ORDER BY 1"""

WEEKEND_VS_WEEKDAY = f"""
SELECT {_IS_WEEKEND}, if(isodow(full_date) > 5, 'Weekend', 'Weekday') AS day_type,
       count(*) AS total_trips, {_REVENUE} AS total_revenue, {_AVG_FARE}, {_AVG_DURATION}
FROM {DATED_TRIPS} GROUP BY ALL ORDER BY 1"""

MONTHLY_TRENDS = f"""
SELECT {_MONTH}, monthname(full_date) AS month_name, count(*) AS total_trips,
       {_REVENUE} AS total_revenue, {_AVG_DISTANCE}, {_PASSENGERS} AS total_passengers
FROM {DATED_TRIPS} GROUP BY ALL ORDER BY 1, 2"""

SEASONAL_TRENDS = f"""
SELECT {SEASON} AS season, count(*) AS total_trips, {_REVENUE} AS total_revenue,
       {_AVG_FARE}, {_AVG_DISTANCE}
FROM {DATED_TRIPS} GROUP BY ALL ORDER BY 2 DESC, 1"""

TOP_REVENUE_DAYS = f"""
SELECT {_DAY}, count(*) AS total_trips, {_REVENUE} AS daily_revenue, {_AVG_FARE}
FROM {DATED_TRIPS} GROUP BY ALL ORDER BY 4 DESC, 1 LIMIT 20"""

MONTH_OVER_MONTH = f"""
WITH months AS (
    SELECT {_MONTH}, count(*) AS trips, {_REVENUE} AS revenue, {_AVG_FARE}, {_AVG_DISTANCE}
    FROM {DATED_TRIPS} GROUP BY ALL)
SELECT later.*, later.trips - earlier.trips AS trip_change,
       {rounded_ratio_sql("100 * (later.trips - earlier.trips)", "earlier.trips")} AS trip_change_pct
FROM months later
ASOF LEFT JOIN months earlier ON later.year * 12 + later.month > earlier.year * 12 + earlier.month
ORDER BY 1, 2"""

RUSH_HOUR_ANALYSIS = f"""
SELECT {day_part_sql("pickup_time_key")} AS time_of_day,
       pickup_time_key // 100 IN (7, 8, 17, 18) AS is_rush_hour, count(*) AS trips, {_AVG_FARE}
FROM warehouse_trips WHERE {is_valid_time_key_sql("pickup_time_key")} GROUP BY ALL"""

BUSINESS_HOURS_ANALYSIS = f"""
SELECT pickup_time_key BETWEEN 900 AND 1645 AS is_business_hours, {_AVG_DURATION}, {_AVG_DISTANCE}
FROM warehouse_trips WHERE {is_valid_time_key_sql("pickup_time_key")} GROUP BY ALL"""

TOP_PICKUP_ZONES = f"""
SELECT zone_name, borough, count(*) AS total_pickups, {_REVENUE} AS total_revenue,
       {mean("trip_distance_miles")} AS avg_trip_distance, {_AVG_FARE}
FROM {_PICKUPS} WHERE location_id > 0 GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 20"""

TOP_DROPOFF_ZONES = f"""
SELECT zone_name, borough, count(*) AS total_dropoffs, {_REVENUE} AS total_revenue
FROM warehouse_trips JOIN zone_lookup ON location_id = dropoff_location_key
WHERE location_id > 0 GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 20"""

POPULAR_ROUTES = f"""
SELECT pickup.zone_name AS pickup_zone, dropoff.zone_name AS dropoff_zone,
       pickup.borough AS pickup_borough, dropoff.borough AS dropoff_borough,
       count(*) AS trip_count, {_AVG_DISTANCE}, {_AVG_FARE}, {_AVG_DURATION}
FROM {_ROUTES} WHERE least(pickup.location_id, dropoff.location_id) > 0
GROUP BY ALL HAVING trip_count >= 100 ORDER BY 5 DESC, 1, 2, 3, 4 LIMIT 30"""

AIRPORT_TRIPS = f"""
SELECT CASE WHEN pickup.service_zone IN ('Airports', 'EWR') THEN 'From Airport'
            WHEN dropoff.service_zone IN ('Airports', 'EWR') THEN 'To Airport'
            ELSE 'Non-Airport' END AS trip_type,
       count(*) AS total_trips, {_AVG_FARE}, {_AVG_DISTANCE}, {_AVG_DURATION}
FROM {_ROUTES} GROUP BY ALL ORDER BY 2 DESC, 1"""

ZONE_FLOW_BALANCE = f"""
WITH ends AS (
    SELECT pickup_location_key AS location_key, pickup_time_key AS time_key, -1 AS cabs
    FROM {DISTINCT_TRIPS}
    UNION ALL
    SELECT dropoff_location_key, dropoff_time_key, 1 FROM {DISTINCT_TRIPS})
SELECT location_key, zone_name, {day_part_sql("time_key")} AS time_of_day,
       count(*) FILTER (cabs < 0) AS departures, count(*) FILTER (cabs > 0) AS arrivals,
       CAST(sum(cabs) AS BIGINT) AS net_arrivals
FROM ends JOIN zone_lookup ON location_id = location_key
WHERE {is_valid_time_key_sql("time_key")} GROUP BY ALL"""

PEAK_CONCURRENT_TRIPS = f"""
WITH trips AS (SELECT * FROM {DISTINCT_TRIPS} WHERE pickup_datetime < dropoff_datetime),
days AS (
    SELECT CAST(pickup_datetime AS DATE) AS full_date, count(*) AS trips_started
    FROM trips GROUP BY 1),
instants AS (
    SELECT pickup_datetime AS instant FROM trips
    UNION SELECT CAST(full_date AS TIMESTAMP) FROM days),
levels AS (
    SELECT instant, count(*) AS under_way
    FROM instants JOIN trips ON pickup_datetime <= instant AND instant < dropoff_datetime
    GROUP BY 1)
SELECT full_date, trips_started, under_way AS peak_trips, instant AS peak_at
FROM days JOIN levels ON CAST(instant AS DATE) = full_date
QUALIFY row_number() OVER (PARTITION BY full_date ORDER BY under_way DESC, instant) = 1"""

PAYMENT_SHARE = f"""
SELECT payment_name, is_electronic, count(*) AS total_trips, {_SHARE} AS percentage,
       {_REVENUE} AS total_revenue, {_AVG_FARE}
FROM {_PAYMENTS} GROUP BY 1, 2 ORDER BY 3 DESC, 1"""

VENDOR_COMPARISON = f"""
SELECT vendor_name, count(*) AS total_trips, {_REVENUE} AS total_revenue, {_AVG_FARE},
       {_AVG_DISTANCE}, {_AVG_DURATION}, {mean("passenger_count")} AS avg_passengers
FROM {_VENDORS} WHERE vendor_key <> -1 GROUP BY 1 ORDER BY 2 DESC, 1"""

RATE_CODE_SHARE = f"""
SELECT rate_code_desc, count(*) AS total_trips, {_SHARE} AS percentage, {_AVG_FARE}, {_AVG_DISTANCE}
FROM {_RATES} GROUP BY 1 ORDER BY 2 DESC, 1"""

PASSENGER_SHARE = f"""
SELECT passenger_count, count(*) AS total_trips, {_SHARE} AS percentage, {_AVG_FARE},
       {_AVG_DISTANCE}
FROM warehouse_trips WHERE passenger_count > 0 GROUP BY 1 ORDER BY 1"""

DISTANCE_BAND_EFFICIENCY = f"""
SELECT distance_category, count(*) AS total_trips,
       avg(CAST(fare_amount AS DOUBLE) / trip_distance_miles) AS revenue_per_mile,
       avg(CAST(fare_amount AS DOUBLE) / trip_duration_minutes) AS revenue_per_minute,
       {_AVG_DISTANCE}, {_AVG_DURATION}, {_AVG_FARE}
FROM warehouse_trips
ASOF JOIN (VALUES (0, '< 1 mile'), (1, '1-5 miles'), (5, '5-10 miles'), (10, '10+ miles'))
    AS bands(from_miles, distance_category) ON trip_distance_miles >= from_miles
WHERE trip_distance_miles > 0 AND trip_duration_minutes > 0 GROUP BY 1 ORDER BY min(from_miles)"""

REVENUE_ROLLUP = f"""
SELECT period, grouping(borough) = 1 AS all_boroughs, borough, count(*) AS total_trips,
       {_REVENUE} AS total_revenue, {_AVG_FARE}
FROM (SELECT borough, fare_amount,
             unnest([strftime(full_date, '%Y-%m'), year(full_date) || '-Q' || quarter(full_date),
                     strftime(full_date, '%Y'), 'all']) AS period
      FROM {DATED_TRIPS} JOIN zone_lookup ON location_id = pickup_location_key)
GROUP BY GROUPING SETS ((period, borough), (period))"""

_REVENUE_COMPONENTS = (
    "fare_amount extra mta_tax tip_amount tolls_amount ehail_fee improvement_surcharge "
    "congestion_surcharge"
).split()
_UNEXPLAINED_AMOUNT = " - ".join(
    [
        "total_amount",
        *(f"coalesce({component}, 0)" for component in _REVENUE_COMPONENTS),
    ]
)

REVENUE_BY_COMPONENT = f"""
SELECT pickup_date_key // 100 AS pickup_month,
       CASE trip_type_key WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch' ELSE 'Unknown' END
           AS trip_type_name,
       count(*) AS total_trips,
       {", ".join(total(f"coalesce({component}, 0)") + f" AS {component}" for component in _REVENUE_COMPONENTS)},
       {total("total_amount")} AS total_amount, {total(_UNEXPLAINED_AMOUNT)} AS unexplained_amount,
       count(*) FILTER ({_UNEXPLAINED_AMOUNT} <> 0) AS mismatched_trips
FROM {DATED_TRIPS} WHERE total_amount IS NOT NULL GROUP BY 1, 2"""

TRIP_SUMMARY_BY_DATE = f"""
SELECT {_DAY}, {_IS_WEEKEND}, count(*) AS total_trips, {total("total_amount")} AS total_revenue,
       {mean("total_amount")} AS avg_fare, {_AVG_DISTANCE}, {_AVG_DURATION},
       {_PASSENGERS} AS total_passengers
FROM {DATED_TRIPS} GROUP BY ALL ORDER BY 1"""

TRIP_SUMMARY_BY_LOCATION = f"""
SELECT zone_name, borough, count(*) AS total_trips, {total("total_amount")} AS total_revenue,
       {_AVG_DISTANCE}
FROM {_PICKUPS} WHERE location_id <> -1 GROUP BY ALL ORDER BY 3 DESC, 1, 2"""

PAYMENT_SUMMARY = f"""
SELECT payment_name, is_electronic, count(*) AS total_trips,
       {total("total_amount")} AS total_revenue, {mean("tip_amount")} AS avg_tip,
       {_SHARE} AS percentage
FROM {_PAYMENTS} GROUP BY 1, 2 ORDER BY 3 DESC, 1"""

_KNOWN_LOCATION_IDS = "(SELECT location_id FROM zone_lookup)"
_ORPHAN_PREDICATES = {
    "Missing Vendor": "vendor_key NOT IN (1, 2, -1)",
    "Missing Pickup Location": f"pickup_location_key NOT IN {_KNOWN_LOCATION_IDS}",
    "Missing Dropoff Location": f"dropoff_location_key NOT IN {_KNOWN_LOCATION_IDS}",
    "Missing Payment Type": "payment_type_key NOT IN (1, 2, 3, 4, 5, 6, -1)",
}
ORPHAN_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{issue}' AS issue_type, count(*) AS issue_count FROM warehouse_trips WHERE {predicate}"
    for issue, predicate in _ORPHAN_PREDICATES.items()
)

_VIEWS = (
    ("vw_trip_summary_by_date", TRIP_SUMMARY_BY_DATE, "total_trips"),
    ("vw_trip_summary_by_location", TRIP_SUMMARY_BY_LOCATION, "total_trips"),
    ("vw_payment_analysis", PAYMENT_SUMMARY, "total_trips"),
    ("vw_data_quality_orphans", ORPHAN_COUNTS, "issue_count"),
)
VIEW_SIZES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count, "
    f"CAST(coalesce(sum({count_column}), 0) AS BIGINT) AS trips_counted FROM ({query})"
    for name, query, count_column in _VIEWS
)

FREQUENT_ROUTES = """
SELECT pulocationid, dolocationid, count(*) AS estimated_records
FROM trip_records WHERE pulocationid > 0 AND dolocationid > 0
GROUP BY 1, 2 QUALIFY 1000 * count(*) >= 2 * sum(count(*)) OVER ()"""
