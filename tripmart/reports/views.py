"""The four reporting views for SQL users.

Each is defined once as a Spark SQL template with a ``{placeholder}`` for each table. The same
template backs a DataFrame report, a temporary view and a permanent view in the warehouse database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.expressions import quote_identifier, literal, aliased_columns
from tripmart.functions.numbers import exact_sum, percentage, ratio
from tripmart.operators.combining import union_all
from tripmart.operators.star import Star
from tripmart.schemas import DIMENSIONS, FACT_TRIPS
from tripmart.warehouse import Warehouse

_TOTAL_AMOUNT = exact_sum("total_amount")
_TOTAL_MILES = exact_sum("trip_distance_miles")

TRIP_SUMMARY_BY_DATE = f"""
SELECT full_date, day_name, is_weekend, total_trips, total_revenue, avg_fare,
       avg_distance, avg_duration, total_passengers
FROM (SELECT pickup_date_key,
             count(*) AS total_trips,
             double({_TOTAL_AMOUNT}) AS total_revenue,
             {ratio(_TOTAL_AMOUNT, "count(total_amount)")} AS avg_fare,
             {ratio(_TOTAL_MILES, "count(*)")} AS avg_distance,
             avg(trip_duration_minutes) AS avg_duration,
             sum(passenger_count) AS total_passengers
      FROM {{fact_trips}}
      GROUP BY pickup_date_key)
JOIN {{dim_date}} ON date_key = pickup_date_key
ORDER BY full_date
"""

TRIP_SUMMARY_BY_LOCATION = f"""
SELECT zone_name, borough,
       sum(records) AS total_trips,
       double(sum(charged)) AS total_revenue,
       {ratio("sum(miles)", "sum(records)")} AS avg_distance
FROM (SELECT pickup_location_key, count(*) AS records, {_TOTAL_AMOUNT} AS charged, {_TOTAL_MILES} AS miles
      FROM {{fact_trips}}
      WHERE pickup_location_key <> -1
      GROUP BY pickup_location_key)
JOIN {{dim_location}} ON location_key = pickup_location_key
GROUP BY zone_name, borough
ORDER BY total_trips DESC, zone_name NULLS LAST, borough NULLS LAST
"""

PAYMENT_ANALYSIS = f"""
SELECT payment_name, is_electronic,
       sum(records) AS total_trips,
       double(sum(charged)) AS total_revenue,
       {ratio("sum(tips)", "sum(known_tips)")} AS avg_tip,
       {percentage("sum(records)", "sum(sum(records)) OVER ()")} AS percentage
FROM (SELECT payment_type_key, count(*) AS records, {_TOTAL_AMOUNT} AS charged,
             {exact_sum("tip_amount")} AS tips, count(tip_amount) AS known_tips
      FROM {{fact_trips}}
      GROUP BY payment_type_key)
JOIN {{dim_payment_type}} USING (payment_type_key)
GROUP BY payment_name, is_electronic
ORDER BY total_trips DESC, payment_name
"""

DATA_QUALITY_ORPHANS = """
SELECT stack(4, 'Missing Vendor', vendors, 'Missing Pickup Location', pickups,
                'Missing Dropoff Location', dropoffs, 'Missing Payment Type', payments)
       AS (issue_type, issue_count)
FROM (SELECT count_if(vendor.vendor_key IS NULL) AS vendors,
             count_if(pickup.location_key IS NULL) AS pickups,
             count_if(dropoff.location_key IS NULL) AS dropoffs,
             count_if(payment.payment_type_key IS NULL) AS payments
      FROM {fact_trips} trip
      LEFT JOIN {dim_vendor} vendor ON vendor.vendor_key = trip.vendor_key
      LEFT JOIN {dim_location} pickup ON pickup.location_key = trip.pickup_location_key
      LEFT JOIN {dim_location} dropoff ON dropoff.location_key = trip.dropoff_location_key
      LEFT JOIN {dim_payment_type} payment ON payment.payment_type_key = trip.payment_type_key)
"""

VIEWS = {
    "vw_trip_summary_by_date": TRIP_SUMMARY_BY_DATE,
    "vw_trip_summary_by_location": TRIP_SUMMARY_BY_LOCATION,
    "vw_payment_analysis": PAYMENT_ANALYSIS,
    "vw_data_quality_orphans": DATA_QUALITY_ORPHANS,
}


def vw_trip_summary_by_date(star: Star) -> DataFrame:
    """Summarize trips by date. Revenue and average fare are based on ``total_amount``."""
    return _run_view_query(TRIP_SUMMARY_BY_DATE, star)


def vw_trip_summary_by_location(star: Star) -> DataFrame:
    """Summarize trips by pickup zone. Revenue is based on ``total_amount``."""
    return _run_view_query(TRIP_SUMMARY_BY_LOCATION, star)


def vw_payment_analysis(star: Star) -> DataFrame:
    """Return total amount charged, average tip and share of trips by payment method."""
    return _run_view_query(PAYMENT_ANALYSIS, star)


def vw_data_quality_orphans(star: Star) -> DataFrame:
    """Count fact rows with orphaned vendor, zone or payment foreign keys in a single scan."""
    return _run_view_query(DATA_QUALITY_ORPHANS, star)


def publish_to_session(star: Star) -> DataFrame:
    """Register the tables and reporting views as temp views; return counts per reporting view."""
    star.fact.createOrReplaceTempView(FACT_TRIPS.name)
    for spec in DIMENSIONS:
        star.dimension(spec).createOrReplaceTempView(spec.name)
    tables = {spec.name: spec.name for spec in (FACT_TRIPS, *DIMENSIONS)}
    return _create_views(star.fact.sparkSession, "TEMPORARY VIEW", "", tables)


def publish_to_catalog(warehouse: Warehouse) -> DataFrame:
    """Create permanent views in the warehouse database. They reflect all subsequent loads."""
    tables = {
        spec.name: warehouse.table(spec).name for spec in (FACT_TRIPS, *DIMENSIONS)
    }
    return _create_views(
        warehouse.spark, "VIEW", f"{quote_identifier(warehouse.database)}.", tables
    )


def _run_view_query(query: str, star: Star) -> DataFrame:
    referenced_dims = {
        spec.name: star.dimension(spec) for spec in DIMENSIONS if spec.name in query
    }
    return star.fact.sparkSession.sql(query, fact_trips=star.fact, **referenced_dims)


def _create_views(
    spark: SparkSession, kind: str, prefix: str, tables: Mapping[str, str]
) -> DataFrame:
    """Create or replace the views and return the row count and trip count of each."""
    view_stats = []
    for name, query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE {kind} {prefix}{name} AS {query.format(**tables)}"
        )
        view = spark.table(prefix + name)
        count_column = "issue_count" if "issue_count" in view.columns else "total_trips"
        metrics = aliased_columns(
            view_name=literal(name),
            row_count="count(*)",
            trips_counted=f"coalesce(sum({count_column}), 0)",
        )
        view_stats.append(view.select(*metrics))
    return union_all(view_stats)
